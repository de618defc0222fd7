"""Grouping words with their likely correct spelling, one edit away and far more common."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import stored
from tidepool.llm.words import tallied, word_table, words

#: The letters of Latin-1 from À on, one byte each.
LATIN_BYTES = word_table(range(0xC0, 0x100))
MIN_LETTERS, MIN_COUNT = 6, 5
#: A word's usual form is at least so many times as common.
TIMES = 5
PARTS = 4


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` for the words of Latin letters in ``docs (text)`` that are long and common enough.

    A word is a run of A-Z, a-z and the characters from À to ÿ; only A-Z are lower-cased.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() or "" for b in batches for text in b["text"])
        parts = (("", part) for text in texts for part in words(text.encode("latin-1", "replace"), LATIN_BYTES))
        for counts in tallied(parts):
            found = {w.decode("latin-1"): n for w, n in counts.get("", {}).items() if len(w) >= min_letters}
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def signatures(word: str, end: int) -> list[int]:
    """Keys of which any two words one edit apart share at least one, if both have ``2 * end`` letters or more.

    The word's letters are a binary vector: one place for each letter and each time it
    repeats. One edit changes at most two places. These are dealt to ``PARTS`` parts, and each
    choice of parts to leave out gives a signature of the rest: two parts for words of
    equal length, one for words whose lengths differ by one, where only one place
    changes. An edit also leaves the word's first or last ``end`` letters alone, so either
    belongs to a signature.
    """
    parts: list[list[str]] = [[] for _ in range(PARTS)]
    for letter, times in sorted(Counter(word).items()):
        for k in range(times):
            parts[(7 * ord(letter) + 3 * k) % PARTS].append(letter)
    kept = ["".join(part) for part in parts]
    left_out = [(len(word), pair) for pair in itertools.combinations(range(PARTS), 2)]
    left_out += [(f"{size}+", (part,)) for size in (len(word) - 1, len(word)) for part in range(PARTS)]
    ends = ("first", word[:end]), ("last", word[-end:])
    texts = (repr((size, out, side, [part for k, part in enumerate(kept) if k not in out])) for size, out in left_out for side in ends)
    return [xxhash.xxh64_intdigest(text) - (1 << 63) for text in texts]


def near_words(counted: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``(a, n_a, b, n_b)``: every two words of ``counted (word, n)`` exactly one edit apart, once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [signatures(word, min_letters // 2) for word in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(keys, pa.list_(pa.int64()))], ["word", "n", "keys"])

    keyed = counted.select("word", "n").mapInArrow(run, "word string, n bigint, keys array<bigint>").select("word", "n", F.explode("keys").alias("key"))
    keyed = stored(keyed, "word-signatures")
    pairs = keyed.toDF("a", "n_a", "key").join(keyed.toDF("b", "n_b", "key"), "key")
    return pairs.where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b").distinct()


def spelling_variants(counted: DataFrame, times: int = TIMES, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``counted (word, n)``.

    Near words differ by one inserted, deleted or replaced character. A word's ``form``
    is the most common of its near words, if that is at least ``times`` (over 1) as common as the
    word; ties go to the first in code-point order. ``root`` is where following the
    forms ends, the word itself if it has none. ``n_near`` counts near words.

    ``counted`` has distinct words of at least ``min_letters`` letters; other columns are
    ignored, and an empty table gives no rows.
    """
    pairs = stored(near_words(counted, min_letters), "near-words")
    both = pairs.toDF("word", "n", "near", "near_n").union(pairs.select("b", "n_b", "a", "n_a"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    found = counted.select("word", "n").join(best, "word", "left")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"))
    found = stored(found.withColumn("root", F.coalesce("form", "word")), "word-forms")
    steps = found.where("form is not null").select("word", "root")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    roots = steps.select("word", F.col("root").alias("end"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("end", "root").alias("root"), "n", "n_near", "form_n")
