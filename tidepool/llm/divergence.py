"""How far the words of each source depart from those of its language and of the other sources."""

from __future__ import annotations

import functools
import itertools
import pickle
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.storage import stored
from tidepool.llm.transducer import Transducer
from tidepool.llm.words import tallied, word_table, words

#: ASCII letters and everything beyond ASCII; other characters separate terms.
TERM_BYTES = word_table(range(128, 256))
MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Terms in one transducer, and bytes of transducers sent to the tasks at a time.
BLOCK_TERMS, SENT_BYTES = 100_000, 64 << 20
#: Shares are counted in billionths.
UNIT = 1_000_000_000
MATRIX_CELLS = 1 << 20


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]).withColumn("text", F.col("text").cast("binary"))


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(lang, term)``: the terms, as UTF-8, that occur in enough documents of their language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((lang, set().union(*words(text, TERM_BYTES))) for b in batches for lang, text in zip(b["lang"].to_pylist(), b["text"].to_pylist(), strict=True))
        for counts in tallied(texts):
            for lang, counter in counts.items():
                columns = [pa.repeat(pa.scalar(lang, pa.string()), len(counter)), pa.array(counter.keys(), pa.binary()), pa.array(counter.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "n"])

    found = _texts(docs).select("lang", "text").mapInArrow(run, "lang string, term binary, n bigint")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).select("lang", "term")


def vocabulary(terms: DataFrame) -> DataFrame:
    """Transducers for ``terms (lang, term)``: ``(lang, first, size, machine, base)``.

    Each holds one stretch of a language's sorted terms, from ``first`` on; ``base`` terms
    of the language come before it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b["lang"].to_pylist(), b["term"].to_pylist(), strict=True))
        for lang, group in itertools.groupby(rows, lambda row: row[0]):
            for part in itertools.batched((term for _, term in group), BLOCK_TERMS):
                yield pa.RecordBatch.from_pydict({"lang": [lang], "first": [part[0]], "size": [len(part)], "machine": [pickle.dumps(Transducer(part))]})

    terms = stored(terms, "kept-terms")
    parts = -(-terms.count() // BLOCK_TERMS) or 1
    ordered = terms.repartitionByRange(parts, "lang", "term").sortWithinPartitions("lang", "term")
    blocks = stored(ordered.mapInArrow(run, "lang string, first binary, size bigint, machine binary"), "vocabulary")
    before = Window.partitionBy("lang").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("lang", "first", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return stored(blocks.join(bases, ["lang", "first"]), "vocabulary")


def _sendable(blocks: DataFrame) -> Iterator[dict[str, list[tuple[bytes, int, Transducer]]]]:
    """The transducers of each language in order, as many at a time as can be sent to every task."""
    held: dict[str, list] = {}
    size = 0
    for row in blocks.orderBy("lang", "first").toLocalIterator():
        held.setdefault(row["lang"], []).append((bytes(row["first"]), row["base"], pickle.loads(row["machine"])))
        size += len(row["machine"])
        if size > SENT_BYTES:
            yield held
            held, size = {}, 0
    if held:
        yield held


def _counting(sent: Broadcast):
    """A function for ``mapInArrow`` that streams texts through the transducers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machines = sent.value
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("lang", "source", "text")), strict=True))
        texts = (((lang, source), part) for lang, source, text in rows if lang in machines for part in words(text, TERM_BYTES))
        for counts in tallied(texts):
            for (lang, source), counter in counts.items():
                met = sorted(counter)
                cuts = [*(bisect_left(met, first) for first, _, _ in machines[lang]), len(met)]
                for (_, base, machine), (a, b) in zip(machines[lang], itertools.pairwise(cuts), strict=True):
                    places = machine.ordinals(met[a:b])
                    times = np.fromiter((counter[w] for w in met[a:b]), np.int64, b - a)
                    known = places >= 0
                    group = [pa.repeat(pa.scalar(name, pa.string()), int(known.sum())) for name in (lang, source)]
                    yield pa.RecordBatch.from_arrays([*group, pa.array(places[known] + base), pa.array(times[known])], ["lang", "source", "ordinal", "n"])

    return run


def term_counts(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """``(lang, source, ordinal, n)``: how often each source uses the terms of its language.

    The texts are read once for all transducers that fit into ``SENT_BYTES``, some ten million terms.
    """
    keys = ["lang", "source", "ordinal"]
    found = []
    for machines in _sendable(blocks):
        sent = docs.sparkSession.sparkContext.broadcast(machines)
        counts = _texts(docs).mapInArrow(_counting(sent), "lang string, source string, ordinal bigint, n bigint")
        found.append(stored(counts.groupBy(*keys).agg(F.sum("n").alias("n")), "term-counts"))
        sent.destroy()
    # Every term has its place in one transducer, so no sum is spread over several readings.
    none = docs.sparkSession.createDataFrame([], "lang string, source string, ordinal bigint, n bigint")
    return functools.reduce(DataFrame.union, found, none)


def _share(n: Column, total: Column, kept: Column) -> Column:
    """The smoothed share of a term, in billionths and exact at any size."""
    wide = F.lit(UNIT).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")
    return 1 + F.call_function("div", wide, F.nullif(total + 2 * kept, F.lit(0)).cast("decimal(20,0)"))


def _term_names(wanted: DataFrame, blocks: DataFrame) -> DataFrame:
    """``(lang, ordinal, term)`` for the ordinals in ``wanted``, read back from the transducers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for b in batches for row in b.to_pylist()):
            machine = pickle.loads(row["machine"])
            names = [machine.term(n - row["base"]).decode("utf-8", "replace") for n in row["ordinals"]]
            yield pa.RecordBatch.from_pydict({"lang": [row["lang"]] * len(names), "ordinal": row["ordinals"], "term": names})

    places = blocks.select(F.col("lang").alias("of"), "first", "base", "size")
    inside = (F.col("lang") == F.col("of")) & (F.col("ordinal") >= F.col("base")) & (F.col("ordinal") < F.col("base") + F.col("size"))
    lists = wanted.select("lang", "ordinal").distinct().join(places, inside).groupBy("lang", "first").agg(F.collect_list("ordinal").alias("ordinals"))
    return blocks.join(lists, ["lang", "first"]).select("lang", "base", "machine", "ordinals").mapInArrow(run, "lang string, ordinal bigint, term string")


def _pair_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the divergence of every two sources of a language over all its terms.

    ``groups`` has each source's share for terms it doesn't use. It goes to every
    task; the result has a row for every two of its rows in a language. A task holds one language's
    matrix of sources at a time.
    """
    absent: dict[str, dict[str, int]] = {}
    for row in groups.where("kept > 0").orderBy("lang", "source").collect():
        absent.setdefault(row["lang"], {})[row["source"]] = row["absent"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("lang", "sources", "shares")), strict=True))
        for lang, terms in itertools.groupby(rows, lambda row: row[0]):
            names = list(absent[lang])
            place, base = {name: i for i, name in enumerate(names)}, np.fromiter(absent[lang].values(), np.int64)
            sums = np.zeros((len(names), len(names)), np.int64)
            for part in itertools.batched(terms, max(1, MATRIX_CELLS // len(names))):
                share = np.tile(base[:, None], len(part))
                for k, (_, sources, found) in enumerate(part):
                    share[[place[s] for s in sources], k] = found
                for i, own in enumerate(share):
                    apart = own - share
                    sums[i] += (apart * apart // (own + share)).sum(axis=1)
            for name, values in zip(names, sums, strict=True):
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(names), "source": [name] * len(names), "item": names, "value": values})

    by_term = shares.groupBy("lang", "ordinal").agg(F.collect_list(F.struct("source", "share")).alias("of"))
    by_term = by_term.select("lang", F.col("of.source").alias("sources"), F.col("of.share").alias("shares")).sortWithinPartitions("lang")
    found = by_term.mapInArrow(run, "lang string, source string, item string, value bigint")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language in ``docs (text, lang, source)``.

    A language keeps the terms found in at least ``min_documents`` of its documents. A
    term's share p of a source is ``1 + floor(10**9 * (n + 2) / (N + 2 * V))``, with n its uses
    there, N those of all kept terms and V their number. Two shares diverge by
    ``floor((p - q)**2 / (p + q))``. Part ``pair`` ranks the other sources of the language by
    their summed divergence, the furthest first; part ``term`` ranks the ``top_terms`` terms that
    the source uses more than its language does. Ties rank by item.

    All counts cover all texts and are exact. Null texts, languages and sources
    count as empty ones; repeated rows count each; a source without terms still has its pairs, and a
    language without kept terms gives them the value 0. Other columns are
    ignored; an empty table gives no rows.
    """
    blocks = vocabulary(kept_terms(docs, min_documents))
    counts = term_counts(docs, blocks)
    kept = blocks.groupBy("lang").agg(F.sum("size").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = _texts(docs).select("lang", "source").distinct().join(kept, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0, ["kept", "total"])
    groups = stored(groups.withColumn("absent", _share(F.lit(0), F.col("total"), F.col("kept"))), "source-totals")
    share = _share(F.col("n"), F.col("total"), F.col("kept")).alias("share")
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "ordinal", share)

    whole = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n")).join(groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("kept").alias("kept")), "lang")
    whole = whole.select("lang", "ordinal", share.alias("usual"))
    value = F.expr("(share - usual) * (share - usual) div (share + usual)").alias("value")
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal"))
    top = shares.join(whole, ["lang", "ordinal"]).where("share > usual").select("lang", "source", "ordinal", value)
    top = stored(top.withColumn("rank", place).where(F.col("rank") <= top_terms), "top-terms")
    terms = top.join(_term_names(top, blocks), ["lang", "ordinal"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")

    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(_pair_sums(shares, groups), ["lang", "source", "item"], "left").na.fill(0, ["value"])
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return terms.union(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", place.alias("rank")))
