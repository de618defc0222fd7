"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.graph import components
from tidepool.llm.storage import give_back_memory, stored, text_key

BITS = 64
SEGMENT_BITS = 16
BLOCK_BYTES = 1 << 20
_GAP = re.compile(rb"[\x20\x09-\x0D]")


def _blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of ``data``, a bounded number at a time."""
    start = 0
    while len(data) - start > BLOCK_BYTES and (gap := _GAP.search(data, start + BLOCK_BYTES)):
        yield data[start : gap.start()].split()
        start = gap.start()
    yield data[start:].split()


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle;
    without any word, or null, it has fingerprint zero.
    """
    set_in, total, words = np.zeros(BITS, np.int64), 0, []
    for more in _blocks((text or b"").lower()):
        words += more
        if len(words) >= shingle_words:
            shingles = zip(*(words[k:] for k in range(shingle_words)), strict=False)
            _count(set_in, [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles])
            total += len(words) - shingle_words + 1
            words = words[len(words) - shingle_words + 1 :]
    if not total and words:
        _count(set_in, [xxhash.xxh64_intdigest(b" ".join(words), 42)])
        total = 1
    return int(np.packbits(set_in * 2 > total, bitorder="little").view("<u8")[0])


def _count(set_in: np.ndarray, hashes: list[int]) -> None:
    """Add how many of ``hashes`` have each bit set."""
    rows = np.array(hashes, "<u8").view(np.uint8).reshape(-1, BITS // 8)
    set_in += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, text_key, print)`` for every row; ``print`` holds the 64 bits as a signed bigint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle_words) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "text_key", "print"])
        give_back_memory()

    rows = docs.select(F.col("doc_id").cast("bigint"), text_key().alias("text_key"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, text_key bigint, print bigint")


def links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges ``(u, v)`` that connect exactly the fingerprints linked at ``max_distance`` bits or fewer.

    ``prints`` has them in ``print``; repeats change nothing. Each fingerprint is cut into
    segments; every segment is replaced in turn by the values one bit away, and
    the changed fingerprint is looked up in a table that all of them share. Two
    fingerprints two bits apart meet in the table where each has changed one of
    the two bits. What meets under a key therefore lies within one bit of it: at
    most 65 fingerprints, however many documents resemble each other, and the
    table needs to hold only which bits they changed. They are linked to one of
    them, and every link's complete distance is checked.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("fingerprints can be linked at 0, 1 or 2 differing bits")
    bit = F.lit(1).cast("bigint")
    balls = [F.shiftleft(bit, segment + k) for segment in range(0, BITS, SEGMENT_BITS) for k in range(SEGMENT_BITS)]
    change = F.explode(F.array(F.lit(0).cast("bigint"), *balls))
    table = (
        prints.select("print", change.alias("change"))
        .groupBy(F.col("print").bitwiseXOR(F.col("change")).alias("key"))
        .agg(F.bit_or("change").alias("changes"), F.max(F.col("change") == 0).alias("itself"))
        .where(F.bit_count("changes") + F.col("itself").cast("int") > 1)
    )
    if max_distance < 2:
        table = table.where("itself")
    changed = F.filter(F.array(*balls), lambda b: F.col("changes").bitwiseAND(b) != 0)
    met = table.select("key", "itself", changed.alias("changed"))
    hub = F.when(F.col("itself"), F.col("key")).otherwise(F.col("key").bitwiseXOR(F.col("changed")[0]))
    pairs = met.select(hub.alias("u"), "key", F.explode("changed").alias("change"))
    pairs = pairs.select("u", F.col("key").bitwiseXOR(F.col("change")).alias("v"))
    return pairs.where((F.col("u") != F.col("v")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_distance))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id, text_key)`` for every row of ``docs (doc_id, text)``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked, and ``component_id`` is the smallest doc_id that links lead to.
    Texts that are null or hold no word all have fingerprint zero and are linked
    like any other. A null doc_id is never a component's id unless the component
    has no other. ``text_key`` (:func:`tidepool.llm.storage.text_key`) tells apart rows that share a
    doc_id. Very long texts are read in parts. Other columns are ignored; an empty table gives no rows.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = components(links(rows.select("print"), max_distance) if max_distance else rows.selectExpr("print u", "print v").limit(0))
    grouped = prints.join(roots, prints["print"] == roots["node"], "left")
    grouped = stored(grouped.select("print", "first", F.coalesce("root", "print").alias("root")), "print-roots")
    ids = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(grouped.join(ids, "root").select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "text_key"
    )
