"""Removing runs of lines that repeat earlier text, found by winnowing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import give_back_memory, stored, text_key

MIN_WORDS = 50
ROWS_AT_ONCE = 1000
_WINDOWS = "struct<start:int,end:int,hash:bigint>"


def windows(text: str, min_words: int = MIN_WORDS) -> list[tuple[int, int, int, int, int]]:
    """The winnowed windows of a text, as rows of anchor, its place, start, end and hash.

    Blank lines don't count, and white space around a line is ignored. A window
    starts at each line and has as many lines as it takes to reach ``min_words``
    words; its anchor is its least line hash, so that any two texts that share
    ``min_words`` words in a run of whole lines share an anchor. The next window
    may end several lines further on; for each end in between, the longer window
    has a row too, with the same anchor. So every run of at least ``min_words``
    words is made up of windows that have rows.
    """
    lines = [line for raw in (text or "").split("\n") if (line := raw.strip())]
    hashes = np.array([xxhash.xxh64_intdigest(line.encode("utf-8", "replace")) for line in lines], np.uint64).view(np.int64)
    words = [len(line.split()) for line in lines]
    ends, end, inside = [], 0, 0
    for start in range(len(lines)):
        while end < len(lines) and inside < min_words:
            inside += words[end]
            end += 1
        ends.append(end if inside >= min_words else len(lines) + 1)
        inside -= words[start]
    found, low = [], -1
    for start, end in enumerate(ends):
        if end > len(lines):
            break
        if low < start:
            low = start + int(hashes[start:end].argmin())
        elif (fresh := hashes[low + 1 : end]).size and fresh.min() < hashes[low]:
            low += 1 + int(fresh.argmin())
        following = ends[start + 1] if start + 1 < len(ends) else end
        state = xxhash.xxh64(hashes[start:end].tobytes())
        for longer in range(end, max(end + 1, following)):
            state.update(hashes[end:longer][-1:].tobytes())
            digest = state.intdigest()
            found.append((int(hashes[low]), low, start, longer, digest - (digest >> 63 << 64)))
    return found


def fingerprints(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each anchor of a document, with the windows that selected it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("doc_id", pa.int64()), ("text_key", pa.int64()), ("anchor", pa.int64())]
            + [("windows", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("hash", pa.int64())])))]
        )
        give_back_memory()
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, len(b), ROWS_AT_ONCE)):
            rows: list[dict] = []
            for doc_id, key, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_key", "text")), strict=True):
                at = None
                for anchor, place, start, end, digest in windows(text, min_words):
                    if place != at:
                        rows.append({"doc_id": doc_id, "text_key": key, "anchor": anchor, "windows": []})
                        at = place
                    rows[-1]["windows"].append({"start": start, "end": end, "hash": digest})
            yield pa.RecordBatch.from_pylist(rows, schema)
        give_back_memory()

    rows = docs.select(F.col("doc_id").cast("bigint"), text_key().alias("text_key"), "text")
    return rows.mapInArrow(run, f"doc_id bigint, text_key bigint, anchor bigint, windows array<{_WINDOWS}>")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, text_key, runs)``: where each document repeats ``min_words`` words or more of earlier lines.

    Earlier means a smaller doc_id, or a higher place in the same text. Runs are
    lists of start and end (exclusive), counted in lines that aren't blank.

    Anchors that occur once are dropped after a count. The windows of the others
    are grouped by their whole content, and every one but the first is a repeat.
    A match reaches as far to both sides as any earlier text goes on alike, since
    each part of it is a window of its own. Each repeat is joined with one first
    occurrence, so the work grows with the number of lines, not with the square of
    a line's frequency. Both sides of a join are stored first, so that Spark can split a
    very frequent line or passage over several tasks.
    """
    prints = stored(fingerprints(docs, min_words), "line-fingerprints")
    repeated = prints.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    repeated = stored(repeated, "repeated-anchors")
    shared = prints.join(repeated, "anchor", "left_semi").select("doc_id", "text_key", F.inline("windows"))
    shared = stored(shared, "line-windows")
    place = F.struct("doc_id", "text_key", "start")
    first = shared.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = stored(first.select("hash", "first"), "first-windows")
    later = shared.join(first, "hash").where(~place.eqNullSafe(F.col("first")))
    return later.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("runs"))


def without_runs(text: str | None, runs: list | None) -> tuple[str | None, int]:
    """``text`` without the lines of ``runs``, and how many lines that removed.

    Blank lines inside a run go with it.
    """
    if text is None or runs is None or not len(runs):
        return text, 0
    lines = text.split("\n")
    real = [i for i, line in enumerate(lines) if line.strip()]
    edges = np.zeros(len(lines) + 1, np.int64)
    for run in runs:
        edges[real[run["start"]]] += 1
        edges[real[run["end"] - 1] + 1] -= 1
    kept = edges.cumsum()[:-1] == 0
    return "\n".join(line for line, keep in zip(lines, kept, strict=True) if keep), int((~kept).sum())


def deduplicated(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with its ``text`` left over and ``removed_lines``.

    A run of whole lines with ``min_words`` words or more stays where it occurs
    first, by doc_id and then by place in the text, and goes everywhere else. Shorter
    repeats stay. Rows equal in doc_id and text count as one document and keep the
    same lines. Null, blank and very long texts are fine; a null text stays null; rows
    without doc_id come before all others. Other columns only pass through.
    """

    @F.pandas_udf("text string, removed_lines int")
    def cut(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_runs(t, r) for t, r in zip(text, runs, strict=True)], columns=["text", "removed_lines"])

    runs = repeated_runs(docs, min_words).select(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"), "runs")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("bigint").alias("id"), text_key().alias("key"))
    rows = rows.join(runs, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("key") == F.col("of_key")), "left")
    return rows.select("doc", cut("doc.text", "runs").alias("cut")).select("doc", "cut.*")
