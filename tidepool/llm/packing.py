"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import functools
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import held, stored

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 0
#: The vocabulary's special token and its id; it counts as one wherever a text holds it.
SPECIAL_TOKEN, SPECIAL_ID = "<|endoftext|>", 50256
BLOCK_CHARS = 1 << 20
KEPT_CHUNKS = 300_000
#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Odd(Exception):
    """White space, or the end of the text, next to the space a text was cut at."""


class ChunkTokens(dict):
    """Token ids, as bytes, of words that follow a single space.

    A token never reaches over a single space between two other characters, so
    a text can be cut there and each distinct word be tokenized once. At most
    ``KEPT_CHUNKS`` words are remembered.
    """

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise _Odd
        if len(self) >= KEPT_CHUNKS:
            self.clear()
        self[chunk] = ids = array("I", self.encode(" " + chunk)).tobytes()
        return ids

    def of_text(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a whole text."""
        return array("I", [SPECIAL_ID]).tobytes().join(map(self._of_part, text.split(SPECIAL_TOKEN)))

    def _of_part(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        try:
            found, start = [], 0
            while start < len(text):
                end = text.find(" ", start + BLOCK_CHARS)
                if end == len(text) - 1:
                    raise _Odd
                chunks = text[start : end if end > 0 else None].split(" ")
                if start == 0:
                    first = chunks.pop(0)
                    if first and first[-1].isspace() or not first and chunks:
                        raise _Odd
                    found.append(array("I", self.encode(first)).tobytes())
                found += map(self.__getitem__, chunks)
                start = end + 1 if end > 0 else len(text)
            return b"".join(found)
        except _Odd:
            return array("I", self.encode(text)).tobytes()


def chunk_tokens(tokenizer_dir: str | None) -> ChunkTokens:
    """The tokenizer, by default of the folder that TOKENIZER_DIR names."""
    return held(ChunkTokens, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))


def token_pieces(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: the documents' tokens in pieces of at most ``capacity``.

    A document is its text's token ids and an end id; a null text has the end id
    alone. Only documents longer than ``capacity`` are cut, and then only the
    first piece is shorter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = chunk_tokens(tokenizer_dir)
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = tokens.of_text(text or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total, capacity), total]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it of every size, by best fit over decreasing sizes.

    Bins are grouped by free space; one bit for each free space that some bin
    has finds the tightest fit at once.
    """
    bins, places = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_mask = opened = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fitting := free_mask >> size:
            free = size + (fitting & -fitting).bit_length() - 1
            into = by_free[free].pop()
            if not by_free[free]:
                free_mask ^= 1 << free
        else:
            free, into, opened = capacity, opened, opened + 1
        bins[item], places[item] = into, capacity - free
        by_free[free - size].append(into)
        free_mask |= 1 << (free - size)
    return bins, places


def pack(items: DataFrame, capacity: int = 2048, bins_per_task: int = 200_000, nearly_full: float = 0.99) -> DataFrame:
    """Put ``items`` into bins of ``capacity``: adds ``sequence_id`` and ``offset``.

    ``length`` is an item's size, from 1 to ``capacity``. Every task packs its own
    share by best fit. Bins that are nearly full are done; the others go on as
    items of the next round, where fewer tasks each get the bins of several. A
    task gets about ``bins_per_task`` bins, whatever the input. The rounds end
    with one that needs a single task, or when the one before left more than 99
    bins in a hundred open and unmerged.
    """
    names = items.columns
    items = stored(items, "items")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in items.dtypes) + ", bin bigint, place bigint, closed boolean"

    def run(last: bool):
        def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            frames = [b for b in batches if len(b)]
            if not frames:
                return
            rows = pd.concat(frames, ignore_index=True).sort_values(["bin", "place"], ignore_index=True)
            old, number = np.unique(rows["bin"].to_numpy(), return_inverse=True)
            sizes = np.bincount(number, rows["length"]).astype(np.int64)
            bins, places = best_fit(sizes, capacity)
            named = np.zeros(bins.max() + 1, np.int64)
            named[bins[::-1]] = old[::-1]
            filled = np.bincount(bins, sizes)
            rows["place"] += places[number]
            rows["bin"] = named[bins[number]]
            rows["closed"] = last | (filled[bins[number]] >= nearly_full * capacity)
            yield rows

        return of_task

    bins = items.withColumn("bin", F.monotonically_increasing_id()).withColumn("place", F.lit(0).cast("bigint"))
    done, before = [], None
    while True:
        count = bins.where("place = 0").count()
        tasks = max(1, -(-count // bins_per_task))
        last = tasks == 1 or (before is not None and count > 0.99 * before)
        packed = stored(bins.repartition(tasks, "bin").mapInPandas(run(last), schema), "bins")
        done.append(packed.where("closed"))
        if last:
            break
        bins, before = packed.where("not closed").drop("closed"), count
    everything = functools.reduce(DataFrame.union, done)
    return everything.select(*names, F.col("bin").alias("sequence_id"), F.col("place").alias("offset"))


def packed_sequences(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of ``docs (doc_id, text)`` with its sequence and its place there.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Repeated
    rows are packed each on their own; an empty table gives no rows; other columns
    are ignored.
    """
    return pack(token_pieces(docs, capacity, tokenizer_dir), capacity)
