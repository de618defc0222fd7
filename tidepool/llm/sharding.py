"""Spreading records over shards through fixed virtual slots."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.storage import stored

SLOTS = 4096
ROW_BYTES = 16


def record_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot, part, row)`` for every row.

    The slot is a hash of doc_id and text, so neither a repeated doc_id nor a
    repeated text fills a slot by itself. ``part`` and ``row`` tell where the row
    was read.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    row = F.monotonically_increasing_id()
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(data) + F.lit(ROW_BYTES)).cast("bigint").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"),
        F.shiftrightunsigned(row, 33).alias("part"),
        row.alias("row"),
    )


def slot_bytes(rows: DataFrame) -> dict[int, int]:
    """Bytes in every slot that has any; as many entries as there are slots at most."""
    return {r[0]: r[1] for r in rows.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def balanced_map(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """A shard for every slot: the largest slots first, each to the emptiest shard."""
    shard_of, heap = [0] * slots, [(0, 0, shard) for shard in range(shards)]
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        filled, count, shard = heapq.heappop(heap)
        shard_of[slot] = shard
        heapq.heappush(heap, (filled + sizes.get(slot, 0), count + 1, shard))
    return shard_of


def rebalanced_map(shard_of: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """Edit a map for ``shards`` shards, at least as many as before, by moving few slots.

    Slots leave only shards that hold more than an equal share, for the emptiest
    shard, and only while that makes the two more alike.
    """
    shard_of = list(shard_of)
    filled, inside = [0] * shards, [[] for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        filled[shard] += sizes.get(slot, 0)
        inside[shard].append(slot)
    share = sum(filled) / shards
    for shard in range(shards):
        for slot in sorted(inside[shard], key=lambda s: (-sizes.get(s, 0), s)):
            to, size = min(range(shards), key=filled.__getitem__), sizes.get(slot, 0)
            if filled[shard] - size >= share and filled[to] + size < filled[shard]:
                shard_of[slot] = to
                filled[shard] -= size
                filled[to] += size
    return shard_of


def save_map(spark: SparkSession, shard_of: list[int], path: str, version: int) -> None:
    """Add a version of the slot-to-shard map to the table at ``path``; an existing version is refused."""
    rows = spark.createDataFrame(list(enumerate(shard_of)), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path.rstrip('/')}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> list[int]:
    """One version of the map, the latest by default."""
    table = spark.read.parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    rows = table.where(F.col("version") == version).orderBy("virtual_slot").collect()
    return [r["shard"] for r in rows]


def placed(rows: DataFrame, shard_of: list[int]) -> DataFrame:
    """Rows of :func:`record_slots` with their ``shard`` and gapless place in it, ``slot``.

    Places are counted within each part that was read, and the parts' counts are
    then added up, so that a shard's rows never have to meet in one task.
    """
    spark = rows.sparkSession
    mapping = spark.createDataFrame(list(enumerate(shard_of)), "virtual_slot int, shard int")
    rows = rows.join(F.broadcast(mapping), "virtual_slot")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    starts = parts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return rows.withColumn("place", place).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"), "virtual_slot"
    )


def sharded(docs: DataFrame, shards: int = 40, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Every row of ``docs (doc_id, text)`` with its shard; the shards' sizes are near equal.

    Records are hashed to ``slots`` fixed slots, and whole slots go to shards by
    the bytes they hold. With ``map_path`` the map is kept there as version 0, for
    later edits by :func:`rebalanced_map`, and rows are placed by what was kept. A null text has no bytes beyond the
    fixed share of a row; repeated rows keep a place each, though they go to one
    slot; an empty table gives no rows; other columns are ignored.
    """
    rows = stored(record_slots(docs, slots), "slots")
    shard_of = balanced_map(slot_bytes(rows), shards, slots)
    if map_path:
        save_map(docs.sparkSession, shard_of, map_path, 0)
        shard_of = load_map(docs.sparkSession, map_path, 0)
    return placed(rows, shard_of)
