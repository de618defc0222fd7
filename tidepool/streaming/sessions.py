"""User visits from a stream of events, right however late an event arrives."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.running import running
from tidepool.streaming.kept import SNAPSHOT_EVERY, keep_table, read_kept_table

GAP = timedelta(minutes=30)
SLOT_SCHEMA = "user_id bigint, slot bigint, first timestamp, last timestamp, ids array<bigint>"
#: How two versions of a slot make one: slots only ever gain events.
GROWN_SLOT = {"first": F.min, "last": F.max, "ids": lambda c: F.array_distinct(F.flatten(F.collect_list(c)))}


def event_slots(events: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """First and last time and event ids of each user's events, in slots of time as long as ``gap``.

    Events of one slot are less than ``gap`` apart, so they belong to one session
    whatever else happens. A stream's state therefore holds no sessions that
    late events would have to extend or join, and a very active user is spread over slots.
    """
    at = F.col("ts").cast("timestamp")
    slot = F.floor(F.unix_micros(at) / F.lit(gap // timedelta(microseconds=1)))
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return known.groupBy("user_id", slot.alias("slot")).agg(F.min(at).alias("first"), F.max(at).alias("last"), F.collect_set("event_id").alias("ids"))


def sessions(slots: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """``(user_id, session_start, session_end, events)``: slots joined where less than ``gap`` lies between them.

    An event id counts once in a session.
    """
    slots = slots.withColumn("day", F.floor(F.unix_micros("first") / F.lit(86_400_000_000)))
    slots = running(slots, ["user_id"], "day", ["slot"], {"before": (F.max, "last")}, itself=False)
    starts = F.col("before").isNull() | (F.unix_micros("first") - F.unix_micros("before") >= gap // timedelta(microseconds=1))
    slots = running(slots.withColumn("starts", starts.cast("int")), ["user_id"], "day", ["slot"], {"session": (F.sum, "starts")})
    ids = slots.select("user_id", "session", F.explode_outer("ids").alias("event_id"), "first", "last")
    found = ids.groupBy("user_id", "session").agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.count_distinct("event_id").alias("events"))
    return found.drop("session")


def start_sessions(
    stream: DataFrame,
    sink_path: str,
    checkpoint: str,
    gap: timedelta = GAP,
    trigger: str | None = None,
    state_partitions: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep the sessions of a stream of events (event_id, user_id, ts) up to date.

    Read them with :func:`read_sessions` and the same ``gap`` at any time.
    """
    return keep_table(event_slots(stream, gap), GROWN_SLOT, sink_path, checkpoint, trigger, state_partitions, snapshot_every)


def read_sessions(spark: SparkSession, sink_path: str, gap: timedelta = GAP) -> DataFrame:
    """All sessions as of the last trigger; versions outdated by late events don't appear."""
    return sessions(read_kept_table(spark, SLOT_SCHEMA, GROWN_SLOT, sink_path), gap)
