"""Alerts when a hashtag is suddenly used far more than in the day before."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidepool.operators.messages import hourly_tags
from tidepool.streaming.kept import SNAPSHOT_EVERY, keep_table, read_kept_table

MIN_COUNT, FACTOR = 5, 3.0
HOURS = 24
#: Hours whose counts share an entry of the state.
SPAN = 30 * HOURS
CHANGE_SCHEMA = "tag string, hour bigint, count bigint, previous bigint"
#: Both counts of an hour only grow, so the highest are the latest.
HIGHEST = {"count": F.max, "previous": F.max}


def bursts(count: np.ndarray, previous: np.ndarray, min_count: int, factor: float) -> np.ndarray:
    """Whether each hour's count is at least ``factor`` times the mean of the 24 hours before."""
    return (count >= min_count) & (count * HOURS >= factor * previous)


class TagHours(StatefulProcessor):
    """Keeps the hourly counts of one tag, 30 days to an entry, and tells which alerts change.

    Every read or write of an entry is a call to the state store. Messages of many days that come
    together would need hundreds of calls a tag if each day had an entry of its own.
    """

    def __init__(self, min_count: int, factor: float):
        self.min_count, self.factor = min_count, factor

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.spans = handle.getMapState("spans", "span bigint", "counts string")

    def _span(self, span: int) -> np.ndarray:
        found = self.spans.getValue((span,)) if self.spans.containsKey((span,)) else None
        return np.array([int(n) for n in found[0].split()], dtype=np.int64) if found else np.zeros(SPAN, dtype=np.int64)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        added: Counter[int] = Counter()
        for part in rows:
            for hour, n in zip(part["hour"], part["n"], strict=True):
                added[int(hour)] += int(n)
        filled = {hour // SPAN for hour in added}
        changed = filled | {(hour + HOURS) // SPAN for hour in added}
        near = {(hour + step) // SPAN for hour in added for step in (-HOURS, 0, HOURS)}
        old = {span: self._span(span) for span in near}
        new = {span: counts.copy() if span in filled else counts for span, counts in old.items()}
        for hour, n in added.items():
            new[hour // SPAN][hour % SPAN] += n
        for span in filled:
            self.spans.updateValue((span,), (" ".join(map(str, new[span].tolist())),))
        found = []
        for span in sorted(changed):
            (count_before, previous_before), (count, previous) = (self._figures(spans, span) for spans in (old, new))
            alert = bursts(count_before, previous_before, self.min_count, self.factor) | bursts(count, previous, self.min_count, self.factor)
            places = np.flatnonzero(alert & ((count != count_before) | (previous != previous_before)))
            if len(places):
                found.append((span * SPAN + places, count[places], previous[places]))
        if found:
            hours, counts, sums = (np.concatenate(column) for column in zip(*found))
            yield pd.DataFrame({"tag": key[0], "hour": hours, "count": counts, "previous": sums})

    @staticmethod
    def _figures(spans: dict[int, np.ndarray], span: int) -> tuple[np.ndarray, np.ndarray]:
        """The count of each hour of a span, and the sum of the 24 hours before it.

        The span before is missing if no hour that changed looks back to it.
        """
        earlier = spans[span - 1][-HOURS:] if span - 1 in spans else np.zeros(HOURS, dtype=np.int64)
        sums = np.concatenate([[0], earlier, spans[span]]).cumsum()
        return spans[span], sums[HOURS:-1] - sums[: -HOURS - 1]

    def close(self) -> None:
        pass


def _counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the uses of a tag in an hour before they are shuffled."""
    for part in parts:
        yield part.groupby(["tag", "hour"], as_index=False).agg(n=("n", "sum"))


def start_tag_bursts(
    stream: DataFrame,
    sink_path: str,
    checkpoint: str,
    min_count: int = MIN_COUNT,
    factor: float = FACTOR,
    trigger: str | None = None,
    state_partitions: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep a table of the hours in which a tag bursts.

    A tag bursts in an hour of message creation if it has at least ``min_count`` uses there, and at
    least ``factor`` times its mean over the 24 hours before. Redelivered messages don't
    count again, and late ones count in the hour of their creation, which may also
    end an alert. The state has an entry for each tag and 30 days. Needs state in RocksDB
    (:func:`tidepool.streaming.messages.use_rocksdb_state`).
    """
    hour = F.floor(F.unix_seconds("hour_start") / F.lit(3600)).alias("hour")
    uses = hourly_tags(stream).select("tag", hour, F.lit(1).cast("bigint").alias("n")).mapInPandas(_counted, "tag string, hour bigint, n bigint")
    changes = uses.groupBy("tag").transformWithStateInPandas(TagHours(min_count, factor), CHANGE_SCHEMA, "Update", "None")
    return keep_table(changes, HIGHEST, sink_path, checkpoint, trigger, state_partitions, snapshot_every)


def read_tag_bursts(spark: SparkSession, sink_path: str, min_count: int = MIN_COUNT, factor: float = FACTOR) -> DataFrame:
    """``(hour_start, tag, count, previous)`` of all alerts that still hold; give the limits of :func:`start_tag_bursts`."""
    found = read_kept_table(spark, CHANGE_SCHEMA, HIGHEST, sink_path)
    holds = (F.col("count") >= min_count) & (F.col("count") * HOURS >= F.lit(factor) * F.col("previous"))
    return found.where(holds).select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "tag", "count", "previous")
