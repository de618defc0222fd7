"""Jobs over the log of user events (``events``)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.funnel import funnel
from tidepool.sources.tables import read_table

BUYING_STEPS = ("view", "click", "purchase")


def events_funnel(spark: SparkSession, tables_root: str, steps: Sequence[str] = BUYING_STEPS, within: timedelta = timedelta(hours=24)) -> DataFrame:
    """How many users take the given steps in order and in time, to see where they drop out before buying."""
    return funnel(read_table(spark, tables_root, "events"), steps, within)


EVENTS_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL),
a AS (SELECT user_id, ts AS start, ts AS at FROM e WHERE event_type = 'view'),
b AS (SELECT user_id, a.start, min(e.ts) AS at FROM a JOIN e USING (user_id) WHERE event_type = 'click' AND ts > a.at AND ts <= a.start + INTERVAL 24 HOUR GROUP BY ALL),
c AS (SELECT user_id, b.start, min(e.ts) AS at FROM b JOIN e USING (user_id) WHERE event_type = 'purchase' AND ts > b.at AND ts <= b.start + INTERVAL 24 HOUR GROUP BY ALL)
SELECT 1 AS step, 'view' AS event_type, count(DISTINCT user_id) AS users FROM a
UNION ALL SELECT 2, 'click', count(DISTINCT user_id) FROM b
UNION ALL SELECT 3, 'purchase', count(DISTINCT user_id) FROM c
"""

SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_id, CAST(ts AS TIMESTAMP) AS ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS starts FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM s)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events FROM n GROUP BY user_id, session
"""
