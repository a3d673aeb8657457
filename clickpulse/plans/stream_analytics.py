"""Event-time analytics over the event topic, run as streams until drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.messages import timed_messages
from clickpulse.operators.sequence import gap_sessions
from clickpulse.plans.messages import EVENT_MESSAGES_SQL
from clickpulse.session import work_dir
from clickpulse.sources.tables import read_table
from clickpulse.sources.topics import stream_dump
from clickpulse.streaming import event_time as et


def _over_topic(spark: SparkSession, data_dir: str, name: str, totals: et.Totals, merge_every: int = 100) -> DataFrame:
    """``totals`` after a stream over the whole event topic."""
    job = et.StreamTotals(spark, work_dir(spark, name), totals, merge_every)
    return job.run_available(stream_dump(spark, data_dir, "event_messages"))


def event_time_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts per type in 2-second event-time windows."""
    return _over_topic(spark, data_dir, "window_counts", et.window_type_counts())


def stream_sliding_brand_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per brand in 10-minute windows sliding every 5 minutes."""
    return _over_topic(spark, data_dir, "sliding_views", et.sliding_brand_views())


def stream_distinct_users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per event-time hour."""
    return _over_topic(spark, data_dir, "hourly_users", et.hourly_distinct_users())


def stream_brand_running_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running view, cart and purchase counts per brand, in a report table updated after each micro-batch."""
    return _over_topic(spark, data_dir, "running_report", et.running_brand_report(), merge_every=1)


def session_windows_of(messages: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per-user gap sessions over decoded messages, independent of arrival order.

    Sessions are numbered over distinct (user, event time) rows with the
    bucketed gap scan, then messages are counted per session.
    """
    timed = timed_messages(messages).where(F.col("user_id").isNotNull())
    numbered = gap_sessions(timed, ["user_id"], "event_ts", gap_seconds)
    joined = timed.join(numbered, ["user_id", "event_ts"])
    return joined.groupBy("user_id", "session_number").agg(
        F.min("event_ts").alias("session_start"),
        (F.max("event_ts") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
        *et.session_counts(),
    ).drop("session_number")


def stream_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user sessions (gaps under 30 minutes) over the whole retained topic."""
    return session_windows_of(read_table(spark, data_dir, "event_messages"))


# DuckDB SQL of the results above, over the topic dump, used to check them.
EVENT_TIME_WINDOW_COUNTS_SQL = (
    "WITH "
    + EVENT_MESSAGES_SQL
    + """
SELECT make_timestamp((epoch_us(event_ts) // 2000000 + 1) * 2000000) AS window_end, event_type,
       COUNT(*) AS event_count
FROM timed WHERE event_ts IS NOT NULL GROUP BY ALL"""
)

STREAM_SLIDING_BRAND_VIEWS_SQL = (
    "WITH "
    + EVENT_MESSAGES_SQL
    + """,
w AS (SELECT brand, (epoch_us(event_ts) // 300000000 - j) * 300000000 AS s
      FROM timed, (VALUES (0), (1)) AS shift(j)
      WHERE event_ts IS NOT NULL AND event_type = 'view' AND brand IS NOT NULL)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end, brand, COUNT(*) AS views
FROM w GROUP BY ALL"""
)

STREAM_DISTINCT_USERS_EXACT_SQL = (
    "WITH "
    + EVENT_MESSAGES_SQL
    + """
SELECT date_trunc('hour', event_ts) AS hour_start, COUNT(DISTINCT user_id) AS users
FROM timed WHERE event_ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"""
)

STREAM_BRAND_RUNNING_REPORT_SQL = (
    "WITH "
    + EVENT_MESSAGES_SQL
    + """
SELECT brand, NULLIF(COUNT(*) FILTER (WHERE event_type = 'view'), 0) AS view_count,
       NULLIF(COUNT(*) FILTER (WHERE event_type = 'cart'), 0) AS cart_count,
       NULLIF(COUNT(*) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_count
FROM decoded WHERE brand IS NOT NULL AND event_type IN ('view', 'cart', 'purchase') GROUP BY brand"""
)

STREAM_SESSION_WINDOWS_SQL = (
    "WITH "
    + EVENT_MESSAGES_SQL
    + """,
t AS (SELECT * FROM timed WHERE event_ts IS NOT NULL AND user_id IS NOT NULL),
d AS (SELECT DISTINCT user_id, event_ts FROM t),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) IS NULL
                       OR event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) >= INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS opens FROM d),
n AS (SELECT user_id, event_ts, SUM(opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS sn FROM g)
SELECT t.user_id, MIN(t.event_ts) AS session_start, MAX(t.event_ts) + INTERVAL 30 MINUTE AS session_end,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE event_type = 'view') AS views,
       COUNT(*) FILTER (WHERE event_type = 'cart') AS carts,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM t JOIN n USING (user_id, event_ts) GROUP BY t.user_id, n.sn"""
)
