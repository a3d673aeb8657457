"""The live counters, their restarts and replays, and the dashboard's live series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import SERIES_POINTS
from clickpulse.operators.messages import latest_points, live_points
from clickpulse.plans.messages import EVENT_MESSAGES_SQL, LIVE_SERIES_SQL
from clickpulse.session import work_dir
from clickpulse.sources.store import list_dirs
from clickpulse.sources.tables import read_table
from clickpulse.sources.topics import stream_dump
from clickpulse.streaming.live_counters import LiveCounters, batch_counts, batch_preview


def latest_generation(spark: SparkSession, root: str) -> LiveCounters | None:
    """The newest deployment generation of the counters below ``root``."""
    gens = sorted(int(d.split("=", 1)[1]) for d in list_dirs(spark, root) if d.startswith("generation="))
    return LiveCounters(spark, f"{root}/generation={gens[-1]}") if gens else None


def replay_counters(spark: SparkSession, messages: DataFrame, root: str) -> LiveCounters:
    """Rebuild the counters from a whole topic, a streaming frame, as a new generation.

    The new generation has a fresh checkpoint and empty outputs; readers take
    the newest generation, so nothing written before the replay is visible.
    """
    current = latest_generation(spark, root)
    n = 0 if current is None else int(current.root.rsplit("=", 1)[1]) + 1
    job = LiveCounters(spark, f"{root}/generation={n}")
    job.run_available(messages)
    return job


def counted_topic(spark: SparkSession, data_dir: str, name: str) -> LiveCounters:
    """The live counters after a run over the whole event topic."""
    job = LiveCounters(spark, work_dir(spark, name))
    job.run_available(stream_dump(spark, data_dir, "event_messages"))
    return job


def live_counters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live counters over the event topic; the per-batch counts."""
    return counted_topic(spark, data_dir, "live_counters").batch_counts()


def live_dashboard_job(spark: SparkSession, data_dir: str, n: int = SERIES_POINTS) -> DataFrame:
    """Count the event topic and feed a line chart from the counts messages alone.

    One row per published batch with its view, cart and purchase counts;
    ``chart_position`` numbers the newest ``n``, oldest first.
    """
    points = live_points(counted_topic(spark, data_dir, "live_dashboard").counts_topic.read())
    newest = latest_points(points, n).select(F.col("position").alias("chart_position"), "point_time")
    return points.join(newest, "point_time", "left").select(
        F.col("point_time").alias("batch_time"), "view_count", "cart_count", "purchase_count", "chart_position"
    )


def live_history_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count history as keyed-store cells: row key '<epoch millis> ms',
    family 'events', one cell per event type holding its count as text."""
    return counted_topic(spark, data_dir, "live_history_cells").history_cells()


def live_counters_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the count history from the whole retained topic on a fresh checkpoint."""
    root = work_dir(spark, "live_counters_replay")
    return replay_counters(spark, stream_dump(spark, data_dir, "event_messages"), root).history()


def batch_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 2-second batch, the 10 largest category view counts."""
    return batch_preview(batch_counts(read_table(spark, data_dir, "event_messages")))


def stream_live_points(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Keep a points table current from a stream of counts messages; returns the table."""
    points = live_points(messages)
    query = (
        points.writeStream.format("parquet")
        .option("path", f"{root}/points")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/points")


def live_series_job(spark: SparkSession, data_dir: str, n: int = SERIES_POINTS) -> DataFrame:
    """The dashboard's live series: the newest ``n`` points of the counts topic."""
    root = work_dir(spark, "live_series")
    return latest_points(stream_live_points(spark, stream_dump(spark, data_dir, "count_messages"), root), n)


# DuckDB SQL of the results above, over the topic dumps, used to check them.
LIVE_BATCH_COUNTS_SQL = (
    "WITH "
    + EVENT_MESSAGES_SQL
    + """,
r AS (
  SELECT make_timestamp((epoch_ms("timestamp") // 2000 + 1) * 2000 * 1000) AS batch_time, 'type' AS kind,
         event_type AS key FROM decoded
  UNION ALL
  SELECT make_timestamp((epoch_ms("timestamp") // 2000 + 1) * 2000 * 1000), 'category',
         split_part(category_code, '.', 1) FROM decoded
  WHERE event_type = 'view' AND category_code IS NOT NULL
),
counts AS (SELECT batch_time, kind, key, COUNT(*) AS event_count FROM r GROUP BY ALL)"""
)

LIVE_COUNTERS_SQL = LIVE_BATCH_COUNTS_SQL + "\nSELECT * FROM counts"

LIVE_HISTORY_SQL = (
    LIVE_BATCH_COUNTS_SQL + "\nSELECT batch_time, key AS event_type, event_count FROM counts WHERE kind = 'type'"
)

BATCH_TOP_CATEGORIES_SQL = (
    LIVE_BATCH_COUNTS_SQL
    + """
SELECT batch_time, CAST(position AS INTEGER) AS position, category, event_count FROM (
  SELECT batch_time, key AS category, event_count,
         row_number() OVER (PARTITION BY batch_time ORDER BY event_count DESC, key) AS position
  FROM counts WHERE kind = 'category')
WHERE position <= 10"""
)

LIVE_SERIES_JOB_SQL = LIVE_SERIES_SQL

LIVE_HISTORY_CELLS_SQL = (
    LIVE_BATCH_COUNTS_SQL
    + """
SELECT CAST(epoch_ms(batch_time) AS VARCHAR) || ' ms' AS row_key, 'events' AS family, key AS qualifier,
       CAST(event_count AS VARCHAR) AS value
FROM counts WHERE kind = 'type'"""
)

LIVE_DASHBOARD_JOB_SQL = (
    LIVE_BATCH_COUNTS_SQL
    + """,
points AS (
  SELECT batch_time, CAST(COALESCE(SUM(event_count) FILTER (WHERE key = 'view'), 0) AS BIGINT) AS view_count,
         CAST(COALESCE(SUM(event_count) FILTER (WHERE key = 'cart'), 0) AS BIGINT) AS cart_count,
         CAST(COALESCE(SUM(event_count) FILTER (WHERE key = 'purchase'), 0) AS BIGINT) AS purchase_count
  FROM counts WHERE kind = 'type' GROUP BY batch_time
),
placed AS (SELECT *, row_number() OVER (ORDER BY batch_time DESC) AS back, COUNT(*) OVER () AS n FROM points)
SELECT batch_time, view_count, cart_count, purchase_count,
       CAST(CASE WHEN back <= 15 THEN least(n, 15) + 1 - back END AS INTEGER) AS chart_position
FROM placed"""
)
