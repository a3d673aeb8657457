"""Jobs over the event log itself: scans, quality, dedup, archive, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.config import EVENT_COLUMNS, EVENT_TOPIC
from clickpulse.functions.json_codec import events_to_json
from clickpulse.functions.parsing import utc_day
from clickpulse.operators import quality
from clickpulse.session import work_dir
from clickpulse.sources.events import (
    TYPED_EVENTS_SQL,
    land_csv,
    raw_events,
    read_event_log,
    timed_events,
    typed_events,
    with_line_number,
)
from clickpulse.sources.topics import FileTopic
from clickpulse.streaming.live_counters import LiveCounters


def typed_event_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log under the nine-column typed schema, every row kept."""
    return typed_events(read_event_log(spark, data_dir))


def raw_event_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log as text by header name, blanks and missing fields as ""."""
    return raw_events(read_event_log(spark, data_dir))


def event_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and unparsable values per column, and repeated rows."""
    return quality.event_validation_report(read_event_log(spark, data_dir))


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines of the event log with their counts, written as a table."""
    path = work_dir(spark, "event_dedup")
    quality.dedup_lines(read_event_log(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def distinct_by_day(events: DataFrame) -> DataFrame:
    """The distinct typed events with ``day``, the UTC day of event time."""
    return quality.count_equal_rows(events).drop("occurrences").withColumn("day", utc_day("event_ts"))


def archive_events_by_day(events: DataFrame, path: str, max_rows_per_file: int = 5_000_000) -> None:
    """Write distinct typed events partitioned by UTC day of event time.

    Dynamic partition overwrite replaces only the days present in
    ``events``; rows without a valid event time go to the NULL day.  The rows
    are rebalanced by day first: a quiet day is written by one task, a busy
    one by several.
    """
    archived = distinct_by_day(events).hint("rebalance", "day")
    (
        archived.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("day")
        .parquet(path)
    )


def event_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the typed log by event day and report the rows filed per day."""
    path, events = work_dir(spark, "event_archive"), timed_events(read_event_log(spark, data_dir))
    archive_events_by_day(events, path)
    schema = T.StructType([*events.schema.fields, T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(path).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))


def publish_events(log: DataFrame, topic: FileTopic, partition: int = 0) -> None:
    """Replay a landed event log into the event topic, one keyless JSON message per line.

    ``log`` is a Parquet scan, in which each row's place is known: its offset
    is the number of rows in earlier files plus its own row number, so no
    message is moved or sorted.
    """
    lines = with_line_number(log, "line")
    publish_lines(lines.select("line", *[F.col(f"`{src}`").alias(dst) for src, dst in zip(log.columns[:9], EVENT_COLUMNS)]), topic, partition)


def publish_lines(lines: DataFrame, topic: FileTopic, partition: int = 0) -> None:
    """Append one keyless JSON message for each of the numbered ``lines``, at offsets that go on from the topic's."""
    topic.append_frame(
        lines.select(
            F.lit(partition).alias("partition"),
            (F.col("line") + topic.next_offset(partition)).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(None).cast("string").alias("key"),
            events_to_json().alias("value"),
        )
    )


def publish_csv(spark: SparkSession, csv_path: str, topic: FileTopic, partition: int = 0) -> None:
    """Replay event CSV files into the event topic in file order; all fields are strings, blank or missing ones ""."""
    lines = land_csv(spark, csv_path, work_dir(spark, "csv_landing"))
    publish_lines(lines.select("line", *(F.coalesce(c, F.lit("")).alias(c) for c in EVENT_COLUMNS)), topic, partition)


def replay_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Publish event CSV files to a new topic, count it as a stream, and total the counts over all batches."""
    root = work_dir(spark, "csv_replay")
    topic = FileTopic(spark, f"{root}/event_topic", EVENT_TOPIC)
    publish_csv(spark, csv_path, topic)
    job = LiveCounters(spark, f"{root}/counters", partitions=topic.partitions())
    job.run_available(topic.read_stream())
    return job.batch_counts().groupBy("kind", "key").agg(F.sum("event_count").alias("event_count"))


def event_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event log to a fresh event topic and read the messages back."""
    topic = FileTopic(spark, work_dir(spark, "event_topic"), EVENT_TOPIC)
    publish_events(read_event_log(spark, data_dir), topic)
    return topic.read().select("offset", "key", "value")


# DuckDB SQL of the results above, over the event log, used to check them.
EVENT_VALIDATION_REPORT_SQL = r"""
WITH dup AS (SELECT COALESCE(SUM(n - 1), 0) AS d FROM (
               SELECT COUNT(*) AS n FROM shop_events
               GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
                        user_session)),
cols AS (
  SELECT unnest(['event_time', 'event_type', 'product_id', 'category_id', 'category_code', 'brand', 'price',
                 'user_id', 'user_session']) AS column_name,
         unnest([event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
                 user_session]) AS v
  FROM shop_events
)
SELECT column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE v IS NULL) AS missing,
       COUNT(*) FILTER (WHERE v = '') AS blank,
       COUNT(*) FILTER (WHERE v <> '' AND CASE
         WHEN column_name IN ('product_id', 'category_id', 'user_id')
           THEN NOT regexp_full_match(v, '[+-]?[0-9]+') OR TRY_CAST(v AS BIGINT) IS NULL
         WHEN column_name = 'price'
           THEN NOT regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR TRY_CAST(v AS DOUBLE) IS NULL
         WHEN column_name = 'event_time'
           THEN NOT regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
                OR try_strptime(v, '%Y-%m-%d %H:%M:%S UTC') IS NULL
         ELSE false END) AS unparsable,
       CAST(ANY_VALUE(dup.d) AS BIGINT) AS duplicate_rows
FROM cols, dup GROUP BY column_name"""

EVENT_DEDUP_SQL = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       COUNT(*) AS occurrences
FROM shop_events GROUP BY ALL"""

EVENT_ARCHIVE_BY_DAY_SQL = (
    "WITH "
    + TYPED_EVENTS_SQL
    + """
SELECT CAST(event_ts AS DATE) AS day, COUNT(*) AS rows FROM (SELECT DISTINCT * FROM typed) GROUP BY 1"""
)
