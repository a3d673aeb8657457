"""Jobs over the topic dumps: decoding, rejects, live points and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.config import EVENT_COLUMNS, SERIES_POINTS
from clickpulse.operators import messages
from clickpulse.session import work_dir
from clickpulse.sources.tables import read_table
from clickpulse.sources.topics import stream_dump
from clickpulse.streaming.ingest import TopicIngest


def events_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid event messages decoded into typed events."""
    decoded = messages.decode_event_messages(read_table(spark, data_dir, "event_messages"))
    return decoded.select("partition", "offset", *EVENT_COLUMNS)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event messages that cannot be decoded, with the reason."""
    return messages.message_rejects(read_table(spark, data_dir, "event_messages"))


def counts_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts messages as one row per message and event type."""
    return messages.counts_rows(read_table(spark, data_dir, "count_messages"))


def live_points_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid counts message as a zero-filled view/cart/purchase point."""
    return messages.live_points(read_table(spark, data_dir, "count_messages"))


def counts_dedup_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live points with re-sent counts messages removed."""
    return messages.dedup_points(read_table(spark, data_dir, "count_messages"))


def latest_live_points(spark: SparkSession, data_dir: str, n: int = SERIES_POINTS) -> DataFrame:
    """The newest ``n`` points of the counts topic dump, oldest first."""
    return messages.latest_points(messages.live_points(read_table(spark, data_dir, "count_messages")), n)


def message_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly delivery delay statistics of event messages."""
    return messages.message_lag_stats(read_table(spark, data_dir, "event_messages"))


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than 10 minutes behind their partition's newest event time."""
    return messages.late_events(read_table(spark, data_dir, "event_messages"))


def stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid event messages without re-sent copies."""
    return messages.drop_resent_messages(read_table(spark, data_dir, "event_messages"))


def topic_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the event topic as typed tables; what became of the messages of each day."""
    job = TopicIngest(spark, work_dir(spark, "topic_ingest"))
    return job.run_available(stream_dump(spark, data_dir, "event_messages"))


# DuckDB SQL of the results above, over the topic dumps, used to check them.
EVENT_MESSAGES_SQL = r"""
classified AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value,
         CASE WHEN value IS NULL OR value = '' THEN 'empty'
              WHEN NOT COALESCE(TRY(json_valid(value)), false) THEN 'malformed'
              WHEN TRY(json_type(value)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
              WHEN TRY(json_type(value, '$.event_type')) IS DISTINCT FROM 'VARCHAR' THEN 'no_event_type'
         END AS reason
  FROM event_messages
),
decoded AS (
  SELECT "partition", "offset", "timestamp", value,
         NULLIF(json_extract_string(value, '$.event_time'), '') AS event_time,
         json_extract_string(value, '$.event_type') AS event_type,
         CASE WHEN regexp_full_match(json_extract_string(value, '$.product_id'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.product_id') AS BIGINT) END AS product_id,
         CASE WHEN regexp_full_match(json_extract_string(value, '$.category_id'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.category_id') AS BIGINT) END AS category_id,
         NULLIF(json_extract_string(value, '$.category_code'), '') AS category_code,
         NULLIF(json_extract_string(value, '$.brand'), '') AS brand,
         CASE WHEN regexp_full_match(json_extract_string(value, '$.price'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(json_extract_string(value, '$.price') AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(json_extract_string(value, '$.user_id'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.user_id') AS BIGINT) END AS user_id,
         NULLIF(json_extract_string(value, '$.user_session'), '') AS user_session
  FROM classified WHERE reason IS NULL
),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
                 THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS event_ts
  FROM decoded
)"""

EVENTS_FROM_JSON_SQL = (
    "WITH "
    + EVENT_MESSAGES_SQL
    + """
SELECT "partition", "offset", event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session FROM decoded"""
)

MESSAGE_REJECTS_SQL = (
    "WITH "
    + EVENT_MESSAGES_SQL
    + '\nSELECT "partition", "offset", value, reason FROM classified WHERE reason IS NOT NULL'
)

COUNTS_MESSAGES_SQL = """
kept AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value FROM count_messages
  WHERE key = 'event_type_agg' AND COALESCE(TRY(json_valid(value)), false)
    AND TRY(json_type(value)) = 'OBJECT'
),
entries AS (
  SELECT k."partition", k."offset", k."timestamp", e.key AS event_type, e.type AS t, e.value AS v
  FROM kept k, json_each(k.value) e
),
good AS (
  SELECT "partition", "offset" FROM entries GROUP BY ALL HAVING bool_and(t IN ('UBIGINT', 'BIGINT'))
),
counted AS (
  SELECT e."partition", e."offset", e."timestamp", e.event_type, CAST(e.v AS BIGINT) AS event_count
  FROM entries e SEMI JOIN good USING ("partition", "offset")
),
points AS (
  SELECT "partition", "offset", ANY_VALUE("timestamp") AS point_time,
         COALESCE(SUM(event_count) FILTER (WHERE event_type = 'view'), 0) AS view_count,
         COALESCE(SUM(event_count) FILTER (WHERE event_type = 'cart'), 0) AS cart_count,
         COALESCE(SUM(event_count) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_count,
         string_agg(event_type || '=' || event_count, ',' ORDER BY event_type) AS payload
  FROM counted GROUP BY "partition", "offset"
)"""

COUNTS_FROM_JSON_SQL = (
    "WITH "
    + COUNTS_MESSAGES_SQL
    + '\nSELECT "partition", "offset", "timestamp" AS message_time, event_type, event_count FROM counted'
)

LIVE_POINTS_ALL_SQL = (
    "WITH "
    + COUNTS_MESSAGES_SQL
    + """
SELECT "partition", "offset", point_time, CAST(view_count AS BIGINT) AS view_count,
       CAST(cart_count AS BIGINT) AS cart_count, CAST(purchase_count AS BIGINT) AS purchase_count FROM points"""
)

COUNTS_DEDUP_SERIES_SQL = (
    "WITH "
    + COUNTS_MESSAGES_SQL
    + """
SELECT "partition", MIN("offset") AS "offset", point_time, CAST(view_count AS BIGINT) AS view_count,
       CAST(cart_count AS BIGINT) AS cart_count, CAST(purchase_count AS BIGINT) AS purchase_count
FROM points GROUP BY "partition", point_time, payload, view_count, cart_count, purchase_count"""
)

LIVE_SERIES_SQL = (
    "WITH "
    + COUNTS_MESSAGES_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY point_time, "partition", "offset") AS INTEGER) AS position, point_time,
       CAST(view_count AS BIGINT) AS view_count, CAST(cart_count AS BIGINT) AS cart_count,
       CAST(purchase_count AS BIGINT) AS purchase_count
FROM (SELECT * FROM points ORDER BY point_time DESC, "partition" DESC, "offset" DESC LIMIT 15)"""
)

STREAM_LATE_EVENTS_SQL = (
    "WITH "
    + EVENT_MESSAGES_SQL
    + """,
t AS (SELECT *, MAX(event_ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM timed WHERE event_ts IS NOT NULL)
SELECT "partition", "offset", event_ts AS event_time, event_type,
       CAST(epoch(newest) - epoch(event_ts) AS BIGINT) AS lateness_seconds
FROM t WHERE epoch(newest) - epoch(event_ts) > 600"""
)

STREAM_MESSAGE_DEDUP_SQL = (
    "WITH "
    + EVENT_MESSAGES_SQL
    + """,
t AS (SELECT *, MAX("timestamp") OVER (PARTITION BY "partition", value ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_copy
      FROM decoded)
SELECT "partition", "offset", event_type, brand FROM t
WHERE newest_copy IS NULL OR "timestamp" - newest_copy > INTERVAL 10 MINUTE"""
)

TOPIC_INGEST_JOB_SQL = (
    "WITH "
    + EVENT_MESSAGES_SQL
    + """,
t AS (SELECT "partition", "offset", "timestamp",
             MAX("timestamp") OVER (PARTITION BY "partition", value ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_copy
      FROM decoded)
SELECT CAST(c."timestamp" AS DATE) AS arrival_day,
       COALESCE(reason, CASE WHEN t."timestamp" - newest_copy <= INTERVAL 10 MINUTE THEN 'copy' ELSE 'stored' END) AS outcome,
       COUNT(*) AS messages
FROM classified c LEFT JOIN t USING ("partition", "offset") GROUP BY ALL"""
)
