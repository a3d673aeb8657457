"""Decoding the event and counts topics, and per-message stream diagnostics.

A topic is a frame ``(topic, partition, offset, timestamp, key, value)``;
``(partition, offset)`` identifies a message.  Malformed messages are never
fatal: they are routed to a rejects frame with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.config import COUNTS_KEY, EVENT_COLUMNS, ID_COLUMNS, PRICE_COLUMN
from clickpulse.functions.json_codec import (
    counts_map,
    is_json_object,
    json_field_type,
    parsed_json,
    sorted_counts_json,
)
from clickpulse.functions.parsing import blank_to_null, event_timestamp, parse_long, parse_price, utc_hour
from clickpulse.operators.sequence import prior_max
from clickpulse.sources.store import written

MESSAGE_KEYS = ("partition", "offset")


_FIELDS_STRUCT = "struct<" + ",".join(f"{c}:string" for c in EVENT_COLUMNS) + ">"


def classify_event_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``reject_reason`` (NULL when valid) and the decoded fields.

    The reason is the first that applies: 'empty' (NULL or ""), 'malformed'
    (not one complete JSON object), 'no_event_type' (missing, null or not a
    JSON string).  Fields other than event_type that are "", null or missing
    become NULL; ids and price are parsed as in the typed event log.

    Each message is parsed once into a VARIANT and cast once to a struct of
    the nine fields as text (numbers keep their JSON text).
    """
    value = F.col("value")
    parsed = messages.withColumn("_json", parsed_json(value))
    j = F.col("_json")
    reason = (
        F.when(value.isNull() | (value == ""), F.lit("empty"))
        .when(~is_json_object(value, j), F.lit("malformed"))
        .when(F.coalesce(json_field_type(j, "event_type") != "STRING", F.lit(True)), F.lit("no_event_type"))
    )
    staged = parsed.select(
        *messages.columns,
        reason.alias("reject_reason"),
        F.try_variant_get(j, "$", _FIELDS_STRUCT).alias("_f"),
    )
    fields = event_fields()
    return staged.select(*messages.columns, "reject_reason", *fields)


def is_valid_event_message(value: str = "value"):
    """A JSON object whose event_type is a JSON string ("" allowed).

    The cheap text test runs first, so only object-like text is parsed; a
    parse failure, a non-object or a missing or non-string event_type fails.
    """
    v = F.col(value)
    parsed = parsed_json(v)
    typed = F.coalesce(json_field_type(parsed, "event_type") == "STRING", F.lit(False))
    return v.rlike(r"^\s*\{") & typed & is_json_object(v, parsed)


def event_fields(struct_col: str = "_f") -> list:
    """The nine typed event fields from a struct of the fields as text."""
    out = []
    for c in EVENT_COLUMNS:
        text = F.col(struct_col).getField(c)
        if c == "event_type":
            out.append(text.alias(c))
        elif c in ID_COLUMNS:
            out.append(parse_long(blank_to_null(text)).alias(c))
        elif c == PRICE_COLUMN:
            out.append(parse_price(blank_to_null(text)).alias(c))
        else:
            out.append(blank_to_null(text).alias(c))
    return out


def decode_event_messages(messages: DataFrame) -> DataFrame:
    """Valid messages as typed events, with partition, offset and timestamp.

    Fields are read by name with ``from_json`` into text (numbers keep their
    JSON text) in a projection of their own, so each message is read once;
    validity was already decided by the strict parser, on which both
    readers agree.
    """
    staged = messages.where(is_valid_event_message()).select(
        "partition", "offset", "timestamp", "value", F.from_json("value", _FIELDS_STRUCT).alias("_f")
    )
    return staged.select("partition", "offset", "timestamp", "value", *event_fields())


def message_rejects(messages: DataFrame) -> DataFrame:
    """(partition, offset, value, reason) for every message that cannot be decoded."""
    classified = classify_event_messages(messages)
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "value", F.col("reject_reason").alias("reason")
    )


def timed_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages whose event_time parses, with ``event_ts``."""
    decoded = decode_event_messages(messages).withColumn("event_ts", event_timestamp("event_time"))
    return decoded.where(F.col("event_ts").isNotNull())


def decode_counts_messages(messages: DataFrame, key: str = COUNTS_KEY) -> DataFrame:
    """Kept counts messages with their payload as ``counts`` (a non-empty map).

    Kept: key exactly ``key`` and a JSON object of one or more integer
    entries.  Everything else (other or NULL keys, {}, arrays, malformed
    text, counts written as strings) is dropped.
    """
    decoded = messages.where(F.col("key") == key).withColumn("counts", counts_map("value"))
    return decoded.where(F.col("counts").isNotNull() & (F.size("counts") > 0)).select(
        "partition", "offset", "timestamp", "counts"
    )


def counts_rows(messages: DataFrame, key: str = COUNTS_KEY) -> DataFrame:
    """(partition, offset, message_time, event_type, event_count): one row per entry."""
    decoded = decode_counts_messages(messages, key)
    return decoded.select(
        "partition",
        "offset",
        F.col("timestamp").alias("message_time"),
        F.explode("counts").alias("event_type", "event_count"),
    )


def live_points(messages: DataFrame, key: str = COUNTS_KEY) -> DataFrame:
    """(partition, offset, point_time, view/cart/purchase counts), zero-filled."""
    decoded = decode_counts_messages(messages, key)
    counts = F.col("counts")
    return decoded.select(
        "partition",
        "offset",
        F.col("timestamp").alias("point_time"),
        *[
            F.coalesce(F.try_element_at(counts, F.lit(t)), F.lit(0)).cast("bigint").alias(f"{t}_count")
            for t in ("view", "cart", "purchase")
        ],
    )


def latest_points(points: DataFrame, n: int) -> DataFrame:
    """The newest ``n`` points, oldest first, numbered 1 to ``n``.

    The top-n is taken with a distributed top-k (each task keeps ``n`` rows),
    so only ``n`` rows ever meet in one place.
    """
    order = [F.col("point_time").desc(), F.col("partition").desc(), F.col("offset").desc()]
    newest = points.orderBy(*order).limit(n)
    w = Window.orderBy("point_time", "partition", "offset")
    return newest.select(
        F.row_number().over(w).cast("int").alias("position"),
        "point_time",
        "view_count",
        "cart_count",
        "purchase_count",
    )


def dedup_points(messages: DataFrame, key: str = COUNTS_KEY) -> DataFrame:
    """Live points without re-sent copies.

    Copies share partition, timestamp and the decoded count object (entry
    order ignored); the lowest offset stands for them.  Grouping on these
    keys is a plain aggregation, so a large group of copies is reduced on
    the map side.
    """
    decoded = decode_counts_messages(messages, key)
    counts = F.col("counts")
    keyed = decoded.select(
        "partition",
        "offset",
        F.col("timestamp").alias("point_time"),
        sorted_counts_json(counts).alias("_payload"),
        *[
            F.coalesce(F.try_element_at(counts, F.lit(t)), F.lit(0)).cast("bigint").alias(f"{t}_count")
            for t in ("view", "cart", "purchase")
        ],
    )
    return keyed.groupBy("partition", "point_time", "_payload", "view_count", "cart_count", "purchase_count").agg(
        F.min("offset").alias("offset")
    ).select("partition", "offset", "point_time", "view_count", "cart_count", "purchase_count")


def message_lag_stats(messages: DataFrame, late_seconds: float = 60.0, accuracy: int = 10000) -> DataFrame:
    """Per UTC hour of arrival: messages, late messages and the lag distribution.

    lag = timestamp - event_time in seconds.  Counts and maximum are exact;
    the median and 99th percentile come from a mergeable quantile sketch
    whose rank error is at most 1/``accuracy`` of the hour's messages.
    """
    timed = timed_messages(messages)
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    return (
        timed.select(utc_hour("timestamp").alias("hour_start"), lag.alias("lag"))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("lag") > late_seconds).alias("late_messages"),
            F.max("lag").alias("max_lag"),
            F.percentile_approx("lag", 0.5, accuracy).alias("p50_lag"),
            F.percentile_approx("lag", 0.99, accuracy).alias("p99_lag"),
        )
    )


def late_events(messages: DataFrame, allowed_seconds: int = 600, offsets_per_bucket: int = 1_000_000) -> DataFrame:
    """Messages whose event time trails the partition's newest earlier event time.

    Per partition in offset order, a message is late when its event_time is
    more than ``allowed_seconds`` behind the greatest event_time among the
    earlier offsets.  The running maximum is computed per offset range and
    stitched across ranges, so a busy partition is spread over many tasks.
    The few decoded columns are written first, as the scan reads them twice.
    """
    timed = written(timed_messages(messages).select("partition", "offset", "event_ts", "event_type"), "timed_messages")
    bucketed = timed.withColumn("_bucket", F.floor(F.col("offset") / F.lit(offsets_per_bucket)))
    with_prior = prior_max(bucketed, ["partition"], "_bucket", "offset", "event_ts", "_newest_before")
    lateness = F.unix_seconds("_newest_before") - F.unix_seconds("event_ts")
    return with_prior.where(lateness > allowed_seconds).select(
        "partition",
        "offset",
        F.col("event_ts").alias("event_time"),
        "event_type",
        lateness.alias("lateness_seconds"),
    )


def drop_resent_messages(
    messages: DataFrame, within_seconds: int = 600, offsets_per_bucket: int = 1_000_000
) -> DataFrame:
    """Valid messages that are not copies, with their event_type and brand.

    A copy repeats the exact value text of an earlier offset of its
    partition whose timestamp is at most ``within_seconds`` earlier, i.e. the
    newest timestamp among earlier identical messages is recent enough.
    Identical texts are grouped by partition and SHA-256, and large groups of
    copies are split by offset range, never gathered in one task.  The few
    decoded columns are written first, as the scan reads them twice.
    """
    text = F.unhex(F.sha2("value", 256)).alias("_text")
    decoded = written(
        decode_event_messages(messages).select("partition", "offset", "timestamp", text, "event_type", "brand"),
        "decoded_messages",
    )
    bucketed = decoded.withColumn("_bucket", F.floor(F.col("offset") / F.lit(offsets_per_bucket)))
    with_prior = prior_max(bucketed, ["partition", "_text"], "_bucket", "offset", "timestamp", "_newest_copy")
    is_copy = F.col("_newest_copy").isNotNull() & (
        F.unix_micros("timestamp") - F.unix_micros("_newest_copy") <= F.lit(within_seconds * 1_000_000)
    )
    return with_prior.where(~is_copy).select("partition", "offset", "event_type", "brand")
