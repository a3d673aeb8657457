"""Event-time aggregations of the event topic as streams.

Each ``Totals`` says how to total one micro-batch, how totals merge, and what
the merged totals mean.  Every message counts, however late it comes: nothing
is ever closed, and late ones add to the totals of their own window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.config import REPORT_METRICS, REPORT_TYPES
from clickpulse.operators.messages import decode_event_messages, timed_messages
from clickpulse.streaming.sinks import EpochTotals

#: Registers of the distinct-user sketches, as a power of two: a standard error of about 0.8%.
SKETCH_SIZE = 14


@dataclass(frozen=True)
class Totals:
    """``partial`` totals a frame of messages by ``keys``; ``merge`` adds such totals up; ``result`` reads them."""

    schema: str
    keys: list[str]
    partial: Callable[[DataFrame], DataFrame]
    merge: dict[str, Callable[[str], Column]]
    result: Callable[[DataFrame], DataFrame] = lambda merged: merged


def window_type_counts(seconds: int = 2) -> Totals:
    """(window_end, event_type, event_count) in ``seconds``-wide event-time windows."""

    def partial(messages: DataFrame) -> DataFrame:
        windows = timed_messages(messages).groupBy(F.window("event_ts", f"{seconds} seconds"), "event_type")
        counts = windows.agg(F.count(F.lit(1)).alias("event_count"))
        return counts.select(F.col("window.end").alias("window_end"), "event_type", "event_count")

    schema = "window_end timestamp, event_type string, event_count bigint"
    return Totals(schema, ["window_end", "event_type"], partial, {"event_count": F.sum})


def sliding_brand_views(width: str = "10 minutes", slide: str = "5 minutes") -> Totals:
    """(window_start, window_end, brand, views) in sliding event-time windows."""

    def partial(messages: DataFrame) -> DataFrame:
        views = timed_messages(messages).where((F.col("event_type") == "view") & F.col("brand").isNotNull())
        counts = views.groupBy(F.window("event_ts", width, slide), "brand").agg(F.count(F.lit(1)).alias("views"))
        start, end = F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")
        return counts.select(start, end, "brand", "views")

    schema = "window_start timestamp, window_end timestamp, brand string, views bigint"
    return Totals(schema, ["window_start", "window_end", "brand"], partial, {"views": F.sum})


def hourly_distinct_users() -> Totals:
    """(hour_start, users): approximate distinct users per event-time hour, from sketches that merge."""

    def partial(messages: DataFrame) -> DataFrame:
        hours = timed_messages(messages).where(F.col("user_id").isNotNull()).groupBy(F.window("event_ts", "1 hour"))
        sketches = hours.agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("sketch"))
        return sketches.select(F.col("window.start").alias("hour_start"), "sketch")

    return Totals(
        "hour_start timestamp, sketch binary",
        ["hour_start"],
        partial,
        {"sketch": F.hll_union_agg},
        lambda merged: merged.select("hour_start", F.hll_sketch_estimate("sketch").alias("users")),
    )


def running_brand_report() -> Totals:
    """(brand, view_count, cart_count, purchase_count) over every valid message; NULL where there is none."""

    def partial(messages: DataFrame) -> DataFrame:
        kept = F.col("event_type").isin(list(REPORT_TYPES)) & F.col("brand").isNotNull()
        counts = [F.count_if(F.col("event_type") == t).alias(m) for t, m in zip(REPORT_TYPES, REPORT_METRICS)]
        return decode_event_messages(messages).where(kept).groupBy("brand").agg(*counts)

    return Totals(
        "brand string, " + ", ".join(f"{m} bigint" for m in REPORT_METRICS),
        ["brand"],
        partial,
        {m: F.sum for m in REPORT_METRICS},
        lambda merged: merged.select("brand", *(F.nullif(F.col(m), F.lit(0)).alias(m) for m in REPORT_METRICS)),
    )


def session_counts() -> list:
    return [
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(F.col("event_type") == "cart").alias("carts"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    ]


class StreamTotals:
    """One deployment of ``totals`` over a stream of messages, with its state below ``root``.

    Every ``merge_every`` micro-batches their totals are merged into the stored
    table.  With 1 it is brought up to date after each, and readers find one row
    per key; a retried micro-batch changes nothing that is already merged.
    """

    def __init__(self, spark: SparkSession, root: str, totals: Totals, merge_every: int = 100):
        self.totals, self.checkpoint, self.merge_every = totals, f"{root}/checkpoint", merge_every
        self.table = EpochTotals(spark, f"{root}/totals", totals.schema, totals.keys, totals.merge)

    def start(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Add up a streaming frame until stopped, by default every 10 seconds."""
        writer = messages.writeStream.foreachBatch(self.add).option("checkpointLocation", self.checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()

    def add(self, batch: DataFrame, epoch: int) -> None:
        """Add one micro-batch to the totals."""
        self.table.add(self.totals.partial(batch), epoch)
        if (epoch + 1) % self.merge_every == 0:
            self.table.compact()

    def run_available(self, messages: DataFrame) -> DataFrame:
        """Add up everything available now; the result so far."""
        self.start(messages, {"availableNow": True}).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return self.totals.result(self.table.read())
