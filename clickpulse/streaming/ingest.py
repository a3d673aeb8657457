"""Landing the event topic as typed tables, with every message accounted for.

Each micro-batch adds to three tables: typed events by event day, undecodable
messages with the reason, and counts of outcomes by arrival day.  Re-sent
copies are found across micro-batches by looking up the messages of the last
minutes.  All writes replace what an earlier attempt of the same micro-batch
wrote, so a stop neither loses nor doubles a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import EVENT_COLUMNS
from clickpulse.functions.parsing import event_timestamp, utc_day
from clickpulse.operators.messages import classify_event_messages
from clickpulse.operators.sequence import prior_max
from clickpulse.sources.store import list_dirs
from clickpulse.streaming.sinks import EpochTotals

OUTCOMES_SCHEMA = "arrival_day date, outcome string, messages bigint"
SEEN_SCHEMA = "partition int, text_hash string, offset bigint, timestamp timestamp"
STORED = "stored"
COPY = "copy"


class TopicIngest:
    """One deployment of the ingest, with its tables below ``root``.

    A message is a copy if it repeats the text of an earlier offset of its
    partition that arrived at most ``within_seconds`` before.  Offsets of a
    partition must be read in order.
    """

    def __init__(self, spark: SparkSession, root: str, within_seconds: int = 600, offsets_per_bucket: int = 1_000_000):
        self.spark, self.root = spark, root.rstrip("/")
        self.within_seconds, self.offsets_per_bucket = within_seconds, offsets_per_bucket
        keys = ["arrival_day", "outcome"]
        self.ledger = EpochTotals(spark, f"{self.root}/outcomes", OUTCOMES_SCHEMA, keys, {"messages": F.sum})

    def _write(self, rows: DataFrame, table: str, part: str, epoch: int) -> None:
        """Replace the rows of ``epoch`` in a table partitioned by ``part``."""
        writer = rows.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(part, "epoch").parquet(f"{self.root}/{table}")

    def _seen(self, first: int, last: int, epoch: int) -> DataFrame:
        """Messages of earlier micro-batches that arrived in the hours ``first`` to ``last`` since 1970."""
        hours = [d for d in list_dirs(self.spark, f"{self.root}/seen") if d.startswith("hour=") and first <= int(d[5:]) <= last]
        if not hours:
            return self.spark.createDataFrame([], SEEN_SCHEMA)
        seen = self.spark.read.schema(SEEN_SCHEMA + ", epoch int").parquet(*(f"{self.root}/seen/{hour}" for hour in hours))
        return seen.where(F.col("epoch") < epoch).drop("epoch")

    @staticmethod
    def classified(messages: DataFrame) -> DataFrame:
        """Messages as decoded fields or a reason.

        Only undecodable ones keep their ``value``; the others are known by its
        hash, so that a micro-batch held in memory is a third of the size.
        """
        bad = F.col("reject_reason").isNotNull()
        return classify_event_messages(messages).select(
            "partition",
            "offset",
            "timestamp",
            *EVENT_COLUMNS,
            "reject_reason",
            F.when(bad, F.col("value")).alias("value"),
            F.when(~bad, F.sha2("value", 256)).alias("text_hash"),
        )

    def _add(self, messages: DataFrame, epoch: int) -> None:
        found = self.classified(messages).persist()
        try:
            span = found.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
            hour = lambda column, back=0: F.floor((F.unix_seconds(column) - back) / 3600)
            first, last = span.select(hour("first", self.within_seconds), hour("last")).first()
            if first is None:
                return
            columns = ["partition", "text_hash", "offset", "timestamp"]
            fresh = found.where("reject_reason is null").select(*columns)
            known = self._seen(first, last, epoch).withColumn("fresh", F.lit(False)).unionByName(fresh.withColumn("fresh", F.lit(True)))
            known = known.withColumn("bucket", F.floor(F.col("offset") / F.lit(self.offsets_per_bucket)))
            placed = prior_max(known, ["partition", "text_hash"], "bucket", "offset", "timestamp", "newest_copy")
            gap = F.unix_micros("timestamp") - F.unix_micros("newest_copy")
            copies = placed.where(F.col("fresh") & (gap <= self.within_seconds * 1_000_000)).select("partition", "offset")
            judged = found.join(copies.withColumn("copied", F.lit(True)), ["partition", "offset"], "left")
            outcome = F.coalesce("reject_reason", F.when(F.col("copied"), F.lit(COPY)), F.lit(STORED))
            judged = judged.withColumn("outcome", outcome).persist()
            try:
                kept = judged.where(F.col("outcome") == STORED).select("partition", "offset", "timestamp", *EVENT_COLUMNS)
                self._write(kept.withColumn("day", utc_day(event_timestamp("event_time"))).hint("rebalance", "day"), "events", "day", epoch)
                bad = judged.where("reject_reason is not null").withColumn("reason", F.col("reject_reason"))
                self._write(bad.select("partition", "offset", "timestamp", "value", "reason"), "quarantine", "reason", epoch)
                self._write(fresh.withColumn("hour", hour("timestamp")), "seen", "hour", epoch)
                days = judged.groupBy(utc_day("timestamp").alias("arrival_day"), "outcome")
                self.ledger.add(days.agg(F.count(F.lit(1)).alias("messages")), epoch)
            finally:
                judged.unpersist()
        finally:
            found.unpersist()

    def run_available(self, messages: DataFrame) -> DataFrame:
        """Ingest everything available now, going on after the last finished micro-batch; the outcomes so far."""
        writer = messages.writeStream.foreachBatch(self._add).option("checkpointLocation", f"{self.root}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()
        return self.outcomes()

    def outcomes(self) -> DataFrame:
        """(arrival_day, outcome, messages): what became of the messages of each day; they sum to all read."""
        return self.ledger.read()

    def events(self) -> DataFrame:
        """The stored messages as typed events, partitioned by the UTC day of event time."""
        return self.spark.read.parquet(f"{self.root}/events").drop("epoch")

    def quarantine(self) -> DataFrame:
        """(partition, offset, timestamp, value, reason) of the messages that can't be decoded."""
        return self.spark.read.parquet(f"{self.root}/quarantine").drop("epoch")
