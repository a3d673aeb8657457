"""The live counters: per 2-second batch, events per type and views per
top-level category, published to the counts topic and stored as history.

A batch is the epoch-aligned interval of message timestamps (the topic's
append time), so counts don't depend on how a stream splits the topic:

* every micro-batch decodes its messages once, sets malformed ones aside and
  adds its partial counts per (batch, kind, key); reading sums them, so late
  messages and unevenly read partitions lose nothing;
* a batch's counts message (``{"cart":1,"view":3}``) is published once, when
  every partition of the topic has passed the batch's end, or when a bounded
  run is over.  Messages that come later still change the history;
* a micro-batch reads the open batches that the one before left, and nothing
  older, so its cost doesn't depend on how long the stream has run;
* a checkpoint makes a restart resume after the last finished micro-batch,
  and a micro-batch that runs again replaces its own output.
"""

from __future__ import annotations

import datetime
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.config import BATCH_SECONDS, COUNTS_KEY, COUNTS_TOPIC, HISTORY_FAMILY, PREVIEW_ROWS
from clickpulse.functions.json_codec import sorted_counts_json
from clickpulse.functions.parsing import category_root, millis_row_key, window_end
from clickpulse.operators.messages import classify_event_messages, decode_event_messages
from clickpulse.sources.store import list_dirs, path_exists
from clickpulse.sources.topics import FileTopic, kafka_write
from clickpulse.streaming.sinks import EpochTotals

COUNTS_SCHEMA = "batch_time timestamp, kind string, key string, event_count bigint"
PROGRESS_SCHEMA = "partition int, newest timestamp, seen_at double"
STATE_SCHEMA = PROGRESS_SCHEMA + ", published timestamp"
PREVIEW_SCHEMA = "batch_time timestamp, position int, key string, event_count bigint, kind string"
REJECTS_SCHEMA = "partition int, offset bigint, timestamp timestamp, value string, reason string"
REJECT_COLUMNS = ["partition", "offset", "timestamp", "value", "reason"]


def count_rows(decoded: DataFrame) -> DataFrame:
    """(timestamp, kind, key): one 'type' row per valid message, plus one
    'category' row for views with a category code."""
    is_view = F.col("event_type") == "view"
    type_row = F.struct(F.lit("type").alias("kind"), F.col("event_type").alias("key"))
    category_row = F.when(
        is_view & F.col("category_code").isNotNull(),
        F.struct(F.lit("category").alias("kind"), category_root("category_code").alias("key")),
    )
    return decoded.select("timestamp", F.explode(F.array_compact(F.array(type_row, category_row))).alias("r")).select(
        "timestamp", "r.kind", "r.key"
    )


def batch_counts(messages: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """(batch_time, kind, key, event_count) over a batch frame of messages."""
    return decoded_counts(decode_event_messages(messages), batch_seconds)


def decoded_counts(decoded: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """(batch_time, kind, key, event_count) over valid messages already decoded."""
    return (
        count_rows(decoded)
        .groupBy(window_end("timestamp", batch_seconds).alias("batch_time"), "kind", "key")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def batch_preview(counts: DataFrame, n: int = PREVIEW_ROWS, kind: str = "category") -> DataFrame:
    """(batch_time, position, <kind>, event_count): the ``n`` largest counts per batch.

    Ordered by count descending, then key by code point; the limit per batch
    is a window group limit.
    """
    w = Window.partitionBy("batch_time").orderBy(F.col("event_count").desc(), F.col("key").asc())
    return (
        counts.where(F.col("kind") == kind)
        .withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= n)
        .select("batch_time", "position", F.col("key").alias(kind), "event_count")
    )


def counts_messages(type_counts: DataFrame) -> DataFrame:
    """One counts message per batch: key ``event_type_agg``, value the type counts as JSON."""
    grouped = type_counts.groupBy("batch_time").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "event_count"))).alias("counts")
    )
    return grouped.select(
        "batch_time",
        F.lit(COUNTS_KEY).alias("key"),
        sorted_counts_json(F.col("counts")).alias("value"),
    )


@dataclass
class LiveCounters:
    """One deployment of the live counters, with all its state below ``root``.

    Counts messages go to a file topic below ``root``, and also to the Kafka
    topic ``counts_topic_name`` when ``kafka_servers`` is given (Kafka delivery
    is at least once: a retried micro-batch may publish its messages again).

    ``partitions`` are those of the event topic, such as
    ``FileTopic.partitions()``; without them, only partitions that have had
    messages are waited for.  A partition without messages for
    ``quiet_seconds`` no longer holds back the publishing of batches.
    """

    spark: SparkSession
    root: str
    batch_seconds: int = BATCH_SECONDS
    quiet_seconds: float = 60.0
    preview_rows: int = PREVIEW_ROWS
    show: bool = True
    kafka_servers: str | None = None
    counts_topic_name: str = COUNTS_TOPIC
    partitions: Iterable[int] = ()

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.counts_topic = FileTopic(self.spark, f"{self.root}/counts_topic", self.counts_topic_name)
        total = lambda name, schema, keys, merge: EpochTotals(self.spark, f"{self.root}/{name}", schema, keys, merge)
        self.totals = total("batch_counts", COUNTS_SCHEMA, ["batch_time", "kind", "key"], {"event_count": F.sum})
        self.progress = total("progress", PROGRESS_SCHEMA, ["partition"], {"newest": F.max, "seen_at": F.max})
        self.reject_log = total("rejects", REJECTS_SCHEMA, REJECT_COLUMNS, {})

    # -- the streaming plan ------------------------------------------------
    def _add(self, messages: DataFrame, epoch: int) -> None:
        """Decode one micro-batch once and add its counts, rejects and progress."""
        decoded = classify_event_messages(messages).select(
            "partition", "offset", "timestamp", "event_type", "category_code", "reject_reason",
            F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
        ).persist()
        try:
            bad = F.col("reject_reason").isNotNull()
            rejects = decoded.where(bad).select("partition", "offset", "timestamp", "value", F.col("reject_reason").alias("reason"))
            self.reject_log.add(rejects, epoch)
            newest = decoded.groupBy("partition").agg(F.max("timestamp").alias("newest"))
            self.progress.add(newest.withColumn("seen_at", F.lit(time.time())), epoch)
            self.totals.add(decoded_counts(decoded.where(~bad), self.batch_seconds), epoch)
        finally:
            decoded.unpersist()

    def _add_and_publish(self, messages: DataFrame, epoch: int) -> None:
        self._add(messages, epoch)
        earlier = self._state_before(3 * epoch)
        if earlier is None:
            self._publish(3 * epoch, self.totals.read(), self.progress.read().collect(), None)
            return
        counts, progress, published = earlier
        counts = self.totals.merged(counts.unionByName(self.totals.read_epoch(epoch)))
        latest = {r["partition"]: r for r in progress}
        for row in self.progress.read_epoch(epoch).collect():
            known = latest.get(row["partition"])
            if known is None or known["newest"] is None or known["newest"] < row["newest"]:
                latest[row["partition"]] = row
            else:
                latest[row["partition"]] = {**known.asDict(), "seen_at": row["seen_at"]}
        self._publish(3 * epoch, counts, list(latest.values()), published)

    # The state after a step is what it left open.  An epoch has up to three steps: its micro-batch, and the end of
    # a bounded run that stops for a while, or that has read all there will be.
    def _state_path(self, step: int) -> str:
        return f"{self.root}/open/step={step:020d}"

    def _state_before(self, step: int) -> tuple[DataFrame, list, datetime.datetime | None] | None:
        """Open counts, progress by partition and the last published batch after the step before; None without one."""
        for earlier in range(step - 1, max(-1, step - 4), -1):
            path = self._state_path(earlier)
            if path_exists(self.spark, f"{path}/progress/_SUCCESS"):
                progress = self.spark.read.schema(STATE_SCHEMA).parquet(f"{path}/progress").collect()
                counts = self.spark.read.schema(COUNTS_SCHEMA).parquet(f"{path}/counts")
                return counts, progress, max((r["published"] for r in progress if r["published"]), default=None)
        return None

    def _passed(self, progress: list, now: float) -> datetime.datetime | None:
        """The time that all partitions have passed which aren't quiet; None if one hasn't had a message."""
        newest = [r["newest"] for r in progress if r["seen_at"] > now - self.quiet_seconds]
        return None if None in newest else min(newest, default=None)

    def _publish(
        self, step: int, counts: DataFrame, progress: list, published: datetime.datetime | None, complete: bool = False
    ) -> None:
        """Publish the batches in ``counts`` that all partitions have passed (or all), and leave the others open.

        ``published`` is the last batch with a message; later counts for it or
        earlier ones only change the history.
        """
        now = time.time()
        known = {r["partition"] for r in progress}
        progress = [*progress, *({"partition": p, "newest": None, "seen_at": now} for p in self.partitions if p not in known)]
        upto = self._passed(progress, now)
        if published:
            counts = counts.where(F.col("batch_time") > F.lit(published))
        ready = F.lit(complete) if complete or upto is None else F.col("batch_time") <= F.lit(upto)
        counts = counts.withColumn("ready", ready).persist()
        try:
            ended = counts.where("ready").drop("ready")
            last = ended.agg(F.max("batch_time")).first()[0]
            if last or path_exists(self.spark, self.counts_topic.segment_path(step)):  # an earlier attempt may have more
                self._send(step, ended, last)
            counts.where("not ready").drop("ready").write.mode("overwrite").parquet(f"{self._state_path(step)}/counts")
        finally:
            counts.unpersist()
        upto = max((t for t in (published, last) if t), default=None)
        rows = [(r["partition"], r["newest"], r["seen_at"], upto) for r in progress]
        state = self.spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1)
        state.write.mode("overwrite").parquet(f"{self._state_path(step)}/progress")

    def _send(self, step: int, counts: DataFrame, last: datetime.datetime | None) -> None:
        """Write the counts messages of ended batches and a preview of their largest counts; show that of the last."""
        largest = [batch_preview(counts, self.preview_rows, k).withColumnRenamed(k, "key").withColumn("kind", F.lit(k)) for k in ("type", "category")]
        path = f"{self.root}/preview/step={step:020d}"
        largest[0].unionByName(largest[1]).write.mode("overwrite").parquet(path)
        if self.show and last:
            newest = self.spark.read.schema(PREVIEW_SCHEMA).parquet(path).where(F.col("batch_time") == F.lit(last))
            for row in newest.orderBy(F.desc("kind"), "position").collect():
                print(*row, sep="  ")
        # There is one message per batch, so the batch's number serves as the offset.
        number = F.floor(F.unix_millis("batch_time") / F.lit(self.batch_seconds * 1000)).cast("bigint")
        frame = counts_messages(counts.where(F.col("kind") == "type")).select(
            F.lit(0).alias("partition"), number.alias("offset"), F.col("batch_time").alias("timestamp"), "key", "value"
        )
        self.counts_topic.write_segment(frame, step)
        if self.kafka_servers:
            kafka_write(frame, self.kafka_servers, self.counts_topic_name)

    def _run(self, messages: DataFrame, trigger: dict, sink: Callable[[DataFrame, int], None]) -> StreamingQuery:
        writer = messages.writeStream.foreachBatch(sink).option("checkpointLocation", self.checkpoint)
        return writer.trigger(**trigger).start()

    def start(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Count a streaming frame until stopped, by default in one micro-batch every ``batch_seconds``."""
        return self._run(messages, trigger or {"processingTime": f"{self.batch_seconds} seconds"}, self._add_and_publish)

    def run_available(self, messages: DataFrame, complete: bool = True) -> None:
        """Count everything available now, then publish the batches that have no message yet.

        Used for backfills and resumes.  Unless the topic is ``complete``,
        batches stay open until all partitions have passed them.  With nothing
        new, nothing is written.
        """
        self._run(messages, {"availableNow": True}, self._add).awaitTermination()
        step = 3 * self.totals.last_epoch() + (2 if complete else 1)
        if step < 0 or path_exists(self.spark, f"{self._state_path(step)}/progress/_SUCCESS"):
            return
        published = self._last_published()
        self._publish(step, self.totals.read(), self.progress.read().collect(), published, complete)

    def _last_published(self) -> datetime.datetime | None:
        steps = [d for d in list_dirs(self.spark, f"{self.root}/open") if path_exists(self.spark, f"{self.root}/open/{d}/progress/_SUCCESS")]
        if not steps:
            return None
        newest = self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.root}/open/{max(steps)}/progress")
        return newest.agg(F.max("published")).first()[0]

    def compact(self) -> int:
        """Merge the micro-batches' outputs so far into snapshots."""
        self.progress.compact()
        self.reject_log.compact()
        return self.totals.compact()

    # -- reading the outputs -----------------------------------------------
    def batch_counts(self) -> DataFrame:
        """(batch_time, kind, key, event_count) over all messages so far."""
        return self.totals.read()

    def preview(self) -> DataFrame:
        """(batch_time, kind, position, key, event_count): the largest counts of each published batch."""
        return self.spark.read.schema(PREVIEW_SCHEMA).parquet(f"{self.root}/preview").select(
            "batch_time", "kind", "position", "key", "event_count"
        )

    def history(self) -> DataFrame:
        """(batch_time, event_type, event_count) of the stored type history."""
        types = self.totals.read(F.col("kind") == "type")
        return types.select("batch_time", F.col("key").alias("event_type"), "event_count")

    def history_cells(self) -> DataFrame:
        """The history as store cells: (row_key, family, qualifier, value)."""
        return self.history().select(
            millis_row_key("batch_time").alias("row_key"),
            F.lit(HISTORY_FAMILY).alias("family"),
            F.col("event_type").alias("qualifier"),
            F.col("event_count").cast("string").alias("value"),
        )

    def rejects(self) -> DataFrame:
        """Malformed messages with the reason."""
        return self.reject_log.read()
