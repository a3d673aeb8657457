"""Topics: message frames on files or Kafka.

A message frame is ``(topic, partition, offset, timestamp, key, value)``.
``FileTopic`` keeps a topic as a folder of Parquet segments, each segment
one append; it serves batch reads, streaming reads (one or more segments
per micro-batch) and appends with offsets continuing per partition.  The
Kafka helpers give the same frame through Spark's Kafka source and sink
when the connector is on the classpath.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.sources.store import list_dirs
from clickpulse.sources.tables import read_table, table_path

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
FRAME_COLUMNS = [f.name for f in FRAME_SCHEMA.fields]


def as_frame(df: DataFrame) -> DataFrame:
    """Project ``df`` onto the message frame columns and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in FRAME_SCHEMA.fields])


class FileTopic:
    """A topic stored as Parquet segments below ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name

    def segments(self) -> list[str]:
        return [d for d in list_dirs(self.spark, self.root) if d.startswith("segment-")]

    def append_frame(self, frame: DataFrame, files: int | None = None) -> str:
        """Append messages that already carry partition, offset and timestamp.

        Each append is one segment folder; segment numbers and modification
        times increase, so a streaming reader takes them in append order.
        The rows are written as they lie, or spread over ``files`` files.
        """
        n = len(self.segments())
        path = f"{self.root}/segment-{n:08d}"
        framed = as_frame(frame.withColumn("topic", F.lit(self.name)))
        if files:
            framed = framed.repartitionByRange(files, "partition", "offset")
        # Messages repeat their field names, which zstd packs to about half of what the default leaves.
        framed.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        time.sleep(0.01)
        return path

    def write_segment(self, frame: DataFrame, seq: int) -> str:
        """Write (or rewrite) the segment of sequence number ``seq``.

        Used by streaming sinks: a retried micro-batch replaces its own
        segment instead of appending a second copy.
        """
        path = self.segment_path(seq)
        as_frame(frame.withColumn("topic", F.lit(self.name))).write.mode("overwrite").parquet(path)
        return path

    @staticmethod
    def segment_name(seq: int) -> str:
        """Folder name of the segment that a streaming sink writes for ``seq``."""
        return f"segment-{seq:020d}"

    def segment_path(self, seq: int) -> str:
        return f"{self.root}/{self.segment_name(seq)}"

    def next_offset(self, partition: int = 0) -> int:
        """The offset after the partition's last message.

        Offsets grow with append order, so only the newest segment that holds
        the partition is read.
        """
        for segment in reversed(self.segments()):
            held = self.spark.read.schema(FRAME_SCHEMA).parquet(f"{self.root}/{segment}")
            last = held.where(F.col("partition") == partition).agg(F.max("offset")).first()[0]
            if last is not None:
                return last + 1
        return 0

    def partitions(self) -> list[int]:
        """The partitions that hold messages."""
        return sorted(r["partition"] for r in self.read().select("partition").distinct().collect())

    def read(self) -> DataFrame:
        """All messages of the topic as a batch frame."""
        if not self.segments():
            return self.spark.createDataFrame([], FRAME_SCHEMA)
        return self.spark.read.schema(FRAME_SCHEMA).parquet(f"{self.root}/segment-*")

    def read_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The topic as a streaming frame, from the earliest segment.

        Without a limit each micro-batch takes every new file; a limit bounds
        the batch size (files are taken oldest first).
        """
        reader = self.spark.readStream.schema(FRAME_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(f"{self.root}/segment-*")


def stream_dump(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic dump ``name`` of ``data_dir`` as a streaming frame, read where it lies.

    Each micro-batch takes all new files of the table, or so many at most.
    """
    file = os.path.basename(table_path(data_dir, name))
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file in list_dirs(spark, data_dir):
        return as_frame(reader.parquet(table_path(data_dir, name)))
    return as_frame(reader.option("pathGlobFilter", file).parquet(data_dir))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic as a streaming message frame, from the earliest offset."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def kafka_write(frame: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish (key, value) rows of a batch frame to a Kafka topic."""
    (
        frame.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
