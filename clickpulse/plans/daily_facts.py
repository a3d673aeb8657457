"""Daily facts per brand, kept current as log files arrive.

Landed files are read as a stream: its checkpoint remembers which files have
been loaded, so each counts once however often it is offered.  Every run adds
its partial facts and rewrites only the days that they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import REPORT_TYPES
from clickpulse.functions.parsing import utc_day
from clickpulse.sources.events import TEXT_SCHEMA, prefilter, timed_events
from clickpulse.sources.store import path_exists
from clickpulse.streaming.sinks import EpochTotals

FACTS_SCHEMA = "day date, brand string, views bigint, carts bigint, purchases bigint, revenue double"


def brand_facts(log: DataFrame) -> DataFrame:
    """(day, brand, views, carts, purchases, revenue) of an event log, by UTC day of event time.

    Rows need a brand, an event time and exactly one of the three types.
    Revenue sums the prices of purchases, 0 when there are none.
    """
    events = timed_events(prefilter(log, REPORT_TYPES, ("brand",))).where("event_ts is not null")
    count = lambda event_type: F.count_if(F.col("event_type") == event_type)
    spent = F.sum(F.when(F.col("event_type") == "purchase", F.col("price")))
    return events.groupBy(utc_day("event_ts").alias("day"), "brand").agg(
        count("view").alias("views"),
        count("cart").alias("carts"),
        count("purchase").alias("purchases"),
        F.coalesce(spent, F.lit(0.0)).alias("revenue"),
    )


class DailyBrandFacts:
    """The table of daily facts below ``root``, fed from Parquet files that land in a folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        sums = {name: F.sum for name in ("views", "carts", "purchases", "revenue")}
        self.parts = EpochTotals(spark, f"{self.root}/parts", FACTS_SCHEMA, ["day", "brand"], sums)

    def _add(self, log: DataFrame, epoch: int) -> None:
        self.parts.add(brand_facts(log), epoch)
        touched = [r["day"] for r in self.parts.read_epoch(epoch).select("day").distinct().collect()]  # one per calendar day
        if touched:
            facts = self.parts.read(F.col("day").isin(touched))
            writer = facts.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("day").parquet(f"{self.root}/facts")

    def load(self, landing: str) -> None:
        """Add the files in ``landing`` that no earlier run has loaded; a file is known by its path.

        A stopped run goes on where it was: facts of a file are added wholly or not at all.
        """
        files = self.spark.readStream.schema(TEXT_SCHEMA).option("maxFileAge", "36500d").parquet(landing)
        writer = files.writeStream.foreachBatch(self._add).option("checkpointLocation", f"{self.root}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()

    def read(self) -> DataFrame:
        """The facts so far, one row per day and brand; partitioned by day."""
        if not path_exists(self.spark, f"{self.root}/facts"):
            return self.spark.createDataFrame([], FACTS_SCHEMA)
        columns = [c.split()[0] for c in FACTS_SCHEMA.split(", ")]
        return self.spark.read.schema(FACTS_SCHEMA).parquet(f"{self.root}/facts").select(*columns)
