"""Stored tables: versioned replacement survives failed writes; the day
archive rewrites only the days it is given."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from clickpulse.plans.event_log import archive_events_by_day
from clickpulse.sources.events import load_timed
from clickpulse.sources.store import VersionedTable

SCHEMA = "brand string, view_count bigint, cart_count bigint, purchase_count bigint"


def test_failed_write_keeps_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "report"))
    first = spark.createDataFrame([("a", 1, None, None)], SCHEMA)
    table.write(first)
    failing = spark.createDataFrame([("b", 2, None, None)], SCHEMA).withColumn(
        "view_count", F.when(F.col("brand") == "b", F.raise_error(F.lit("write interrupted"))).cast("bigint")
    )
    with pytest.raises(Exception):
        table.write(failing)
    assert [tuple(r) for r in table.read(SCHEMA).collect()] == [("a", 1, None, None)]
    table.write(spark.createDataFrame([("c", 3, 4, 5)], SCHEMA))
    assert [tuple(r) for r in table.read(SCHEMA).collect()] == [("c", 3, 4, 5)]
    assert len(table.versions()) == 2


def test_rewriting_a_day_replaces_only_that_day(spark, small_dir, tmp_path):
    path = str(tmp_path / "archive")
    events = load_timed(spark, small_dir)
    archive_events_by_day(events, path)
    before = {r["day"]: r["n"] for r in spark.read.parquet(path).groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    day = sorted(d for d in before if d is not None)[0]
    one_day = events.where(F.to_date("event_ts") == F.lit(day)).limit(1)
    archive_events_by_day(one_day, path)
    after = {r["day"]: r["n"] for r in spark.read.parquet(path).groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert after[day] == 1
    assert {d: n for d, n in after.items() if d != day} == {d: n for d, n in before.items() if d != day}
    assert isinstance(day, datetime.date)
