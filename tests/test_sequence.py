"""The bucketed ordered scans give the same answers with tiny buckets, where
almost every key crosses many bucket borders."""

from __future__ import annotations

from clickpulse.operators import messages, products, sessions
from clickpulse.plans.activity import (
    EVENT_TYPE_TRANSITIONS_SQL,
    PRODUCT_PRICE_CHANGES_SQL,
    SESSIONIZE_BY_GAP_SQL,
)
from clickpulse.plans.messages import STREAM_LATE_EVENTS_SQL, STREAM_MESSAGE_DEDUP_SQL
from clickpulse.sources.events import load_timed
from clickpulse.sources.tables import read_table
from tests.conftest import assert_same


def test_sessions_with_minute_buckets(spark, sf_dir, duck):
    got = sessions.sessionize_by_gap(load_timed(spark, sf_dir), bucket_seconds=60)
    assert_same(got, duck, SESSIONIZE_BY_GAP_SQL)


def test_transitions_with_minute_buckets(spark, sf_dir, duck):
    got = sessions.event_type_transitions(load_timed(spark, sf_dir), bucket_seconds=60)
    assert_same(got, duck, EVENT_TYPE_TRANSITIONS_SQL)


def test_price_changes_with_minute_buckets(spark, sf_dir, duck):
    got = products.product_price_changes(load_timed(spark, sf_dir), bucket_seconds=60)
    assert_same(got, duck, PRODUCT_PRICE_CHANGES_SQL)


def test_late_events_with_small_offset_ranges(spark, sf_dir, duck):
    got = messages.late_events(read_table(spark, sf_dir, "event_messages"), offsets_per_bucket=7)
    assert_same(got, duck, STREAM_LATE_EVENTS_SQL)


def test_resent_copies_with_small_offset_ranges(spark, sf_dir, duck):
    got = messages.drop_resent_messages(read_table(spark, sf_dir, "event_messages"), offsets_per_bucket=7)
    assert_same(got, duck, STREAM_MESSAGE_DEDUP_SQL)


def test_global_positions_are_consecutive_in_order(spark):
    from pyspark.sql import functions as F

    from clickpulse.functions.ranking import global_positions

    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("score"), F.col("id").cast("string").alias("name")
    )
    got = global_positions(df, [F.col("score").desc(), F.col("name").asc()]).collect()
    ordered = sorted(((r["score"], r["name"]) for r in got), key=lambda t: (-t[0], t[1]))
    by_key = {(r["score"], r["name"]): r["position"] for r in got}
    assert [by_key[k] for k in ordered] == list(range(1, 5001))


def test_global_positions_of_nothing(spark):
    from clickpulse.functions.ranking import global_positions

    empty = spark.createDataFrame([], "score long, name string")
    assert global_positions(empty, ["score"]).count() == 0


def test_transitions_shuffle_events_by_session_and_day_alone(spark):
    rows = spark.range(20_000).selectExpr(
        "cast(id div 4 as string) as user_session", "timestamp_seconds(id div 2) as event_ts", "if(id % 4 = 3, 'cart', 'view') as event_type",
        "id as product_id", "id as category_id", "'a' as category_code", "'b' as brand", "1.5d as price", "id as user_id",
    )
    found = sessions.event_type_transitions(rows.unionAll(rows.limit(4)))
    assert {tuple(r) for r in found.collect()} == {("view", "view", 5_000), ("view", "cart", 5_000), ("cart", "view", 5_000)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_session" in plan and "event_type#" not in "".join(
        line for line in plan.splitlines() if "hashpartitioning(user_session" in line
    )
