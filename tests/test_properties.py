"""Laws of the operators: merges, round trips and per-batch counts."""

from __future__ import annotations

import datetime
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickpulse.config import EVENT_COLUMNS, REPORT_METRICS
from clickpulse.functions.json_codec import events_to_json
from clickpulse.operators import brands, messages, report
from clickpulse.sources.events import load_typed
from clickpulse.streaming.live_counters import batch_counts

REPORT_SCHEMA = "brand string, view_count bigint, cart_count bigint, purchase_count bigint"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_three_metric_merges_into_nothing_give_the_report(spark, small_dir):
    fresh = brands.brand_report(load_typed(spark, small_dir))
    merged = spark.createDataFrame([], REPORT_SCHEMA)
    for m in REPORT_METRICS:
        merged = report.merge_metric(merged, fresh, m)
    assert rows(merged) == rows(fresh)


def test_merge_is_idempotent_and_order_free(spark, small_dir):
    base = report.cells_to_report(spark.read.parquet(f"{small_dir}/report_cells.parquet"))
    fresh = brands.brand_report(load_typed(spark, small_dir))
    once = base
    for m in REPORT_METRICS:
        once = report.merge_metric(once, fresh, m)
    twice = once
    for m in REPORT_METRICS:
        twice = report.merge_metric(twice, fresh, m)
    reverse = base
    for m in reversed(REPORT_METRICS):
        reverse = report.merge_metric(reverse, fresh, m)
    assert rows(once) == rows(twice) == rows(reverse) == rows(report.merge_report(base, fresh))


def test_cells_round_trip(spark, small_dir):
    fresh = brands.brand_report(load_typed(spark, small_dir))
    cells = report.report_to_cells(fresh).withColumn("version", F.lit(datetime.datetime(2026, 3, 1)))
    assert rows(report.cells_to_report(cells)) == rows(fresh)


text = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[text] * 9), min_size=1, max_size=6))
def test_event_json_round_trip(spark, lines):
    frame = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in EVENT_COLUMNS))
    for line, value in zip(lines, [r[0] for r in frame.select(events_to_json()).collect()]):
        decoded = json.loads(value)
        assert list(decoded) == list(EVENT_COLUMNS)
        assert tuple(decoded[c] for c in EVENT_COLUMNS) == line


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.integers(0, 20), st.sampled_from(["view", "cart", "purchase", "View", "", "refund"])),
        min_size=1,
        max_size=30,
    ),
    st.integers(1, 4),
)
def test_batch_counts_sum_to_batch_totals_under_any_split(spark, events, parts):
    base = datetime.datetime(2024, 1, 1)
    frame = spark.createDataFrame(
        [
            (0, i, base + datetime.timedelta(milliseconds=250 * sec), json.dumps({"event_type": t}))
            for i, (sec, t) in enumerate(events)
        ],
        "partition int, offset long, timestamp timestamp, value string",
    ).repartition(parts)
    counts = batch_counts(frame).where(F.col("kind") == "type")
    totals = {}
    for sec, _ in events:
        key = (250 * sec) // 2000
        totals[key] = totals.get(key, 0) + 1
    got = {}
    for r in counts.collect():
        ms = int((r["batch_time"] - base).total_seconds() * 1000)
        got[ms // 2000 - 1] = got.get(ms // 2000 - 1, 0) + r["event_count"]
    assert got == totals


def test_decoded_messages_keep_text(spark):
    # Made-up messages with escapes and non-ASCII text.
    values = ['{"event_type":"view","brand":"caf\\u00e9 \\"x\\", y","price":"12.5e1"}']
    frame = spark.createDataFrame(
        [(0, 0, datetime.datetime(2024, 1, 1), v) for v in values],
        "partition int, offset long, timestamp timestamp, value string",
    )
    r = messages.decode_event_messages(frame).first()
    assert r["brand"] == 'café "x", y' and r["price"] == 125.0


def test_calendar_keys_ignore_the_session_time_zone(spark):
    from clickpulse.functions.parsing import utc_day, utc_hour, utc_hour_of_day, utc_week, utc_weekday

    frame = spark.createDataFrame(
        [("2026-02-01 23:30:00 UTC",), ("2026-02-02 00:10:00 UTC",), ("2026-02-08 12:00:00 UTC",)], "t string"
    ).select(F.col("t").try_cast("timestamp").alias("ts"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [
            tuple(r)
            for r in frame.select(
                utc_day("ts"), F.unix_seconds(utc_hour("ts")), utc_week("ts"), utc_hour_of_day("ts"), utc_weekday("ts")
            ).collect()
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [
        (datetime.date(2026, 2, 1), 1769986800, datetime.date(2026, 1, 26), 23, 1),
        (datetime.date(2026, 2, 2), 1769990400, datetime.date(2026, 2, 2), 0, 2),
        (datetime.date(2026, 2, 8), 1770552000, datetime.date(2026, 2, 2), 12, 1),
    ]
