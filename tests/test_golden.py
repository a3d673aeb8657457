"""Small hand-made inputs: a 12-line CSV with repeats, ties, blanks, an
unknown type, a wrong-case type and a bad price, and message edge cases.
All rows are made up for the test."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from clickpulse.plans.sales import daily_sales_report
from clickpulse.sources.events import TEXT_SCHEMA
from clickpulse.operators import activity, brands, messages, report
from clickpulse.sources.events import read_event_csv, timed_events, typed_events, write_event_csv
from clickpulse.streaming.live_counters import batch_counts

GOLDEN_CSV = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2024-01-01 00:00:00 UTC,view,1,10,electronics.phone,apple,900.00,1,s1
2024-01-01 00:00:00 UTC,view,2,10,electronics.phone,samsung,700.00,2,s2
2024-01-01 00:00:01 UTC,cart,1,10,electronics.phone,apple,900.00,1,s1
2024-01-01 00:00:01 UTC,view,3,20,computers.parts.gpu,msi,450.50,3,s3
2024-01-01 00:00:02 UTC,purchase,1,10,electronics.phone,apple,900.00,1,s1
2024-01-01 00:00:02 UTC,view,4,30,,,12.00,4,s4
2024-01-01 00:00:03 UTC,view,5,40,stationery,hp,30.00,5,s5
2024-01-01 00:00:03 UTC,view,5,40,stationery,hp,30.00,5,s5
2024-01-01 00:00:06 UTC,cart,6,20,computers.notebook,dell,800.00,6,s6
2024-01-01 00:00:06 UTC,refund,7,10,electronics.audio,sony,99.00,7,s7
2024-01-01 00:00:07 UTC,View,1,10,electronics.phone,apple,900.00,8,s8
2024-01-01 00:00:07 UTC,view,8,50,.orphan,apple,n/a,9,s9
"""


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "events.csv"
    path.write_text(GOLDEN_CSV, encoding="utf-8")
    return read_event_csv(spark, str(path))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_view_ranking(golden):
    got = [(r["position"], r["brand"], r["view_count"]) for r in brands.brand_ranking(typed_events(golden), "view").orderBy("position").collect()]
    assert got == [(1, "apple", 2), (2, "hp", 2), (3, "msi", 1), (4, "samsung", 1), (5, None, 1)]


def test_cart_and_purchase_counts(golden):
    events = typed_events(golden)
    assert as_dict(brands.count_per_brand(events, "cart"), "brand", "cart_count") == {"apple": 1, "dell": 1}
    assert as_dict(brands.count_per_brand(events, "purchase"), "brand", "purchase_count") == {"apple": 1}


def test_type_and_category_counts(golden):
    events = typed_events(golden)
    assert as_dict(activity.event_type_counts(events), "event_type", "event_count") == {
        "view": 7, "cart": 2, "purchase": 1, "refund": 1, "View": 1,
    }
    assert as_dict(activity.category_view_counts(events), "category", "event_count") == {
        "electronics": 2, "stationery": 2, "computers": 1, "": 1,
    }


def test_brand_report_keeps_nulls(golden):
    got = {r["brand"]: (r["view_count"], r["cart_count"], r["purchase_count"]) for r in brands.brand_report(typed_events(golden)).collect()}
    assert got == {
        "apple": (2, 1, 1),
        "dell": (None, 1, None),
        "hp": (2, None, None),
        "msi": (1, None, None),
        "samsung": (1, None, None),
    }


def test_watchlist_lookup_zero_fills(spark, golden):
    cells = report.report_to_cells(brands.brand_report(typed_events(golden))).withColumn(
        "version", F.lit(datetime.datetime(2024, 1, 2))
    )
    watch = spark.createDataFrame([(1, "apple"), (2, "dell"), (3, "sony")], "position int, brand string")
    got = [tuple(r) for r in report.watchlist_lookup(watch, cells).orderBy("position").collect()]
    assert got == [(1, "apple", 2, 1, 1, True), (2, "dell", 0, 1, 0, False), (3, "sony", 0, 0, 0, False)]


def test_bad_price_is_null_and_row_kept(golden):
    events = typed_events(golden)
    assert events.count() == 12
    assert events.where(F.col("price").isNull()).count() == 1


def test_csv_round_trip_keeps_quotes_and_commas(spark, tmp_path):
    # Made-up brand text with a doubled quote and a comma inside a quoted field.
    src = tmp_path / "in.csv"
    src.write_text(
        'event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n'
        '2024-01-01 00:00:00 UTC,view,1,2,a.b,"a ""q"", b",1.00,3,s\n',
        encoding="utf-8",
    )
    first = read_event_csv(spark, str(src))
    assert first.first()["brand"] == 'a "q", b'
    out = tmp_path / "out"
    write_event_csv(first, str(out))
    again = read_event_csv(spark, str(out))
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in first.collect()]


def test_two_second_windows(spark, golden):
    frame = timed_events(golden).select(
        F.col("event_ts").alias("timestamp"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in golden.columns])).alias("value"),
    )
    counts = batch_counts(frame).where(F.col("kind") == "type")
    got = {}
    for r in counts.collect():
        got.setdefault(int(r["batch_time"].replace(tzinfo=datetime.timezone.utc).timestamp() * 1000), {})[r["key"]] = r["event_count"]
    assert got == {
        1704067202000: {"view": 3, "cart": 1},
        1704067204000: {"view": 3, "purchase": 1},
        1704067208000: {"View": 1, "cart": 1, "refund": 1, "view": 1},
    }


EVENT_CASES = [
    ('{"event_type":"view","category_code":"a.b","price":"1.5"}', None),
    ('{"event_type":"view","category_code":""}', None),
    ('{"event_type":"view","category_code":"."}', None),
    ('{"event_type":""}', None),
    ('{"event_type":5}', "no_event_type"),
    ('{"event_type":null}', "no_event_type"),
    ("{}", "no_event_type"),
    ("{bad", "malformed"),
    ("[1,2]", "malformed"),
    ("{'event_type':'view'}", "malformed"),
    ('{"event_type":"view"} trailing', "malformed"),
    ('{"event_type":"view"}}', "malformed"),
    ('{"event_type":"view"} {"a":1}', "malformed"),
    ('{"event_type":"view","x":{"a":[1,{"b":2}]}} ', None),
    ('{"event_type":"v}iew","x":"{"}', None),
    ('{"event_type":"view","x":{"a":1}} x}', "malformed"),
    ("", "empty"),
    (None, "empty"),
]


def test_event_message_edge_cases(spark):
    # Made-up message texts, valid and broken.
    frame = spark.createDataFrame(
        [(0, i, datetime.datetime(2024, 1, 1), v) for i, (v, _) in enumerate(EVENT_CASES)],
        "partition int, offset long, timestamp timestamp, value string",
    )
    reasons = {r["offset"]: r["reason"] for r in messages.message_rejects(frame).collect()}
    decoded = {r["offset"]: r for r in messages.decode_event_messages(frame).collect()}
    for i, (_, reason) in enumerate(EVENT_CASES):
        assert reasons.get(i) == reason, (i, EVENT_CASES[i])
        assert (i in decoded) == (reason is None)
    assert decoded[0]["price"] == 1.5 and decoded[0]["category_code"] == "a.b"
    assert decoded[1]["category_code"] is None
    assert decoded[3]["event_type"] == ""
    cats = activity.category_view_counts(messages.decode_event_messages(frame))
    assert as_dict(cats, "category", "event_count") == {"a": 1, "": 1}


COUNT_CASES = [
    (None, "{}", None),
    ("other", '{"view":9}', None),
    ("event_type_agg", "{}", None),
    ("event_type_agg", '{"view":', None),
    ("event_type_agg", '{"view":"3"}', None),
    ("event_type_agg", '{"view":1.5}', None),
    ("event_type_agg", "[1,2]", None),
    ("event_type_agg", '{"view":2} x', None),
    ("event_type_agg", '{"view":2}}', None),
    ("event_type_agg", "{'view':2}", None),
    ("event_type_agg", '{"view":null}', None),
    ("event_type_agg", '{"view":1,"cart":null}', None),
    ("event_type_agg", '{"view":1,"view":2}', None),
    ("event_type_agg", '{"view":2}', (2, 0, 0)),
    ("event_type_agg", '{"refund":1}', (0, 0, 0)),
    ("event_type_agg", '{"cart":1,"view":3,"purchase":2}', (3, 1, 2)),
]


def test_counts_message_edge_cases(spark):
    # Made-up counts messages, valid and broken.
    frame = spark.createDataFrame(
        [(0, i, datetime.datetime(2024, 1, 1, 0, 0, i), k, v) for i, (k, v, _) in enumerate(COUNT_CASES)],
        "partition int, offset long, timestamp timestamp, key string, value string",
    )
    got = {r["offset"]: (r["view_count"], r["cart_count"], r["purchase_count"]) for r in messages.live_points(frame).collect()}
    assert got == {i: p for i, (_, _, p) in enumerate(COUNT_CASES) if p is not None}


def test_latest_points_keeps_newest_in_order(spark):
    frame = spark.createDataFrame(
        [(0, i, datetime.datetime(2024, 1, 1, 0, 0, i), "event_type_agg", f'{{"view":{i}}}') for i in range(1, 18)],
        "partition int, offset long, timestamp timestamp, key string, value string",
    )
    got = messages.latest_points(messages.live_points(frame), 15).orderBy("position").collect()
    assert [r["view_count"] for r in got] == list(range(3, 18))
    assert [r["position"] for r in got] == list(range(1, 16))


def test_daily_sales_from_the_sql_view(spark, tmp_path):
    # Made-up sales: two days, a repeated buyer, a missing price, a cart and a bad time.
    sale = lambda at, price, user, kind="purchase": (at, kind, "1", "2", "a", "b", price, user, "s")
    rows = [
        sale("2026-02-01 10:00:00 UTC", "2.50", "7"), sale("2026-02-01 23:59:59 UTC", "1.50", "7"),
        sale("2026-02-03 00:00:00 UTC", "-1.00", None), sale("2026-02-03 00:00:00 UTC", "", "8"),
        sale("2026-02-03 00:00:00 UTC", "9.00", "8", "cart"), sale("yesterday", "9.00", "8"),
    ]
    spark.createDataFrame(rows, TEXT_SCHEMA).write.parquet(str(tmp_path / "shop_events.parquet"))
    got = [(str(r.day), *r[1:]) for r in daily_sales_report(spark, str(tmp_path)).orderBy("day").collect()]
    assert got == [("2026-02-01", 2, 1, 4.0, 4.0), ("2026-02-03", 1, 0, -1.0, 3.0)]


def test_brand_report_from_csv_replaces_the_report(spark, golden, tmp_path):
    from clickpulse.plans.brand_reports import build_brand_report

    root = str(tmp_path / "report")
    # A first report over made-up rows holds a brand the second run lacks.
    stale = golden.where(F.col("brand") == "sony").withColumn("event_type", F.lit("view"))
    build_brand_report(spark, stale, root, show=False)
    got = {r["brand"] for r in build_brand_report(spark, golden, root, show=False).collect()}
    assert got == {"apple", "dell", "hp", "msi", "samsung"}


def test_report_job_replaces_the_stored_report(spark, golden, tmp_path):
    from clickpulse.plans.brand_reports import brand_report_job

    store = str(tmp_path / "store")
    for name, rows in (("first", golden), ("second", golden.where(F.col("brand") != "apple"))):
        rows.write.parquet(str(tmp_path / name / "shop_events.parquet"))
        got = {r["brand"] for r in brand_report_job(spark, str(tmp_path / name), store).collect()}
        assert ("apple" in got) == (name == "first") and "dell" in got
