"""Purchase journeys, the product catalogue and brand spellings, on hand-written rows and against DuckDB SQL."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import brands, products
from clickpulse.plans import activity, brand_reports, sales
from tests.conftest import assert_same, duck_for

CASES = [
    (activity.purchase_journeys, activity.PURCHASE_JOURNEYS_SQL),
    (activity.product_catalogue, activity.PRODUCT_CATALOGUE_SQL),
    (brand_reports.brand_spelling_map, brand_reports.BRAND_SPELLING_MAP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, query, sql, folder):
    data_dir = sf_dir.replace("sf0.01", folder)
    assert_same(query(spark, data_dir), duck_for(data_dir), sql)


def at(seconds: int) -> datetime.datetime:
    return datetime.datetime(2026, 2, 1) + datetime.timedelta(seconds=seconds)


@pytest.mark.parametrize("bucket_seconds", [10, 86_400])
def test_each_view_leads_to_the_next_purchase(spark, bucket_seconds):
    rows = [(1, 7, "view", 0, "a"), (1, 7, "view", 0, "a"), (1, 7, "view", 15, "b"), (1, 7, "purchase", 20, "b"), (1, 7, "view", 20, None),
            (1, 7, "purchase", 20, "b"), (1, 7, "purchase", 30, "b"), (1, 7, "view", 95, "c"), (1, 7, "purchase", 120, "c"), (1, 7, "view", 130, "c"),
            (2, 7, "view", 10, "d"), (2, 8, "purchase", 10, "d"), (None, 7, "purchase", 5, "e")]
    events = spark.createDataFrame(
        [(u, p, k, at(t), s) for u, p, k, t, s in rows], "user_id bigint, product_id bigint, event_type string, event_ts timestamp, user_session string"
    )
    found = {(r.user_id, r.product_id, r.purchased_at): tuple(r)[3:] for r in products.purchase_journeys(events, bucket_seconds).collect()}
    assert found == {
        (1, 7, at(20)): (4, 2, at(0), 20), (1, 7, at(30)): (0, 0, None, None), (1, 7, at(120)): (1, 1, at(95), 25), (2, 8, at(10)): (0, 0, None, None),
    }


def test_catalogue_takes_the_most_frequent_values(spark):
    schema = "product_id bigint, category_id bigint, category_code string, brand string, price double, event_ts timestamp"
    rows = [(1, 10, "b", "x", 5.0, at(1)), (1, 9, "a", "x", 4.0, at(9)), (1, 9, None, None, 3.0, at(9)), (1, None, None, None, None, at(12)),
            (1, None, None, None, 1.0, None), (2, 5, None, "y", None, None), (None, 5, "a", "y", 1.0, at(1))]
    found = {r.product_id: tuple(r)[1:] for r in products.product_catalogue(spark.createDataFrame(rows, schema)).collect()}
    assert found == {1: (9, "a", "x", 3.0, at(1), at(12), True), 2: (5, None, "y", None, None, None, False)}


def test_main_spelling_of_a_brand(spark):
    names = ["Éa", "éA ", "éA ", "e a", " e a", "ea", None]
    found = brands.brand_spellings(spark.createDataFrame([(n,) for n in names], "brand string")).collect()
    assert {(r.brand, r.main_brand, r.events) for r in found} == {
        ("Éa", "éA ", 1), ("éA ", "éA ", 2), ("e a", " e a", 1), (" e a", " e a", 1), ("ea", "ea", 1),
    }


def test_sales_report_leaves_a_view_of_the_whole_log(spark, sf_dir, duck):
    sales.daily_sales_report(spark, sf_dir)
    views = spark.sql("SELECT brand, COUNT(*) AS n FROM events WHERE event_type = 'view' GROUP BY brand").where(F.col("brand").isNotNull())
    want = duck.sql("SELECT brand, COUNT(*) FROM shop_events WHERE event_type = 'view' AND brand <> '' GROUP BY brand").fetchall()
    assert {tuple(r) for r in views.collect()} == set(want) and len(want) > 10
