"""Activity, session and product reports against DuckDB SQL."""

from __future__ import annotations

import pytest

from clickpulse.operators import activity
from clickpulse.plans import activity as ac
from tests.conftest import assert_same, duck_for

CASES = [
    (ac.event_type_counts, ac.EVENT_TYPE_COUNTS_SQL),
    (ac.category_view_counts, ac.CATEGORY_VIEW_COUNTS_SQL),
    (ac.daily_event_type_counts, ac.DAILY_EVENT_TYPE_COUNTS_SQL),
    (ac.hourly_activity, ac.HOURLY_ACTIVITY_SQL),
    (ac.hourly_anomaly_flags, ac.HOURLY_ANOMALY_FLAGS_SQL),
    (ac.category_revenue, ac.CATEGORY_REVENUE_SQL),
    (ac.price_stats_by_category, ac.PRICE_STATS_BY_CATEGORY_SQL),
    (ac.category_tree_counts, ac.CATEGORY_TREE_COUNTS_SQL),
    (ac.brand_category_cube, ac.BRAND_CATEGORY_CUBE_SQL),
    (ac.weekly_retention_cohorts, ac.WEEKLY_RETENTION_SQL),
    (ac.session_summary, ac.SESSION_SUMMARY_SQL),
    (ac.sessionize_by_gap, ac.SESSIONIZE_BY_GAP_SQL),
    (ac.session_funnel, ac.SESSION_FUNNEL_SQL),
    (ac.user_activity, ac.USER_ACTIVITY_SQL),
    (ac.repeat_buyers, ac.REPEAT_BUYERS_SQL),
    (ac.event_type_transitions, ac.EVENT_TYPE_TRANSITIONS_SQL),
    (ac.product_conversion, ac.PRODUCT_CONVERSION_SQL),
    (ac.top_products_per_category, ac.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (ac.product_price_changes, ac.PRODUCT_PRICE_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), duck_for(odd_dir), sql)


def test_hours_are_filled_over_a_long_gap(spark):
    rows = spark.sql("""SELECT timestamp'2024-01-01 00:30:00' + make_interval(0, 0, 0, 0, h) AS event_ts,
        'view' AS event_type, 1L AS user_id, 's' AS user_session FROM VALUES (0), (999), (1000), (2500) AS t(h)""")
    got = {r["hour_start"]: r["views"] for r in activity.hourly_activity(rows).collect()}
    assert len(got) == 2501 and sum(got.values()) == 4
