"""Brand rankings, the brand report and the report store, against DuckDB SQL."""

from __future__ import annotations

import pytest

from clickpulse.plans import brand_reports as br
from tests.conftest import assert_same, duck_for

CASES = [
    (br.views_per_brand, br.VIEWS_PER_BRAND_SQL),
    (br.carts_per_brand, br.CARTS_PER_BRAND_SQL),
    (br.purchases_per_brand, br.PURCHASES_PER_BRAND_SQL),
    (br.top_brands, br.TOP_BRANDS_SQL),
    (br.brand_report_job, br.BRAND_REPORT_SQL),
    (br.report_cells_export, br.REPORT_CELLS_EXPORT_SQL),
    (br.report_cells_decode, br.REPORT_CELLS_DECODE_SQL),
    (br.brand_watchlist_job, br.BRAND_WATCHLIST_SQL),
    (br.brand_metrics_long, br.BRAND_METRICS_LONG_SQL),
    (br.brand_report_upsert, br.BRAND_REPORT_UPSERT_SQL),
    (br.report_diff, br.REPORT_DIFF_SQL),
    (br.brand_funnel, br.BRAND_FUNNEL_SQL),
    (br.brand_revenue, br.BRAND_REVENUE_SQL),
    (br.brand_daily_share, br.BRAND_DAILY_SHARE_SQL),
    (br.brand_trend_rolling, br.BRAND_TREND_ROLLING_SQL),
    (br.cart_abandonment_by_brand, br.CART_ABANDONMENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), duck_for(odd_dir), sql)
