"""Brand rankings, the brand report store and the dashboard's brand lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import REPORT_TYPES, TOP_BRANDS
from clickpulse.operators import brands, report
from clickpulse.session import store_dir
from clickpulse.sources.events import (
    TYPED_EVENTS_SQL,
    load_timed,
    load_typed,
    prefilter,
    read_event_csv,
    read_event_log,
    typed_events,
)
from clickpulse.sources.store import VersionedTable
from clickpulse.sources.tables import read_table

REPORT_SCHEMA = "brand string, view_count bigint, cart_count bigint, purchase_count bigint"
CELLS_SCHEMA = "row_key string, family string, qualifier string, value string"


def _ranking(spark: SparkSession, data_dir: str, event_type: str, show: bool) -> DataFrame:
    ranked = brands.brand_ranking(load_typed(spark, data_dir, (event_type,)), event_type)
    if show:
        ranked.orderBy("position").show(TOP_BRANDS, truncate=False)
    return ranked


def views_per_brand(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Brands ranked by view events, the brand-less group included; shows the first 20."""
    return _ranking(spark, data_dir, "view", show)


def carts_per_brand(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Brands ranked by cart events, the brand-less group included; shows the first 20."""
    return _ranking(spark, data_dir, "cart", show)


def purchases_per_brand(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Brands ranked by purchase events, the brand-less group included; shows the first 20."""
    return _ranking(spark, data_dir, "purchase", show)


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 leading brands of each of the view, cart and purchase rankings."""
    return brands.top_brands(load_typed(spark, data_dir, REPORT_TYPES))


def report_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows that can count in the brand report (three types, a brand)."""
    return load_typed(spark, data_dir, REPORT_TYPES, ("brand",))


def build_brand_report(
    spark: SparkSession, log: DataFrame, report_root: str, show: bool = True
) -> DataFrame:
    """Run the batch brand report over an event log and replace the stored report.

    Shows the typed schema and the top 20 of each ranking, the brand-less
    group included, then writes the
    report as a new version of the report table; the previous report stays
    readable until the write commits and no brand of it survives.
    """
    events = typed_events(prefilter(log, REPORT_TYPES))
    if show:
        events.printSchema()
        brands.top_brands(events).orderBy("event_type", "position").show(60, truncate=False)
    table = VersionedTable(spark, report_root)
    table.write(brands.brand_report(events))
    return table.read(REPORT_SCHEMA)


def brand_report_from_csv(spark: SparkSession, csv_path: str, store: str | None = None) -> DataFrame:
    """The batch brand report over event CSV files (header, nine columns); replaces the one in ``store``."""
    return build_brand_report(spark, read_event_csv(spark, csv_path), _home(spark, store, "brand_report"))


def _home(spark: SparkSession, store: str | None, table: str) -> str:
    """Where a report table lives: in the ``store`` folder, or in the session's own."""
    return f"{(store or store_dir(spark)).rstrip('/')}/{table}"


def brand_report_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Batch brand report of the event log; replaces the report in the ``store`` folder."""
    return build_brand_report(spark, read_event_log(spark, data_dir), _home(spark, store, "brand_report"))


def report_cells_export(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The brand report as sparse text cells; replaces the cell table in the ``store`` folder."""
    cells = report.report_to_cells(brands.brand_report(report_events(spark, data_dir)))
    table = VersionedTable(spark, _home(spark, store, "report_cells"))
    table.write(cells)
    return table.read(CELLS_SCHEMA)


def report_cells_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report store dump read back into one typed row per brand."""
    return report.cells_to_report(read_table(spark, data_dir, "report_cells"))


def brand_watchlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored counts of each watchlist brand, zero-filled, with a completeness flag."""
    return report.watchlist_lookup(read_table(spark, data_dir, "watchlist"), read_table(spark, data_dir, "report_cells"))


def brand_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist's three stored metrics as long rows for a grouped bar chart."""
    return report.metrics_long(brand_watchlist_job(spark, data_dir))


def brand_report_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge fresh per-brand counts into the stored report; a metric without new rows keeps its value.

    The merged report is written as a new version; the stored one stays
    readable until it commits.
    """
    base = report.cells_to_report(read_table(spark, data_dir, "report_cells"))
    fresh = brands.brand_report(report_events(spark, data_dir))
    table = VersionedTable(spark, _home(spark, store, "merged_report"))
    table.write(report.merge_report(base, fresh))
    return table.read(REPORT_SCHEMA)


def report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands whose stored counts differ from a fresh report of the event log."""
    stored = report.cells_to_report(read_table(spark, data_dir, "report_cells"))
    fresh = brands.brand_report(report_events(spark, data_dir))
    return report.report_diff(stored, fresh)


def brand_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion funnel per brand."""
    return brands.brand_funnel(load_timed(spark, data_dir, REPORT_TYPES, ("brand",)))


def brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, purchases and average price per brand."""
    return brands.brand_revenue(load_typed(spark, data_dir, ("purchase",), ("brand",)))


def brand_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's share of the day's views."""
    return brands.brand_daily_share(load_timed(spark, data_dir, ("view",)))


def brand_trend_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views per brand with a trailing seven-day sum."""
    return brands.brand_trend_rolling(load_timed(spark, data_dir, ("view",), ("brand",)))


def cart_abandonment_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that carted a brand, and those that never bought it."""
    return brands.cart_abandonment_by_brand(load_typed(spark, data_dir, None, ("user_session", "brand")))


def approx_distinct_users_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per brand and event type."""
    return brands.approx_distinct_users_per_brand(load_typed(spark, data_dir, REPORT_TYPES, ("brand",)))


def brand_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every brand spelling in the log with the main spelling of the same brand."""
    return brands.brand_spellings(load_typed(spark, data_dir, None, ("brand",)))


def refresh_stored_report(spark: SparkSession, csv_path: str, store: str) -> None:
    """Build the brand report from event CSV files and replace the report cells in the ``store`` folder."""
    report_rows = brands.brand_report(typed_events(prefilter(read_event_csv(spark, csv_path), REPORT_TYPES)))
    cells = report.report_to_cells(report_rows).withColumn("version", F.current_timestamp())
    VersionedTable(spark, _home(spark, store, "report_cells")).write(cells)


def stored_watchlist(spark: SparkSession, watchlist: DataFrame, store: str) -> DataFrame:
    """The counts that the report in the ``store`` folder has for each watchlist brand, zero-filled."""
    cells = VersionedTable(spark, _home(spark, store, "report_cells")).read(CELLS_SCHEMA + ", version timestamp")
    return report.watchlist_lookup(watchlist, cells)


# DuckDB SQL of the results above, over the input tables, used to check them.
def _ranking_sql(event_type: str) -> str:
    return (
        "WITH "
        + TYPED_EVENTS_SQL
        + f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, brand ASC NULLS LAST) AS INTEGER) AS position,
       brand, n AS {event_type}_count
FROM (SELECT brand, COUNT(*) AS n FROM typed WHERE event_type = '{event_type}' GROUP BY brand)"""
    )


VIEWS_PER_BRAND_SQL = _ranking_sql("view")
CARTS_PER_BRAND_SQL = _ranking_sql("cart")
PURCHASES_PER_BRAND_SQL = _ranking_sql("purchase")

TOP_BRANDS_SQL = (
    "WITH "
    + TYPED_EVENTS_SQL
    + """
SELECT event_type, position, brand, n AS event_count FROM (
  SELECT event_type, brand, n,
         CAST(row_number() OVER (PARTITION BY event_type ORDER BY n DESC, brand ASC NULLS LAST) AS INTEGER) AS position
  FROM (SELECT event_type, brand, COUNT(*) AS n FROM typed
        WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY event_type, brand))
WHERE position <= 20"""
)

BRAND_REPORT_SQL = (
    "WITH "
    + TYPED_EVENTS_SQL
    + """,
v AS (SELECT brand, COUNT(*) AS c FROM typed WHERE event_type = 'view' AND brand IS NOT NULL GROUP BY brand),
c AS (SELECT brand, COUNT(*) AS c FROM typed WHERE event_type = 'cart' AND brand IS NOT NULL GROUP BY brand),
p AS (SELECT brand, COUNT(*) AS c FROM typed WHERE event_type = 'purchase' AND brand IS NOT NULL GROUP BY brand)
SELECT COALESCE(v.brand, c.brand, p.brand) AS brand, v.c AS view_count, c.c AS cart_count, p.c AS purchase_count
FROM v FULL OUTER JOIN c ON v.brand = c.brand
       FULL OUTER JOIN p ON COALESCE(v.brand, c.brand) = p.brand"""
)

REPORT_CELLS_EXPORT_SQL = (
    "WITH report AS ("
    + BRAND_REPORT_SQL
    + """)
SELECT brand AS row_key, 'report' AS family, 'view_count' AS qualifier, CAST(view_count AS VARCHAR) AS value
FROM report WHERE view_count IS NOT NULL
UNION ALL
SELECT brand, 'report', 'cart_count', CAST(cart_count AS VARCHAR) FROM report WHERE cart_count IS NOT NULL
UNION ALL
SELECT brand, 'report', 'purchase_count', CAST(purchase_count AS VARCHAR) FROM report WHERE purchase_count IS NOT NULL"""
)

_STORED_REPORT_SQL = """
newest AS (
  SELECT row_key, qualifier,
         CASE WHEN regexp_full_match(value, '\\s*[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS BIGINT) END AS n
  FROM report_cells
  WHERE family = 'report' AND qualifier IN ('view_count', 'cart_count', 'purchase_count')
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC) = 1
),
stored AS (
  SELECT row_key AS brand,
         MAX(n) FILTER (WHERE qualifier = 'view_count') AS view_count,
         MAX(n) FILTER (WHERE qualifier = 'cart_count') AS cart_count,
         MAX(n) FILTER (WHERE qualifier = 'purchase_count') AS purchase_count
  FROM newest GROUP BY row_key
)"""

REPORT_CELLS_DECODE_SQL = "WITH " + _STORED_REPORT_SQL + "\nSELECT * FROM stored"

BRAND_WATCHLIST_SQL = (
    "WITH "
    + _STORED_REPORT_SQL
    + """
SELECT CAST(w.position AS INTEGER) AS position, w.brand,
       COALESCE(s.view_count, 0) AS view_count, COALESCE(s.cart_count, 0) AS cart_count,
       COALESCE(s.purchase_count, 0) AS purchase_count,
       COALESCE(s.view_count IS NOT NULL AND s.cart_count IS NOT NULL AND s.purchase_count IS NOT NULL, false)
         AS complete
FROM watchlist w LEFT JOIN stored s ON s.brand = w.brand"""
)

BRAND_METRICS_LONG_SQL = (
    "WITH lookup AS ("
    + BRAND_WATCHLIST_SQL
    + """)
SELECT brand, metric, CAST(SUM(event_count) AS BIGINT) AS event_count FROM (
  SELECT brand, 'view_count' AS metric, view_count AS event_count FROM lookup
  UNION ALL SELECT brand, 'cart_count', cart_count FROM lookup
  UNION ALL SELECT brand, 'purchase_count', purchase_count FROM lookup)
GROUP BY brand, metric"""
)

BRAND_REPORT_UPSERT_SQL = (
    "WITH "
    + _STORED_REPORT_SQL
    + ", fresh AS ("
    + BRAND_REPORT_SQL
    + """)
SELECT COALESCE(f.brand, s.brand) AS brand,
       COALESCE(f.view_count, s.view_count) AS view_count,
       COALESCE(f.cart_count, s.cart_count) AS cart_count,
       COALESCE(f.purchase_count, s.purchase_count) AS purchase_count
FROM stored s FULL OUTER JOIN fresh f ON s.brand = f.brand"""
)

REPORT_DIFF_SQL = (
    "WITH "
    + _STORED_REPORT_SQL
    + ", fresh AS ("
    + BRAND_REPORT_SQL
    + """)
SELECT COALESCE(f.brand, s.brand) AS brand,
       CASE WHEN s.brand IS NULL THEN 'added' WHEN f.brand IS NULL THEN 'removed' ELSE 'changed' END AS change,
       s.view_count AS stored_view, s.cart_count AS stored_cart, s.purchase_count AS stored_purchase,
       f.view_count AS fresh_view, f.cart_count AS fresh_cart, f.purchase_count AS fresh_purchase
FROM stored s FULL OUTER JOIN fresh f ON s.brand = f.brand
WHERE NOT (s.view_count IS NOT DISTINCT FROM f.view_count
           AND s.cart_count IS NOT DISTINCT FROM f.cart_count
           AND s.purchase_count IS NOT DISTINCT FROM f.purchase_count)"""
)

BRAND_FUNNEL_SQL = (
    "WITH "
    + TYPED_EVENTS_SQL
    + """
SELECT brand,
       COUNT(*) FILTER (WHERE event_type = 'view') AS views,
       COUNT(*) FILTER (WHERE event_type = 'cart') AS carts,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       COUNT(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers,
       COUNT(DISTINCT user_id) FILTER (WHERE event_type = 'cart') AS carters,
       COUNT(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       COUNT(*) FILTER (WHERE event_type = 'cart') / NULLIF(COUNT(*) FILTER (WHERE event_type = 'view'), 0) AS cart_rate,
       COUNT(*) FILTER (WHERE event_type = 'purchase') / NULLIF(COUNT(*) FILTER (WHERE event_type = 'view'), 0)
         AS purchase_rate
FROM typed WHERE brand IS NOT NULL AND event_type IN ('view', 'cart', 'purchase')
GROUP BY brand"""
)

BRAND_REVENUE_SQL = (
    "WITH "
    + TYPED_EVENTS_SQL
    + """
SELECT brand, COUNT(*) AS purchases, SUM(price) AS revenue, SUM(price) / COUNT(*) AS avg_price
FROM typed WHERE event_type = 'purchase' AND brand IS NOT NULL AND price IS NOT NULL GROUP BY brand"""
)

BRAND_DAILY_SHARE_SQL = (
    "WITH "
    + TYPED_EVENTS_SQL
    + """,
d AS (SELECT CAST(event_ts AS DATE) AS day, brand, COUNT(*) AS views FROM typed
      WHERE event_type = 'view' AND event_ts IS NOT NULL GROUP BY ALL)
SELECT day, brand, views, views / SUM(views) OVER (PARTITION BY day) AS share
FROM d QUALIFY brand IS NOT NULL"""
)

BRAND_TREND_ROLLING_SQL = (
    "WITH "
    + TYPED_EVENTS_SQL
    + """,
d AS (SELECT brand, CAST(event_ts AS DATE) AS day, COUNT(*) AS views FROM typed
      WHERE event_type = 'view' AND brand IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL),
span AS (SELECT brand, MIN(day) AS lo, MAX(day) AS hi FROM d GROUP BY brand),
cal AS (SELECT brand, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
s AS (SELECT cal.brand, cal.day, COALESCE(d.views, 0) AS views FROM cal LEFT JOIN d USING (brand, day))
SELECT brand, day, views,
       CAST(SUM(views) OVER (PARTITION BY brand ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
            AS BIGINT) AS views_7d
FROM s"""
)

CART_ABANDONMENT_SQL = (
    "WITH "
    + TYPED_EVENTS_SQL
    + """,
p AS (SELECT brand, user_session, bool_or(event_type = 'cart') AS carted, bool_or(event_type = 'purchase') AS bought
      FROM typed WHERE user_session IS NOT NULL AND brand IS NOT NULL GROUP BY ALL)
SELECT brand, COUNT(*) AS carted_sessions, COUNT(*) FILTER (WHERE NOT COALESCE(bought, false)) AS abandoned_sessions,
       COUNT(*) FILTER (WHERE NOT COALESCE(bought, false)) / COUNT(*) AS abandonment_rate
FROM p WHERE carted GROUP BY brand"""
)

BRAND_SPELLING_MAP_SQL = (
    "WITH "
    + TYPED_EVENTS_SQL
    + """,
spellings AS (SELECT brand, COUNT(*) AS events FROM typed WHERE brand IS NOT NULL GROUP BY brand)
SELECT brand, first_value(brand) OVER (PARTITION BY lower(trim(brand, ' ')) ORDER BY events DESC, brand) AS main_brand, events
FROM spellings"""
)
