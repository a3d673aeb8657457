"""Activity, session, product and cohort reports over the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import activity, products, sessions
from clickpulse.session import store_dir
from clickpulse.sources.events import TYPED_EVENTS_SQL, load_timed, load_typed
from clickpulse.sources.store import VersionedTable


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per exact event type over the whole log."""
    return activity.event_type_counts(load_typed(spark, data_dir))


def category_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per top-level category, uncategorised views skipped."""
    return activity.category_view_counts(load_typed(spark, data_dir, ("view",), ("category_code",)))


def daily_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC day of event time and event type."""
    return activity.daily_event_type_counts(load_timed(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly views, carts, purchases, users and sessions over the whole span."""
    return activity.hourly_activity(load_timed(spark, data_dir))


def hourly_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose view or purchase count jumps above the previous day's level."""
    return activity.hourly_anomaly_flags(load_timed(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and purchases per category code."""
    return activity.category_revenue(load_typed(spark, data_dir, ("purchase",), ("price",)))


def price_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price count, range, mean and median per top-level category."""
    return activity.price_stats_by_category(load_typed(spark, data_dir, None, ("price", "category_code")))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles and 99th percentile per top-level category."""
    return activity.approx_price_quantiles(load_typed(spark, data_dir, None, ("price", "category_code")))


def category_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views at every level of the category path."""
    return activity.category_tree_counts(load_typed(spark, data_dir, ("view",), ("category_code",)))


def brand_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over brand, category and type with all subtotals."""
    return activity.brand_category_cube(load_typed(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts of first-seen users and their later activity."""
    return activity.weekly_retention_cohorts(load_timed(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per user session."""
    return sessions.session_summary(load_timed(spark, data_dir))


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions rebuilt from 30-minute gaps in each user's activity."""
    return sessions.sessionize_by_gap(load_timed(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching each funnel stage."""
    return sessions.session_funnel(load_typed(spark, data_dir, None, ("user_session",)))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity profile."""
    return sessions.user_activity(load_timed(spark, data_dir))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who purchased in two or more sessions."""
    return sessions.repeat_buyers(load_timed(spark, data_dir, ("purchase",), ("user_id", "user_session")))


def event_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive event type pairs within sessions."""
    return sessions.event_type_transitions(load_timed(spark, data_dir))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts, purchases, viewers and conversion per product."""
    return products.product_conversion(load_typed(spark, data_dir, None, ("product_id",)))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most viewed products of each top-level category."""
    return products.top_products_per_category(load_typed(spark, data_dir, ("view",), ("product_id", "category_code")))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least 1% of all views."""
    return products.heavy_products(load_typed(spark, data_dir, ("view",), ("product_id",)))


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First price and every price change per product."""
    return products.product_price_changes(load_timed(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent sets of products carted or bought together within sessions."""
    return products.frequent_product_sets(load_typed(spark, data_dir, ("cart", "purchase"), ("user_session", "product_id")))


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The views that led to each purchase, across sessions."""
    return products.purchase_journeys(load_timed(spark, data_dir, ("view", "purchase"), ("user_id", "product_id")))


def product_catalogue(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The product master table, written to the ``store`` folder in place of the one before."""
    table = VersionedTable(spark, f"{(store or store_dir(spark)).rstrip('/')}/product_catalogue")
    table.write(products.product_catalogue(load_timed(spark, data_dir, None, ("product_id",))))
    return table.read()


# DuckDB SQL of the results above, over the input tables, used to check them.
def _with_typed(body: str) -> str:
    return "WITH " + TYPED_EVENTS_SQL + body


EVENT_TYPE_COUNTS_SQL = _with_typed(
    "\nSELECT event_type, COUNT(*) AS event_count FROM typed WHERE event_type IS NOT NULL GROUP BY event_type"
)

CATEGORY_VIEW_COUNTS_SQL = _with_typed(
    """
SELECT split_part(category_code, '.', 1) AS category, COUNT(*) AS event_count
FROM typed WHERE event_type = 'view' AND category_code IS NOT NULL GROUP BY 1"""
)

DAILY_EVENT_TYPE_COUNTS_SQL = _with_typed(
    """
SELECT CAST(event_ts AS DATE) AS day, event_type, COUNT(*) AS event_count
FROM typed WHERE event_ts IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL"""
)

HOURLY_ACTIVITY_SQL = _with_typed(
    """,
h AS (SELECT date_trunc('hour', event_ts) AS hour_start,
             COUNT(*) FILTER (WHERE event_type = 'view') AS views,
             COUNT(*) FILTER (WHERE event_type = 'cart') AS carts,
             COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
             COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT user_session) AS sessions
      FROM typed WHERE event_ts IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(MIN(hour_start), MAX(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM h)
SELECT cal.hour_start, COALESCE(views, 0) AS views, COALESCE(carts, 0) AS carts,
       COALESCE(purchases, 0) AS purchases, COALESCE(users, 0) AS users, COALESCE(sessions, 0) AS sessions
FROM cal LEFT JOIN h USING (hour_start)"""
)

HOURLY_ANOMALY_FLAGS_SQL = _with_typed(
    """,
h AS (SELECT date_trunc('hour', event_ts) AS hour_start,
             COUNT(*) FILTER (WHERE event_type = 'view') AS view,
             COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchase
      FROM typed WHERE event_ts IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(MIN(hour_start), MAX(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM h),
s AS (SELECT cal.hour_start, 'view' AS event_type, COALESCE(view, 0) AS event_count FROM cal LEFT JOIN h USING (hour_start)
      UNION ALL
      SELECT cal.hour_start, 'purchase', COALESCE(purchase, 0) FROM cal LEFT JOIN h USING (hour_start)),
w AS (SELECT *, COUNT(*) OVER p AS n, AVG(event_count) OVER p AS mean_24h, STDDEV_SAMP(event_count) OVER p AS stddev_24h
      FROM s WINDOW p AS (PARTITION BY event_type ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT hour_start, event_type, CAST(event_count AS BIGINT) AS event_count, mean_24h, stddev_24h,
       CASE WHEN stddev_24h <> 0 THEN (event_count - mean_24h) / stddev_24h END AS z,
       COALESCE(CASE WHEN stddev_24h <> 0 THEN (event_count - mean_24h) / stddev_24h END > 3, false) AS anomaly
FROM w WHERE n = 24"""
)

CATEGORY_REVENUE_SQL = _with_typed(
    """
SELECT category_code, split_part(category_code, '.', 1) AS category_root, COUNT(*) AS purchases, SUM(price) AS revenue
FROM typed WHERE event_type = 'purchase' AND price IS NOT NULL GROUP BY category_code"""
)

PRICE_STATS_BY_CATEGORY_SQL = _with_typed(
    """
SELECT split_part(category_code, '.', 1) AS category, COUNT(*) AS rows, MIN(price) AS min_price,
       MAX(price) AS max_price, AVG(price) AS avg_price, quantile_disc(price, 0.5) AS median_price
FROM typed WHERE price IS NOT NULL AND category_code IS NOT NULL GROUP BY 1"""
)

CATEGORY_TREE_COUNTS_SQL = _with_typed(
    """,
v AS (SELECT category_code, string_split(category_code, '.') AS parts FROM typed
      WHERE event_type = 'view' AND category_code IS NOT NULL),
p AS (SELECT array_to_string(parts[1:i], '.') AS prefix, CAST(i AS INTEGER) AS level
      FROM v, range(1, len(parts) + 1) AS r(i))
SELECT prefix, level, COUNT(*) AS views FROM p GROUP BY prefix, level"""
)

BRAND_CATEGORY_CUBE_SQL = _with_typed(
    """
SELECT brand, split_part(category_code, '.', 1) AS category, event_type,
       grouping(brand) = 1 AS brand_all, grouping(split_part(category_code, '.', 1)) = 1 AS category_all,
       grouping(event_type) = 1 AS type_all, COUNT(*) AS event_count
FROM typed WHERE event_type IN ('view', 'cart', 'purchase')
GROUP BY CUBE (brand, split_part(category_code, '.', 1), event_type)"""
)

WEEKLY_RETENTION_SQL = _with_typed(
    """,
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM typed
      WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
f AS (SELECT user_id, MIN(week) AS cohort_week FROM a GROUP BY user_id),
sz AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT f.cohort_week, CAST((a.week - f.cohort_week) / 7 AS INTEGER) AS week_offset,
       COUNT(*) AS active_users, ANY_VALUE(sz.cohort_size) AS cohort_size
FROM a JOIN f USING (user_id) JOIN sz USING (cohort_week) GROUP BY 1, 2"""
)

SESSION_SUMMARY_SQL = _with_typed(
    """
SELECT user_session, MIN(user_id) AS user_id, MIN(event_ts) AS first_event, MAX(event_ts) AS last_event,
       CAST(epoch(MAX(event_ts)) - epoch(MIN(event_ts)) AS BIGINT) AS duration_seconds,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE event_type = 'view') AS views,
       COUNT(*) FILTER (WHERE event_type = 'cart') AS carts,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       COALESCE(SUM(price) FILTER (WHERE event_type = 'purchase'), 0) AS spend
FROM typed WHERE user_session IS NOT NULL GROUP BY user_session"""
)

SESSIONIZE_BY_GAP_SQL = _with_typed(
    """,
t AS (SELECT DISTINCT user_id, event_ts AS event_time FROM typed WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                       OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                          >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens FROM t)
SELECT user_id, event_time,
       CAST(SUM(opens) OVER (PARTITION BY user_id ORDER BY event_time) AS INTEGER) AS session_number
FROM g"""
)

SESSION_FUNNEL_SQL = _with_typed(
    """,
s AS (SELECT user_session, COALESCE(bool_or(event_type = 'view'), false) AS v,
             COALESCE(bool_or(event_type = 'cart'), false) AS c,
             COALESCE(bool_or(event_type = 'purchase'), false) AS p
      FROM typed WHERE user_session IS NOT NULL GROUP BY user_session)
SELECT COUNT(*) AS sessions, COUNT(*) FILTER (WHERE v) AS with_view, COUNT(*) FILTER (WHERE c) AS with_cart,
       COUNT(*) FILTER (WHERE p) AS with_purchase, COUNT(*) FILTER (WHERE v AND c AND p) AS all_three,
       COUNT(*) FILTER (WHERE p AND NOT c) AS purchase_no_cart
FROM s"""
)

USER_ACTIVITY_SQL = _with_typed(
    """
SELECT user_id, MIN(event_ts) AS first_seen, MAX(event_ts) AS last_seen, COUNT(DISTINCT user_session) AS sessions,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       COALESCE(SUM(price) FILTER (WHERE event_type = 'purchase'), 0) AS spend,
       COUNT(DISTINCT product_id) AS distinct_products
FROM typed WHERE user_id IS NOT NULL GROUP BY user_id"""
)

REPEAT_BUYERS_SQL = _with_typed(
    """
SELECT user_id, COUNT(DISTINCT user_session) AS purchase_sessions, COUNT(*) AS purchases,
       COALESCE(SUM(price), 0) AS spend, MIN(event_ts) AS first_purchase, MAX(event_ts) AS last_purchase
FROM typed WHERE event_type = 'purchase' AND user_id IS NOT NULL AND user_session IS NOT NULL
GROUP BY user_id HAVING COUNT(DISTINCT user_session) >= 2"""
)

EVENT_TYPE_TRANSITIONS_SQL = _with_typed(
    """,
d AS (SELECT DISTINCT * FROM typed WHERE user_session IS NOT NULL AND event_ts IS NOT NULL AND event_type IS NOT NULL),
o AS (SELECT event_type AS to_type,
             lag(event_type) OVER (PARTITION BY user_session ORDER BY event_ts, event_type,
                                   product_id NULLS FIRST, event_time, category_id NULLS FIRST,
                                   category_code NULLS FIRST, brand NULLS FIRST, price NULLS FIRST,
                                   user_id NULLS FIRST) AS from_type
      FROM d)
SELECT from_type, to_type, COUNT(*) AS transitions FROM o WHERE from_type IS NOT NULL GROUP BY ALL"""
)

PRODUCT_CONVERSION_SQL = _with_typed(
    """,
c AS (SELECT product_id, COUNT(*) FILTER (WHERE event_type = 'view') AS views,
             COUNT(*) FILTER (WHERE event_type = 'cart') AS carts,
             COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
             COUNT(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers
      FROM typed WHERE product_id IS NOT NULL AND event_type IN ('view', 'cart', 'purchase') GROUP BY product_id),
b AS (SELECT product_id, brand FROM (SELECT product_id, brand, COUNT(*) AS n FROM typed
      WHERE product_id IS NOT NULL AND brand IS NOT NULL GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, brand) = 1)
SELECT c.product_id, b.brand, views, carts, purchases, viewers, purchases / NULLIF(views, 0) AS conversion
FROM c LEFT JOIN b USING (product_id)"""
)

TOP_PRODUCTS_PER_CATEGORY_SQL = _with_typed(
    """
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, views FROM (
  SELECT category, product_id, views,
         row_number() OVER (PARTITION BY category ORDER BY views DESC, product_id) AS rank
  FROM (SELECT split_part(category_code, '.', 1) AS category, product_id, COUNT(*) AS views FROM typed
        WHERE event_type = 'view' AND product_id IS NOT NULL AND category_code IS NOT NULL GROUP BY ALL))
WHERE rank <= 10"""
)

PRODUCT_PRICE_CHANGES_SQL = _with_typed(
    """,
d AS (SELECT DISTINCT product_id, event_ts, price FROM typed
      WHERE product_id IS NOT NULL AND price IS NOT NULL AND event_ts IS NOT NULL),
o AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY event_ts, price) AS prev,
             row_number() OVER (PARTITION BY product_id ORDER BY event_ts, price) AS rn FROM d)
SELECT product_id, event_ts AS changed_at, prev AS old_price, price AS new_price
FROM o WHERE rn = 1 OR prev <> price"""
)

PURCHASE_JOURNEYS_SQL = (
    "WITH "
    + TYPED_EVENTS_SQL
    + """,
known AS (SELECT * FROM typed WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL),
bought AS (SELECT DISTINCT user_id, product_id, event_ts AS purchased_at FROM known WHERE event_type = 'purchase'),
spans AS (SELECT *, lag(purchased_at) OVER (PARTITION BY user_id, product_id ORDER BY purchased_at) AS earlier FROM bought)
SELECT s.user_id, s.product_id, s.purchased_at, COUNT(v.event_ts) AS views, COUNT(DISTINCT v.user_session) AS view_sessions,
       MIN(v.event_ts) AS first_view_at, CAST(epoch(s.purchased_at) - epoch(MIN(v.event_ts)) AS BIGINT) AS seconds_to_purchase
FROM spans s LEFT JOIN known v ON v.event_type = 'view' AND v.user_id = s.user_id AND v.product_id = s.product_id
  AND v.event_ts <= s.purchased_at AND (s.earlier IS NULL OR v.event_ts > s.earlier)
GROUP BY s.user_id, s.product_id, s.purchased_at"""
)


def _usual_sql(column: str) -> str:
    return f"""(SELECT product_id, {column} FROM (
  SELECT product_id, {column}, row_number() OVER (PARTITION BY product_id ORDER BY COUNT(*) DESC, {column}) AS place
  FROM typed WHERE {column} IS NOT NULL GROUP BY product_id, {column}) WHERE place = 1)"""


PRODUCT_CATALOGUE_SQL = (
    "WITH "
    + TYPED_EVENTS_SQL
    + f"""
SELECT product_id, i.category_id, c.category_code, b.brand, p.price AS current_price, first_seen, last_seen, conflicting
FROM (SELECT product_id, MIN(event_ts) AS first_seen, MAX(event_ts) AS last_seen,
             COUNT(DISTINCT category_id) > 1 OR COUNT(DISTINCT category_code) > 1 OR COUNT(DISTINCT brand) > 1 AS conflicting
      FROM typed WHERE product_id IS NOT NULL GROUP BY product_id)
LEFT JOIN {_usual_sql("category_id")} i USING (product_id)
LEFT JOIN {_usual_sql("category_code")} c USING (product_id)
LEFT JOIN {_usual_sql("brand")} b USING (product_id)
LEFT JOIN (SELECT product_id, price FROM typed WHERE price IS NOT NULL AND event_ts IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_ts DESC, price) = 1) p USING (product_id)"""
)
