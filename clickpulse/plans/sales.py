"""Sales questions asked in SQL of the event log's named view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.sources.events import TYPED_EVENTS_SQL, load_timed
from clickpulse.sources.sql import register_events

DAILY_SALES = """
WITH days AS (
  SELECT CAST(event_ts AS DATE) AS day, COUNT(*) AS purchases, COUNT(DISTINCT user_id) AS buyers, SUM(price) AS revenue
  FROM events
  WHERE event_type = 'purchase' AND event_ts IS NOT NULL AND price IS NOT NULL
  GROUP BY 1
)
SELECT day, purchases, buyers, revenue, SUM(revenue) OVER (ORDER BY day) AS revenue_to_date FROM days"""


def daily_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, buyers and revenue per UTC day, and revenue to date, from the SQL view ``events``.

    Rows without a valid event time or price are left out; days without sales
    have no row.  The view holds the whole log and stays for further questions;
    its schema is shown.
    """
    register_events(load_timed(spark, data_dir), "events").printSchema()
    return spark.sql(DAILY_SALES)


# DuckDB SQL of the result above, over the input table, used to check it.
DAILY_SALES_REPORT_SQL = "WITH " + TYPED_EVENTS_SQL + """,
events AS (SELECT * FROM typed)
SELECT day, purchases, buyers, revenue, SUM(revenue) OVER (ORDER BY day) AS revenue_to_date FROM (
  SELECT CAST(event_ts AS DATE) AS day, COUNT(*) AS purchases, COUNT(DISTINCT user_id) AS buyers, SUM(price) AS revenue
  FROM events WHERE event_type = 'purchase' AND event_ts IS NOT NULL AND price IS NOT NULL GROUP BY 1)"""
