"""Brand rankings, the brand report and brand-level funnels.

Counts are partial-aggregated on the map side, so the hot brand and the
dominant ``view`` type shrink to one row per task before the shuffle.
Full rankings are numbered from a distributed sort, never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.config import REPORT_METRICS, REPORT_TYPES, TOP_BRANDS
from clickpulse.functions.parsing import utc_day
from clickpulse.functions.ranking import global_positions


def count_per_brand(events: DataFrame, event_type: str, count_col: str | None = None) -> DataFrame:
    """(brand, <type>_count): rows of exactly ``event_type`` per brand, NULL brand a group."""
    count_col = count_col or f"{event_type}_count"
    return (
        events.where(F.col("event_type") == event_type)
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def ranking_order(count_col: str) -> list[Column]:
    """Count descending, then brand ascending by code point with NULL last."""
    return [F.col(count_col).desc(), F.col("brand").asc_nulls_last()]


def brand_ranking(events: DataFrame, event_type: str, count_col: str | None = None) -> DataFrame:
    """(position, brand, count): every brand of ``event_type`` ranked, NULL brand included.

    Positions come from a distributed sort of the aggregated brand counts,
    so no single task holds the whole ranking.
    """
    count_col = count_col or f"{event_type}_count"
    counts = count_per_brand(events, event_type, count_col)
    ranked = global_positions(counts, ranking_order(count_col))
    return ranked.select(F.col("position").cast("int").alias("position"), "brand", count_col)


def top_brands(events: DataFrame, n: int = TOP_BRANDS, types: tuple[str, ...] = REPORT_TYPES) -> DataFrame:
    """(event_type, position, brand, event_count): the first ``n`` of each type's ranking.

    One scan and one aggregation for all types; the per-type limit is a
    window group limit, which Spark applies before and after the shuffle.
    """
    counts = (
        events.where(F.col("event_type").isin(list(types)))
        .groupBy("event_type", "brand")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    w = Window.partitionBy("event_type").orderBy(*ranking_order("event_count"))
    return (
        counts.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= n)
        .select("event_type", "position", "brand", "event_count")
    )


def brand_report(events: DataFrame) -> DataFrame:
    """(brand, view_count, cart_count, purchase_count) in one scan and one shuffle.

    Equal to the full outer join on brand of the three per-type counts: rows
    are filtered to the three types and non-NULL brands before grouping, so
    a brand appears only with at least one counted row, and a type without
    rows is NULL rather than 0.
    """
    aggs = [
        F.nullif(F.count_if(F.col("event_type") == t), F.lit(0)).alias(m)
        for t, m in zip(REPORT_TYPES, REPORT_METRICS)
    ]
    return (
        events.where(F.col("event_type").isin(list(REPORT_TYPES)) & F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(*aggs)
    )


def brand_funnel(events: DataFrame) -> DataFrame:
    """Per brand: views, carts, purchases, distinct users per stage, two rates."""
    is_view = F.col("event_type") == "view"
    is_cart = F.col("event_type") == "cart"
    is_buy = F.col("event_type") == "purchase"
    agg = (
        events.where(F.col("event_type").isin(list(REPORT_TYPES)) & F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            F.count_if(is_view).alias("views"),
            F.count_if(is_cart).alias("carts"),
            F.count_if(is_buy).alias("purchases"),
            F.count_distinct(F.when(is_view, F.col("user_id"))).alias("viewers"),
            F.count_distinct(F.when(is_cart, F.col("user_id"))).alias("carters"),
            F.count_distinct(F.when(is_buy, F.col("user_id"))).alias("buyers"),
        )
    )
    views = F.nullif(F.col("views"), F.lit(0)).cast("double")
    return agg.withColumn("cart_rate", F.col("carts") / views).withColumn(
        "purchase_rate", F.col("purchases") / views
    )


def brand_revenue(events: DataFrame) -> DataFrame:
    """Per brand: purchases with a price, their revenue and average price."""
    return (
        events.where(
            (F.col("event_type") == "purchase") & F.col("brand").isNotNull() & F.col("price").isNotNull()
        )
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))
        .withColumn("avg_price", F.col("revenue") / F.col("purchases"))
    )


def brand_daily_share(events: DataFrame) -> DataFrame:
    """Per UTC day and brand: views and their share of all the day's views.

    The day totals are computed from the same partial aggregate as the
    per-brand counts, so the log is scanned and shuffled once.
    """
    daily = (
        events.where((F.col("event_type") == "view") & F.col("event_ts").isNotNull())
        .groupBy(utc_day("event_ts").alias("day"), "brand")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    totals = daily.groupBy("day").agg(F.sum("views").alias("day_views"))
    return (
        daily.where(F.col("brand").isNotNull())
        .join(totals, "day")
        .select("day", "brand", "views", (F.col("views") / F.col("day_views")).alias("share"))
    )


def brand_trend_rolling(events: DataFrame, days: int = 7) -> DataFrame:
    """Daily views per brand, gaps filled with 0, with a trailing ``days``-day sum.

    Days are generated per brand between its first and last day of views;
    the trailing sum is a range window over the per-brand day series.
    """
    daily = (
        events.where(
            (F.col("event_type") == "view") & F.col("brand").isNotNull() & F.col("event_ts").isNotNull()
        )
        .groupBy("brand", utc_day("event_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    spans = daily.groupBy("brand").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("brand", F.explode(F.sequence("first", "last")).alias("day"))
    series = calendar.join(daily, ["brand", "day"], "left").fillna(0, ["views"])
    w = Window.partitionBy("brand").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return series.select("brand", "day", "views", F.sum("views").over(w).alias("views_7d"))


def cart_abandonment_by_brand(events: DataFrame) -> DataFrame:
    """Per brand: sessions that carted it, and of those, sessions that never bought it."""
    pairs = (
        events.where(F.col("user_session").isNotNull() & F.col("brand").isNotNull())
        .where(F.col("event_type").isin("cart", "purchase"))
        .groupBy("brand", "user_session")
        .agg(
            F.max(F.col("event_type") == "cart").alias("carted"),
            F.max(F.col("event_type") == "purchase").alias("bought"),
        )
        .where("carted")
    )
    return (
        pairs.groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("carted_sessions"),
            F.count_if(~F.col("bought")).alias("abandoned_sessions"),
        )
        .withColumn("abandonment_rate", F.col("abandoned_sessions") / F.col("carted_sessions"))
    )


def approx_distinct_users_per_brand(events: DataFrame, sketch_size: int = 14) -> DataFrame:
    """Per brand and report type: approximate distinct users, from HyperLogLog sketches.

    Sketches are merged across tasks.  One of few users holds just these, and
    none outgrows 2 ** ``sketch_size`` registers (14: a standard error of about
    0.8%), so the many small brands cost little.
    """
    return (
        events.where(
            F.col("event_type").isin(list(REPORT_TYPES))
            & F.col("brand").isNotNull()
            & F.col("user_id").isNotNull()
        )
        .groupBy("brand", "event_type")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_size)).alias("users"))
    )


def brand_spellings(events: DataFrame) -> DataFrame:
    """(brand, main_brand, events): every spelling of a brand, and its most frequent one.

    Spellings of one brand are equal without outer spaces and in lower case;
    ties go to the smallest.  Works on one row per spelling.
    """
    spellings = events.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("events"))
    keyed = spellings.withColumn("key", F.lower(F.trim("brand")))
    main = keyed.groupBy("key").agg(F.min(F.struct((-F.col("events")).alias("order"), "brand"))["brand"].alias("main_brand"))
    return keyed.join(main, "key").select("brand", "main_brand", "events")
