"""Activity counts over the event log: types, categories, days and hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.config import REPORT_TYPES
from clickpulse.functions.parsing import category_root, utc_day, utc_hour, utc_week
from clickpulse.operators.sequence import running_total


def event_type_counts(events: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """(*keys, event_type, event_count) for every non-NULL type, compared exactly."""
    return (
        events.where(F.col("event_type").isNotNull())
        .groupBy(*keys, "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def categorised_views(events: DataFrame) -> DataFrame:
    """View rows with a category code, plus ``category`` (text before the first dot)."""
    return events.where((F.col("event_type") == "view") & (F.col("category_code") != "")).withColumn(
        "category", category_root("category_code")
    )


def category_view_counts(events: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """(*keys, category, event_count): views per top-level category."""
    return categorised_views(events).groupBy(*keys, "category").agg(F.count(F.lit(1)).alias("event_count"))


def daily_event_type_counts(events: DataFrame) -> DataFrame:
    """(day, event_type, event_count) by UTC day of event time."""
    return (
        events.where(F.col("event_ts").isNotNull() & F.col("event_type").isNotNull())
        .groupBy(utc_day("event_ts").alias("day"), "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def _hour_calendar(counts: DataFrame) -> DataFrame:
    """Every hour from the first to the last hour of ``counts.hour_start``.

    The span is one aggregate row, exploded into blocks of 1000 hours and these
    into hours, so one stray date centuries away makes many rows but no huge one.
    """
    bounds = counts.agg(
        F.unix_seconds(F.min("hour_start")).alias("lo"), F.unix_seconds(F.max("hour_start")).alias("hi")
    ).where(F.col("lo").isNotNull())
    blocks = bounds.select(F.explode(F.sequence("lo", "hi", F.lit(3_600_000))).alias("lo"), "hi")
    last = F.least("hi", F.col("lo") + F.lit(3_596_400))
    return blocks.select(F.explode(F.sequence("lo", last, F.lit(3600))).alias("s")).select(
        F.timestamp_seconds("s").alias("hour_start")
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """Per UTC hour of the span: views, carts, purchases, distinct users and sessions."""
    hourly = (
        events.where(F.col("event_ts").isNotNull())
        .groupBy(utc_hour("event_ts").alias("hour_start"))
        .agg(
            F.count_if(F.col("event_type") == "view").alias("views"),
            F.count_if(F.col("event_type") == "cart").alias("carts"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("user_session").alias("sessions"),
        )
    )
    hours = _hour_calendar(hourly)
    return hours.join(hourly, "hour_start", "left").fillna(0, ["views", "carts", "purchases", "users", "sessions"])


def hourly_anomaly_flags(events: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Flag hours whose view or purchase count is far above the previous 24 hours.

    The hourly series (empty hours 0) has one row per hour and type, so the
    trailing 24-row window per type runs over a table of hours, not events.
    """
    hourly = (
        events.where(F.col("event_ts").isNotNull())
        .groupBy(utc_hour("event_ts").alias("hour_start"))
        .agg(
            F.count_if(F.col("event_type") == "view").alias("view"),
            F.count_if(F.col("event_type") == "purchase").alias("purchase"),
        )
    )
    hours = _hour_calendar(hourly)
    series = (
        hours.join(hourly, "hour_start", "left")
        .fillna(0, ["view", "purchase"])
        .unpivot("hour_start", ["view", "purchase"], "event_type", "event_count")
    )
    w = Window.partitionBy("event_type").orderBy("hour_start").rowsBetween(-24, -1)
    stats = series.select(
        "hour_start",
        "event_type",
        F.col("event_count").cast("bigint").alias("event_count"),
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("event_count").over(w).alias("mean_24h"),
        F.stddev_samp("event_count").over(w).alias("stddev_24h"),
    ).where(F.col("_n") == 24)
    z = F.when(F.col("stddev_24h") != 0, (F.col("event_count") - F.col("mean_24h")) / F.col("stddev_24h"))
    return stats.select(
        "hour_start",
        "event_type",
        "event_count",
        "mean_24h",
        "stddev_24h",
        z.alias("z"),
        F.coalesce(z > threshold, F.lit(False)).alias("anomaly"),
    )


def category_revenue(events: DataFrame) -> DataFrame:
    """Per category code (NULL a group): purchases with a price and their revenue."""
    return (
        events.where((F.col("event_type") == "purchase") & F.col("price").isNotNull())
        .groupBy("category_code")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))
        .select("category_code", category_root("category_code").alias("category_root"), "purchases", "revenue")
    )


def price_stats_by_category(events: DataFrame) -> DataFrame:
    """Per top-level category: rows, min, max, mean and lower median of price.

    Everything comes from one count per (category, price).  The median is exact
    without holding a category's prices in one buffer: a running count over the
    distinct prices (split into whole-unit price ranges) finds the first price
    whose cumulative count reaches ceil(rows / 2).
    """
    priced = events.where(F.col("price").isNotNull() & F.col("category_code").isNotNull()).withColumn(
        "category", category_root("category_code")
    )
    counted = priced.groupBy("category", "price").agg(F.count(F.lit(1)).alias("_n"))
    stats = counted.groupBy("category").agg(
        F.sum("_n").alias("rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum(F.col("price") * F.col("_n")) / F.sum("_n")).alias("avg_price"),
    )
    per_price = counted.withColumn("_bucket", F.floor("price"))
    cumulative = running_total(per_price, ["category"], "_bucket", "price", "_n", "_cum")
    medians = (
        cumulative.join(stats.select("category", "rows"), "category")
        .where(F.col("_cum") >= F.ceil(F.col("rows") / 2))
        .groupBy("category")
        .agg(F.min("price").alias("median_price"))
    )
    return stats.join(medians, "category")


def approx_price_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per top-level category: exact row count and approximate price quantiles.

    ``percentile_approx`` keeps a bounded sketch per group and merges it
    across tasks; its rank error is at most 1/``accuracy`` of the rows.
    """
    priced = events.where(F.col("price").isNotNull() & F.col("category_code").isNotNull()).withColumn(
        "category", category_root("category_code")
    )
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        priced.groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "category",
            "rows",
            *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))],
        )
    )


def category_tree_counts(events: DataFrame) -> DataFrame:
    """Views of every dotted prefix of the category codes.

    Views are first counted per distinct code (one partial aggregate), and
    only the distinct codes are expanded into their prefixes.
    """
    per_code = (
        events.where((F.col("event_type") == "view") & F.col("category_code").isNotNull())
        .groupBy("category_code")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    parts = F.split(F.col("category_code"), r"\.", -1)
    prefixes = per_code.select(
        "views",
        F.posexplode(parts).alias("_i", "_seg"),
        parts.alias("_parts"),
    ).select(
        "views",
        F.array_join(F.slice("_parts", 1, F.col("_i") + 1), ".").alias("prefix"),
        (F.col("_i") + 1).cast("int").alias("level"),
    )
    return prefixes.groupBy("prefix", "level").agg(F.sum("views").alias("views"))


def brand_category_cube(events: DataFrame) -> DataFrame:
    """Counts over brand x top-level category x event type with every subtotal.

    The subtotals add up one count per combination, so events are not multiplied.
    """
    rows = events.where(F.col("event_type").isin(list(REPORT_TYPES)))
    counted = rows.groupBy("brand", category_root("category_code").alias("category"), "event_type").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return counted.cube("brand", "category", "event_type").agg(
        F.grouping("brand").cast("boolean").alias("brand_all"),
        F.grouping("category").cast("boolean").alias("category_all"),
        F.grouping("event_type").cast("boolean").alias("type_all"),
        F.sum("_n").alias("event_count"),
    )


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Per first-seen week and week offset: active users and cohort size.

    Activity is reduced to distinct (user, week) first; each user's first
    week comes from an aggregate over those rows, so no per-user window.
    """
    weeks = (
        events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("user_id", utc_week("event_ts").alias("week"))
        .distinct()
    )
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        weeks.join(first, "user_id")
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "active_users", "cohort_size")
