"""Products: conversion, top products per category, heavy hitters, prices,
and frequent product sets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.config import REPORT_TYPES
from clickpulse.functions.parsing import category_root
from clickpulse.operators.sequence import prior_max
from clickpulse.sources.store import written

DAY_SECONDS = 86400


def product_conversion(events: DataFrame) -> DataFrame:
    """Per product: views, carts, purchases, distinct viewers, conversion and brand.

    The brand is the most frequent non-NULL brand of the product's rows (ties
    to the smallest), taken from per-(product, brand) counts.
    """
    products = events.where(F.col("product_id").isNotNull())
    is_view = F.col("event_type") == "view"
    counts = (
        products.where(F.col("event_type").isin(list(REPORT_TYPES)))
        .groupBy("product_id")
        .agg(
            F.count_if(is_view).alias("views"),
            F.count_if(F.col("event_type") == "cart").alias("carts"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
            F.count_distinct(F.when(is_view, F.col("user_id"))).alias("viewers"),
        )
    )
    brands = (
        products.where(F.col("brand").isNotNull())
        .groupBy("product_id", "brand")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("product_id")
        .agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("brand"))).alias("_best"))
        .select("product_id", F.col("_best.brand").alias("brand"))
    )
    conversion = F.col("purchases") / F.nullif(F.col("views"), F.lit(0)).cast("double")
    return counts.join(brands, "product_id", "left").select(
        "product_id", "brand", "views", "carts", "purchases", "viewers", conversion.alias("conversion")
    )


def top_products_per_category(events: DataFrame, n: int = 10) -> DataFrame:
    """(category, rank, product_id, views): the ``n`` most viewed products per category.

    The per-category limit is a window group limit, applied to each task's
    rows before the shuffle as well as after it.
    """
    views = (
        events.where(
            (F.col("event_type") == "view") & F.col("product_id").isNotNull() & F.col("category_code").isNotNull()
        )
        .groupBy(category_root("category_code").alias("category"), "product_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    w = Window.partitionBy("category").orderBy(F.col("views").desc(), F.col("product_id").asc())
    return (
        views.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("category", "rank", "product_id", "views")
    )


def heavy_products(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all views, with their view counts.

    Counts are exact (a partial aggregate per product); the total is a
    scalar subquery over the same aggregate, so no row meets the driver.
    """
    views = (
        events.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    total = views.agg(F.sum("views")).scalar()
    return views.where(F.col("views") >= F.lit(share) * total)


def product_price_changes(events: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """First observed price of each product and every later change of price.

    Distinct (product, time, price) rows are ordered by time then price; the
    previous row is found per (product, day) with the day borders stitched,
    so a best-selling product is not scanned by one task.
    """
    rows = (
        events.where(F.col("product_id").isNotNull() & F.col("price").isNotNull() & F.col("event_ts").isNotNull())
        .select("product_id", "event_ts", "price")
        .distinct()
    )
    keyed = rows.select(
        "product_id",
        F.floor(F.unix_seconds("event_ts") / F.lit(bucket_seconds)).alias("_bucket"),
        F.struct("event_ts", "price").alias("_key"),
        "event_ts",
        "price",
    )
    with_prev = prior_max(keyed, ["product_id"], "_bucket", "_key", "_key", "_prev")
    return with_prev.where(F.col("_prev").isNull() | (F.col("_prev.price") != F.col("price"))).select(
        "product_id",
        F.col("event_ts").alias("changed_at"),
        F.col("_prev.price").alias("old_price"),
        F.col("price").alias("new_price"),
    )


def frequent_product_sets(events: DataFrame, min_share: float = 0.001, min_baskets: int = 2) -> DataFrame:
    """(items, size, baskets): sets of products carted or bought in enough sessions, every size.

    A session's distinct products are its basket.  A set is frequent when at
    least max(``min_baskets``, ceil(``min_share`` x baskets)) baskets contain
    it.  Products that are too rare on their own can't be part of one and leave
    first, so a basket never holds more than the frequent products.  Mining is
    Spark ML's parallel FP-growth, which grows conditional trees per item group
    and never lists the itemsets of a basket one by one.
    """
    from pyspark.ml.fpm import FPGrowth

    chosen = events.where(F.col("event_type").isin("cart", "purchase"))
    held = written(chosen.select("user_session", "product_id").dropna().distinct(), "basket_products")
    threshold = max(min_baskets, math.ceil(min_share * held.select("user_session").distinct().count()))
    frequent = held.groupBy("product_id").count().where(F.col("count") >= threshold).select("product_id")
    grouped = held.join(frequent, "product_id").groupBy("user_session").agg(F.collect_list("product_id").alias("items"))
    baskets = written(grouped.select("items"), "baskets")
    left = baskets.count()
    if left == 0:
        return events.sparkSession.createDataFrame([], "items array<bigint>, size int, baskets bigint")
    model = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / left).fit(baskets)
    return model.freqItemsets.where(F.col("freq") >= threshold).select(
        F.array_sort("items").cast("array<bigint>").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("baskets"),
    )


def purchase_journeys(events: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """The views that led to each purchase, across sessions.

    One row per user, product and time of purchase: its views are those at or
    before it and after the purchase before.  Read backwards in time, the last
    purchase passed is the one that a view led to; the scan runs per day and is
    stitched at day borders, so a busy user's views are spread over tasks.
    """
    keys = ["user_id", "product_id"]
    known = events.where("user_id is not null and product_id is not null and event_ts is not null")
    bought = known.where("event_type = 'purchase'").select(*keys, "event_ts").distinct()
    views = known.where("event_type = 'view'").join(bought.select(*keys).distinct(), keys, "left_semi")
    views = views.groupBy(*keys, "event_ts", "user_session").agg(F.count(F.lit(1)).alias("views"))
    both = views.unionByName(bought, allowMissingColumns=True).withColumn("back", -F.unix_micros("event_ts"))
    both = both.withColumn("_bucket", F.floor(F.col("back") / F.lit(bucket_seconds * 1_000_000)))
    purchase = F.when(F.col("views").isNull(), F.col("back"))
    passed = prior_max(both, keys, "_bucket", ["back", F.col("views").asc_nulls_first()], purchase, "_purchase")
    led = passed.where("views is not null and _purchase is not null")
    journeys = led.groupBy(*keys, F.timestamp_micros(-F.col("_purchase")).alias("purchased_at")).agg(
        F.sum("views").alias("views"),
        F.count_distinct("user_session").alias("view_sessions"),
        F.min("event_ts").alias("first_view_at"),
    )
    all_bought = bought.withColumnRenamed("event_ts", "purchased_at").join(journeys, [*keys, "purchased_at"], "left")
    return all_bought.select(
        *keys,
        "purchased_at",
        F.coalesce("views", F.lit(0)).alias("views"),
        F.coalesce("view_sessions", F.lit(0)).alias("view_sessions"),
        "first_view_at",
        (F.unix_seconds("purchased_at") - F.unix_seconds("first_view_at")).alias("seconds_to_purchase"),
    )


def product_catalogue(events: DataFrame) -> DataFrame:
    """One row per product: its usual category, code and brand, current price and time on sale.

    Each is the most frequent value, ties to the smallest; ``conflicting``
    tells whether there was another.  The current price is the last one seen,
    the lower of two at the same time.  The log is counted once per combination
    of these values, of which a product has few; all else works on the counts.
    """
    named = ["category_id", "category_code", "brand"]
    combos = events.where("product_id is not null").groupBy("product_id", *named, "price").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last")
    )
    entry = lambda k, name: F.when(
        F.col(name).isNotNull(),
        F.struct(
            F.lit(k).alias("kind"),
            (F.col(name) if name == "category_id" else F.lit(None).cast("bigint")).alias("id"),
            (F.lit(None).cast("string") if name == "category_id" else F.col(name)).alias("text"),
        ),
    )
    values = combos.select("product_id", "n", F.inline(F.array_compact(F.array(*(entry(k, name) for k, name in enumerate(named))))))
    counted = values.groupBy("product_id", "kind", "id", "text").agg(F.sum("n").alias("n"))
    usual = lambda k: F.min(F.when(F.col("kind") == k, F.struct((-F.col("n")).alias("order"), "id", "text")))
    chosen = counted.groupBy("product_id").agg(
        usual(0)["id"].alias("category_id"),
        usual(1)["text"].alias("category_code"),
        usual(2)["text"].alias("brand"),
        F.greatest(*(F.count_if(F.col("kind") == k) for k in range(3))).alias("most"),
    )
    priced = F.when(F.col("price").isNotNull() & F.col("last").isNotNull(), F.struct("last", (-F.col("price")).alias("order"), "price"))
    sold = combos.groupBy("product_id").agg(
        F.max(priced)["price"].alias("current_price"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )
    return sold.join(chosen, "product_id", "left").select(
        "product_id",
        *named,
        "current_price",
        "first_seen",
        "last_seen",
        F.coalesce(F.col("most") > 1, F.lit(False)).alias("conflicting"),
    )
