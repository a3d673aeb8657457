"""Sessions and users: summaries, gap-based sessions, funnels, transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.quality import count_equal_rows
from clickpulse.operators.sequence import gap_sessions, prior_max

DAY_SECONDS = 86400


def session_summary(events: DataFrame) -> DataFrame:
    """One row per user_session: user, time span, counts and spend."""
    is_buy = F.col("event_type") == "purchase"
    agg = (
        events.where(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("event_ts").alias("first_event"),
            F.max("event_ts").alias("last_event"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == "view").alias("views"),
            F.count_if(F.col("event_type") == "cart").alias("carts"),
            F.count_if(is_buy).alias("purchases"),
            F.coalesce(F.sum(F.when(is_buy, F.col("price"))), F.lit(0.0)).alias("spend"),
        )
    )
    duration = F.unix_seconds("last_event") - F.unix_seconds("first_event")
    return agg.select(
        "user_session",
        "user_id",
        "first_event",
        "last_event",
        duration.alias("duration_seconds"),
        "events",
        "views",
        "carts",
        "purchases",
        "spend",
    )


def sessionize_by_gap(events: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """(user_id, event_time, session_number) per distinct user and event time.

    A new session starts after ``gap_seconds`` or more without events.  The
    scan is split into ``bucket_seconds`` time ranges per user, so a very
    active user does not end up in a single task.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "user_id", F.col("event_ts").alias("event_time")
    )
    return gap_sessions(rows, ["user_id"], "event_time", gap_seconds, bucket_seconds)


def session_funnel(events: DataFrame) -> DataFrame:
    """One row: sessions, and sessions reaching view, cart, purchase, all three,
    and purchase without a cart add."""
    per_session = (
        events.where(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.max(F.col("event_type") == "view").alias("v"),
            F.max(F.col("event_type") == "cart").alias("c"),
            F.max(F.col("event_type") == "purchase").alias("p"),
        )
        .fillna(False, ["v", "c", "p"])
    )
    return per_session.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("v").alias("with_view"),
        F.count_if("c").alias("with_cart"),
        F.count_if("p").alias("with_purchase"),
        F.count_if(F.col("v") & F.col("c") & F.col("p")).alias("all_three"),
        F.count_if(F.col("p") & ~F.col("c")).alias("purchase_no_cart"),
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Per user: first and last seen, sessions, events, purchases, spend, products."""
    is_buy = F.col("event_type") == "purchase"
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
            F.count_distinct("user_session").alias("sessions"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_buy).alias("purchases"),
            F.coalesce(F.sum(F.when(is_buy, F.col("price"))), F.lit(0.0)).alias("spend"),
            F.count_distinct("product_id").alias("distinct_products"),
        )
    )


def repeat_buyers(events: DataFrame) -> DataFrame:
    """Users with purchases in two or more sessions, with spend and purchase span."""
    buys = events.where(
        (F.col("event_type") == "purchase") & F.col("user_id").isNotNull() & F.col("user_session").isNotNull()
    )
    return (
        buys.groupBy("user_id")
        .agg(
            F.count_distinct("user_session").alias("purchase_sessions"),
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("spend"),
            F.min("event_ts").alias("first_purchase"),
            F.max("event_ts").alias("last_purchase"),
        )
        .where(F.col("purchase_sessions") >= 2)
    )


def event_type_transitions(events: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """(from_type, to_type, transitions): consecutive type pairs within sessions.

    Rows are made distinct and ordered per session by event time, then type,
    then the remaining columns.  Those only order rows of one type among each
    other, so equal rows and then rows of one time and type are counted, and
    the previous of these groups is found per (session, day) with the day
    borders stitched: a very long session is spread over many tasks.
    """
    day = ["user_session", "_bucket"]
    # event_ts stands for event_time, which is its text.
    rows = events.where(
        F.col("user_session").isNotNull() & F.col("event_ts").isNotNull() & F.col("event_type").isNotNull()
    ).select(
        "user_session",
        F.floor(F.unix_seconds("event_ts") / F.lit(bucket_seconds)).alias("_bucket"),
        "event_ts",
        "event_type",
        "product_id",
        "category_id",
        "category_code",
        "brand",
        "price",
        "user_id",
    )
    groups = count_equal_rows(rows, by=day).groupBy(*day, "event_ts", "event_type").agg(F.count(F.lit(1)).alias("_rows"))
    keyed = groups.select(*day, F.struct("event_ts", "event_type").alias("_key"), "_rows")
    with_prev = prior_max(keyed, ["user_session"], "_bucket", "_key", "_key", "_prev")
    step = lambda before, n: F.struct(before.alias("from_type"), F.col("_key.event_type").alias("to_type"), n.alias("n"))
    steps = F.array(
        step(F.col("_prev.event_type"), F.col("_prev").isNotNull().cast("bigint")),
        step(F.col("_key.event_type"), F.col("_rows") - 1),
    )
    return (
        with_prev.select(F.inline(steps))
        .where(F.col("n") > 0)
        .groupBy("from_type", "to_type")
        .agg(F.sum("n").alias("transitions"))
    )
