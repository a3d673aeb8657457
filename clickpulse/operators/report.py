"""The stored brand report: cell export and decoding, merges, lookups, diffs.

The report store keeps sparse text cells ``(row_key, family, qualifier,
version, value)``: one row per brand, one cell per present metric, several
versions per cell.  These operators turn report rows into cells and back,
merge fresh counts into a stored report and serve the dashboard lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.config import REPORT_FAMILY, REPORT_METRICS
from clickpulse.functions.parsing import count_text_value


def report_to_cells(report: DataFrame, family: str = REPORT_FAMILY) -> DataFrame:
    """(row_key, family, qualifier, value): one text cell per brand and non-NULL metric."""
    stacked = report.select(
        F.col("brand").alias("row_key"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("qualifier"), F.col(m).alias("count")) for m in REPORT_METRICS])
        ).alias("cell"),
    )
    return stacked.where(F.col("cell.count").isNotNull()).select(
        "row_key",
        F.lit(family).alias("family"),
        F.col("cell.qualifier").alias("qualifier"),
        F.col("cell.count").cast("string").alias("value"),
    )


def latest_cells(cells: DataFrame, family: str = REPORT_FAMILY) -> DataFrame:
    """(row_key, qualifier, count): the newest version of each metric cell, decoded.

    The newest version wins even when its text is not a count (the metric is
    then NULL).  ``max_by`` keeps one row per cell through a partial
    aggregate, with no sort of the versions.
    """
    newest = (
        cells.where((F.col("family") == family) & F.col("qualifier").isin(list(REPORT_METRICS)))
        .groupBy("row_key", "qualifier")
        .agg(F.max_by("value", "version").alias("value"))
    )
    return newest.select("row_key", "qualifier", count_text_value("value").alias("count"))


def cells_to_report(cells: DataFrame, family: str = REPORT_FAMILY) -> DataFrame:
    """(brand, view_count, cart_count, purchase_count): one typed row per stored brand."""
    latest = latest_cells(cells, family)
    return (
        latest.groupBy(F.col("row_key").alias("brand"))
        .pivot("qualifier", list(REPORT_METRICS))
        .agg(F.first("count"))
        .select("brand", *[F.col(m).cast("bigint").alias(m) for m in REPORT_METRICS])
    )


def merge_metric(base: DataFrame, fresh: DataFrame, metric: str) -> DataFrame:
    """Upsert one metric: brands in ``fresh`` (non-NULL counts) take its value.

    Every other metric and every other brand keeps its stored value; brands
    only in ``fresh`` are added with NULL for the other metrics.
    """
    updates = fresh.where(F.col(metric).isNotNull()).select("brand", F.col(metric).alias("_new"))
    merged = base.join(updates, "brand", "full_outer")
    return merged.select(
        "brand",
        *[
            (F.coalesce("_new", F.col(m)) if m == metric else F.col(m)).cast("bigint").alias(m)
            for m in REPORT_METRICS
        ],
    )


def merge_report(base: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge all three metrics of ``fresh`` into ``base`` in one join.

    Equivalent to ``merge_metric`` applied once per metric, in any order.
    """
    merged = base.alias("b").join(fresh.alias("f"), "brand", "full_outer")
    return merged.select(
        "brand", *[F.coalesce(F.col(f"f.{m}"), F.col(f"b.{m}")).cast("bigint").alias(m) for m in REPORT_METRICS]
    )


def report_diff(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Brands whose stored and fresh counts differ, with both sides."""
    s = stored.select("brand", F.lit(True).alias("_in_s"), *[F.col(m).alias(f"s_{m}") for m in REPORT_METRICS])
    f = fresh.select("brand", F.lit(True).alias("_in_f"), *[F.col(m).alias(f"f_{m}") for m in REPORT_METRICS])
    joined = s.join(f, "brand", "full_outer")
    same = None
    for m in REPORT_METRICS:
        eq = F.col(f"s_{m}").eqNullSafe(F.col(f"f_{m}"))
        same = eq if same is None else same & eq
    change = (
        F.when(F.col("_in_s").isNull(), F.lit("added"))
        .when(F.col("_in_f").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return joined.where(~same).select(
        "brand",
        change.alias("change"),
        F.col("s_view_count").alias("stored_view"),
        F.col("s_cart_count").alias("stored_cart"),
        F.col("s_purchase_count").alias("stored_purchase"),
        F.col("f_view_count").alias("fresh_view"),
        F.col("f_cart_count").alias("fresh_cart"),
        F.col("f_purchase_count").alias("fresh_purchase"),
    )


def watchlist_lookup(watchlist: DataFrame, cells: DataFrame, family: str = REPORT_FAMILY) -> DataFrame:
    """(position, brand, three counts, complete) for each watchlist row, in list order.

    Only cells whose row key is on the watchlist are decoded: the list is a
    small dimension, so the semi-join is broadcast and the store scan is
    filtered before any shuffle.  Absent or invalid cells read as 0 and make
    the row incomplete.
    """
    wanted = watchlist.select(F.col("brand").alias("row_key")).distinct()
    listed = cells.join(F.broadcast(wanted), "row_key", "left_semi")
    report = cells_to_report(listed, family)
    joined = watchlist.select("position", "brand").join(report, "brand", "left")
    complete = F.lit(True)
    for m in REPORT_METRICS:
        complete = complete & F.col(m).isNotNull()
    return joined.select(
        F.col("position").cast("int").alias("position"),
        "brand",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in REPORT_METRICS],
        complete.alias("complete"),
    )


def metrics_long(lookup: DataFrame) -> DataFrame:
    """(brand, metric, event_count): three rows per looked-up brand, for grouped bars."""
    return lookup.unpivot("brand", list(REPORT_METRICS), "metric", "event_count").groupBy(
        "brand", "metric"
    ).agg(F.sum("event_count").cast("bigint").alias("event_count"))
