"""Numbering rows 1, 2, 3, ... in a global order without a one-task window.

A window ordered over a whole table moves every row into one task.  Here
Spark's distributed sort range-partitions the rows; each row's
``monotonically_increasing_id`` holds its sort partition (upper bits) and
its place inside it (lower 33 bits); a reliable checkpoint freezes that
layout, and each partition's starting position comes from a table with one
row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def global_positions(df: DataFrame, order: Sequence[str | Column], name: str = "position", start: int = 1) -> DataFrame:
    """``df`` with ``name``: consecutive positions from ``start`` in ``order``.

    ``order`` must be a total order of the rows for the numbering to be
    unique.  The sort is checkpointed (eager), so positions stay the same if
    partitions are recomputed after an executor is lost.
    """
    cols = df.columns
    ordered = df.orderBy(*order).withColumn("_gid", F.monotonically_increasing_id())
    fixed = ordered.checkpoint()
    part = F.shiftright("_gid", _ROW_BITS)
    sizes = fixed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local = F.col("_gid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        fixed.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .select(*cols, (F.col("_start") + local + F.lit(start)).alias(name))
    )
