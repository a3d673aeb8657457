"""Ordered scans per key that stay spread out when one key is huge.

A window partitioned by a key alone sends all of a key's rows to one task;
a hot user, session, product or topic partition would then stall a job.
These helpers compute the same result in two levels: the ordered scan
runs per (key, bucket), where buckets are ranges of the ordering column
(time or offset ranges), and a small per-(key, bucket) summary carries the
state across bucket borders.  The summary has one row per bucket, so even
the hottest key contributes only as many summary rows as it has buckets.

The bucket column must be monotone in the ordering (a range of it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: str | Column | Sequence[str | Column]) -> list[Column]:
    if isinstance(order, (str, Column)):
        order = [order]
    return [F.col(o) if isinstance(o, str) else o for o in order]


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: str | Column | Sequence[str | Column],
    value: str | Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the rows of the same ``keys``
    that come strictly earlier in ``order`` (NULL for the first row).

    ``order`` must be unique within ``keys``.  With ``value`` a struct whose
    leading fields are the ordering, the result is the previous row.
    The bucket summary is aggregated from the windowed rows, which are
    already partitioned by (keys, bucket), so it adds no shuffle of the rows.
    """
    keys = list(keys)
    value_col = F.col(value) if isinstance(value, str) else value
    w_part = Window.partitionBy(*keys, bucket)
    w_in = w_part.orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = (
        df.withColumn("_seq_value", value_col)
        .withColumn("_seq_in", F.max("_seq_value").over(w_in))
        .withColumn("_seq_bucket", F.max("_seq_value").over(w_part))
    )
    # One row per bucket, read from the windowed rows (already clustered by
    # keys and bucket), so the input is scanned and shuffled once.
    summary = local.select(*keys, bucket, "_seq_bucket").distinct()
    w_before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, bucket, F.max("_seq_bucket").over(w_before).alias("_seq_before")).where(
        F.col("_seq_before").isNotNull()
    )
    # Only buckets with an earlier bucket carry anything; for the usual key
    # with one bucket the carried table is empty, so the join stays small.
    joined = local.join(carried, [*keys, bucket], "left")
    return joined.withColumn(out, F.greatest("_seq_in", "_seq_before")).drop(
        "_seq_value", "_seq_in", "_seq_bucket", "_seq_before"
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: str | Column | Sequence[str | Column],
    value: str | Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` up to
    and including this one in ``order`` (which must be unique within keys)."""
    keys = list(keys)
    value_col = F.col(value) if isinstance(value, str) else value
    w_part = Window.partitionBy(*keys, bucket)
    w_in = w_part.orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (
        df.withColumn("_seq_value", value_col)
        .withColumn("_seq_in", F.sum("_seq_value").over(w_in))
        .withColumn("_seq_bucket", F.sum("_seq_value").over(w_part))
    )
    summary = local.select(*keys, bucket, "_seq_bucket").distinct()
    w_before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, bucket, F.sum("_seq_bucket").over(w_before).alias("_seq_before")).where(
        F.col("_seq_before").isNotNull()
    )
    joined = local.join(carried, [*keys, bucket], "left")
    return joined.withColumn(out, F.col("_seq_in") + F.coalesce("_seq_before", F.lit(0))).drop(
        "_seq_value", "_seq_in", "_seq_bucket", "_seq_before"
    )


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_seconds: int,
    bucket_seconds: int = 86400,
    out: str = "session_number",
) -> DataFrame:
    """Number gap-separated sessions per key over distinct ``(keys, ts)`` rows.

    A row opens a new session when the gap to the previous distinct time of
    its key is ``gap_seconds`` or more; numbers start at 1.  Returns
    ``(*keys, ts, out)``, one row per distinct time.

    One ordered pass per (key, time bucket) finds the gaps inside each
    bucket; a summary row per bucket (first and last time, sessions opened
    inside) is scanned per key to decide whether each bucket's first row
    opens a session and how many sessions precede the bucket.
    """
    keys = list(keys)
    gap_us = F.lit(gap_seconds * 1_000_000)
    times = df.select(*keys, ts).distinct().withColumn(
        "_bucket", F.floor(F.unix_seconds(ts) / F.lit(bucket_seconds))
    )
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(w_in)
    inner_open = (prev.isNotNull() & (F.unix_micros(ts) - F.unix_micros(prev) >= gap_us)).cast("int")
    local = times.withColumn("_open", inner_open).withColumn(
        "_opens_in", F.sum("_open").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    summary = local.groupBy(*keys, "_bucket").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.sum("_open").alias("_inner")
    )
    w_key = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(w_key)
    first_opens = (prev_last.isNull() | (F.unix_micros("_first") - F.unix_micros(prev_last) >= gap_us)).cast("int")
    per_bucket = summary.withColumn("_first_opens", first_opens).withColumn("_bucket_opens", F.col("_first_opens") + F.col("_inner"))
    carried = per_bucket.select(
        *keys,
        "_bucket",
        "_first_opens",
        F.sum("_bucket_opens").over(w_key.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    ).where(F.col("_before").isNotNull())
    # A key's first bucket opens its first session with none before it; only
    # later buckets need a carried row, so single-bucket keys join nothing.
    numbered = local.join(carried, [*keys, "_bucket"], "left")
    number = F.coalesce("_before", F.lit(0)) + F.coalesce("_first_opens", F.lit(1)) + F.col("_opens_in")
    return numbered.select(*keys, ts, number.cast("int").alias(out))
