"""Data quality of the event log: a per-column validation report and dedup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.config import EVENT_COLUMNS, ID_COLUMNS, PRICE_COLUMN
from clickpulse.functions.parsing import event_timestamp, parse_long, parse_price
from clickpulse.sources.events import bind_by_position


#: Rows that make up at least this share of all are counted where they lie.
FREQUENT_SHARE = 0.001
#: Bytes of rows dealt to one task, so that grouping them takes the same memory whatever the size of a log.
BYTES_PER_TASK = 1 << 25


def _unparsable(c: str):
    text = F.col(c)
    filled = text.isNotNull() & (text != "")
    if c in ID_COLUMNS:
        return filled & parse_long(text).isNull()
    if c == PRICE_COLUMN:
        return filled & parse_price(text).isNull()
    if c == "event_time":
        return filled & event_timestamp(text).isNull()
    return F.lit(False)


def event_validation_report(log: DataFrame) -> DataFrame:
    """Per column: rows, missing (NULL), blank (""), unparsable, and repeated rows.

    One pass: identical lines are grouped first (NULL equal to NULL), which
    also gives the repeats, and every per-column counter is a sum over the
    distinct lines weighted by their counts, so the parsing rules run once
    per distinct line, spread over the shuffle partitions.
    """
    lines = dedup_lines(log)
    n = F.col("occurrences")
    aggs = [F.sum(n).alias("_rows"), F.sum(n - 1).alias("_repeats")]
    for c in EVENT_COLUMNS:
        aggs += [
            F.sum(F.when(F.col(c).isNull(), n).otherwise(0)).alias(f"{c}__missing"),
            F.sum(F.when(F.col(c) == "", n).otherwise(0)).alias(f"{c}__blank"),
            F.sum(F.when(_unparsable(c), n).otherwise(0)).alias(f"{c}__unparsable"),
        ]
    counters = lines.agg(*aggs)
    per_column = counters.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"),
                        F.coalesce(F.col(f"{c}__missing"), F.lit(0)).cast("bigint").alias("missing"),
                        F.coalesce(F.col(f"{c}__blank"), F.lit(0)).cast("bigint").alias("blank"),
                        F.coalesce(F.col(f"{c}__unparsable"), F.lit(0)).cast("bigint").alias("unparsable"),
                        F.coalesce(F.col("_repeats"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
                    )
                    for c in EVENT_COLUMNS
                ]
            )
        ).alias("r")
    ).select("r.*")
    return per_column


def dedup_lines(log: DataFrame) -> DataFrame:
    """One row per distinct line of the raw log (NULL equal to NULL) with its count."""
    return count_equal_rows(bind_by_position(log))


def count_equal_rows(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The distinct ``rows`` (NULL equal to NULL) with ``occurrences``.

    Few rows of a log repeat.  They are dealt out by their contents, or by the
    columns ``by``, before any are counted: counting them first where they lie
    would hold a whole split of the input in memory and hardly shorten it.
    Only rows that make up a large share of all are counted there, so that
    their copies don't meet in one task; a sketch of fixed size finds them.
    The more rows there are, the more tasks they are dealt to.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    # Grouping takes 0.0 and -0.0 for equal, so fractions can't tell where a row belongs.
    dealt = [F.col(f"`{c}`") for c in by or [c for c, kind in rows.dtypes if kind not in ("double", "float")]]
    content = F.xxhash64(*dealt)
    texts = [F.coalesce(F.octet_length(f"`{c}`"), F.lit(0)) for c, kind in rows.dtypes if kind in ("string", "binary")]
    size = sum(texts, F.lit(8 * len(columns))).cast("bigint")
    sketch = F.expr("approx_top_k(content, 100, 10000)")
    found = rows.select(content.alias("content"), size.alias("size")).agg(F.count(F.lit(1)), sketch, F.sum("size")).first()
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-(found[2] or 0) // BYTES_PER_TASK))
    often = [item for item, n in found[1] or () if n >= max(2, FREQUENT_SHARE * found[0])]
    counted = lambda some: some.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
    if not often:
        return counted(rows.repartition(tasks, *dealt))
    return counted(rows.where(~content.isin(often)).repartition(tasks, *dealt)).unionByName(counted(rows.where(content.isin(often))))
