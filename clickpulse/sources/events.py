"""The event log: raw text rows, the typed view of them, and CSV I/O.

The log lands as text, one row per CSV line.  ``raw_events`` is what a
replay producer sees (every field text, blanks as ""), ``typed_events`` is
the fixed nine-column schema bound by position (blank, missing or
unparsable fields become NULL, text is never trimmed or case-folded).
Both are projections, so Catalyst prunes unused columns down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.config import EVENT_COLUMNS, ID_COLUMNS, PRICE_COLUMN
from clickpulse.functions.parsing import blank_to_null, event_timestamp, parse_long, parse_price
from clickpulse.sources.tables import read_table

TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_COLUMNS])

TYPED_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.LongType() if c in ID_COLUMNS else T.DoubleType() if c == PRICE_COLUMN else T.StringType(),
        )
        for c in EVENT_COLUMNS
    ]
)


def read_event_log(spark: SparkSession, data_dir: str, table: str = "shop_events") -> DataFrame:
    """The landed event log of ``data_dir``: nine text columns per CSV line."""
    return read_table(spark, data_dir, table)


def read_event_csv(spark: SparkSession, path: str, multiline: bool = False, places: bool = False) -> DataFrame:
    """Read event CSV files with a header as text, columns bound by position.

    A doubled quote inside a quoted field is an escaped quote
    (``"a ""q"", b"`` reads as ``a "q", b``).  A blank field is "", and the
    fields missing at the end of a short line are NULL, as in the landed table.
    ``places`` adds ``_metadata`` and ``_read``, a number that rises along each
    file's blocks.
    """
    lines = (
        spark.read.schema(T.StructType([*TEXT_SCHEMA.fields, T.StructField("_short", T.StringType())]))
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_short")
        .option("columnPruning", False)
        .option("multiLine", multiline)
        .csv(path)
    )
    # The reader gives NULL for blank and for missing fields; only in short lines can the last ones be missing.
    fields, filled = [], F.col("_short").isNull()
    for name in reversed(EVENT_COLUMNS):
        filled = filled | F.col(name).isNotNull()
        fields.append(F.coalesce(name, F.when(filled, F.lit(""))).alias(name))
    extra = [F.col("_metadata"), F.monotonically_increasing_id().alias("_read")] if places else []
    return lines.select(*reversed(fields), *extra)


def write_event_csv(events: DataFrame, path: str) -> None:
    """Write text events as CSV with a header to a new ``path``; blanks stay empty fields."""
    (
        bind_by_position(events)
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )


def bind_by_position(df: DataFrame) -> DataFrame:
    """Name the first nine columns after the event schema, whatever their names."""
    cols = df.columns[: len(EVENT_COLUMNS)]
    return df.select([F.col(f"`{src}`").alias(dst) for src, dst in zip(cols, EVENT_COLUMNS)])


def raw_events(log: DataFrame) -> DataFrame:
    """Every field as text; a missing field (NULL) becomes ""."""
    df = bind_by_position(log)
    return df.select([F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in EVENT_COLUMNS])


def typed_events(log: DataFrame) -> DataFrame:
    """The nine-column typed schema; every input row is kept.

    Blank and missing fields are NULL; ids are 64-bit integers and price a
    double when the text spells one, else NULL; other text is unchanged.
    """
    df = bind_by_position(log)
    cols = []
    for c in EVENT_COLUMNS:
        text = blank_to_null(F.col(c).cast("string"))
        if c in ID_COLUMNS:
            cols.append(parse_long(text).alias(c))
        elif c == PRICE_COLUMN:
            cols.append(parse_price(text).alias(c))
        else:
            cols.append(text.alias(c))
    return df.select(cols)


def timed_events(log: DataFrame) -> DataFrame:
    """``typed_events`` plus ``event_ts``, the UTC instant of event_time or NULL."""
    typed = typed_events(log)
    return typed.withColumn("event_ts", event_timestamp("event_time"))


def prefilter(log: DataFrame, event_types: tuple[str, ...] | None = None, filled: tuple[str, ...] = ()) -> DataFrame:
    """Keep raw rows of the given exact event types whose ``filled`` columns are not blank.

    On the raw text these tests equal the typed ones (a type name is never
    blank; a non-blank field is never NULL), and as plain comparisons on
    scanned columns they are pushed into the Parquet reader.
    """
    df = bind_by_position(log)
    if event_types:
        df = df.where(F.col("event_type").isin(list(event_types)))
    for c in filled:
        df = df.where(F.col(c) != "")
    return df


def load_typed(
    spark: SparkSession,
    data_dir: str,
    event_types: tuple[str, ...] | None = None,
    filled: tuple[str, ...] = (),
) -> DataFrame:
    """Typed events of the event log in ``data_dir``, optionally pre-filtered."""
    return typed_events(prefilter(read_event_log(spark, data_dir), event_types, filled))


def load_timed(
    spark: SparkSession,
    data_dir: str,
    event_types: tuple[str, ...] | None = None,
    filled: tuple[str, ...] = (),
) -> DataFrame:
    """Typed events with ``event_ts`` of the event log in ``data_dir``, optionally pre-filtered."""
    return timed_events(prefilter(read_event_log(spark, data_dir), event_types, filled))


def land_csv(spark: SparkSession, path: str, landing: str) -> DataFrame:
    """Land event CSV files as a Parquet table at ``landing``, with ``line``: each row's number from 0 over all files.

    Lines are numbered where they lie: a row's place in its block of a file,
    after the rows of all blocks before it.  Only one count per block is
    gathered and sent to where the rows lie, so no line is moved or sorted,
    and each is written once.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), "_read"]
    read = read_event_csv(spark, path, places=True).select(*EVENT_COLUMNS, *place)
    read.write.option("compression", "zstd").parquet(landing)
    lines = spark.read.schema(read.schema).parquet(landing)
    blocks = lines.groupBy("_file", "_block").agg(F.min("_read").alias("_first"), F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_read") - F.col("_first")
    return lines.join(F.broadcast(starts), ["_file", "_block"]).select(*EVENT_COLUMNS, number.alias("line"))


def with_line_number(log: DataFrame, name: str) -> DataFrame:
    """A Parquet scan with ``name``, each row's number from 0 over all files in the order of their paths.

    Parquet knows each row's place in its file; only one count per file is
    gathered to number them across files, and sent to where the rows lie.
    """
    placed = log.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sizes = placed.groupBy("_file").agg((F.max("_row") + 1).alias("_size"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    numbered = placed.join(F.broadcast(starts), "_file").withColumn(name, F.col("_start") + F.col("_row"))
    return numbered.drop("_file", "_row", "_start")


# DuckDB SQL of the typed event log with event_ts, used to check the scans.
TYPED_EVENTS_SQL = r"""
typed AS (
  SELECT
    NULLIF(event_time, '') AS event_time,
    NULLIF(event_type, '') AS event_type,
    CASE WHEN regexp_full_match(product_id, '[+-]?[0-9]+') THEN TRY_CAST(product_id AS BIGINT) END AS product_id,
    CASE WHEN regexp_full_match(category_id, '[+-]?[0-9]+') THEN TRY_CAST(category_id AS BIGINT) END AS category_id,
    NULLIF(category_code, '') AS category_code,
    NULLIF(brand, '') AS brand,
    CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(price AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(user_id, '[+-]?[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
    NULLIF(user_session, '') AS user_session,
    CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
         THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS event_ts
  FROM shop_events
)"""

TYPED_EVENT_SCAN_SQL = (
    "WITH "
    + TYPED_EVENTS_SQL
    + """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM typed"""
)

RAW_EVENT_SCAN_SQL = """
SELECT COALESCE(event_time, '') AS event_time, COALESCE(event_type, '') AS event_type,
       COALESCE(product_id, '') AS product_id, COALESCE(category_id, '') AS category_id,
       COALESCE(category_code, '') AS category_code, COALESCE(brand, '') AS brand,
       COALESCE(price, '') AS price, COALESCE(user_id, '') AS user_id,
       COALESCE(user_session, '') AS user_session
FROM shop_events"""
