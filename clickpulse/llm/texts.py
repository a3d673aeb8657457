"""Shared helpers: functions over whole texts, and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clickpulse.session import work_dir

_ROWS_AT_ONCE = 64


def text_function(returns: str, prepare: Callable[[], Callable]) -> Callable[..., Column]:
    """A column function over whole texts.

    ``returns`` lists the fields of the resulting struct.  ``prepare`` runs
    once per task and gives the function of one row: it takes the text as
    UTF-8 bytes (None for null) and any further columns as Python values, and
    returns one tuple.  Only the columns passed cross to Python, a few rows at
    a time, so long texts don't add up in memory.
    """
    kind = to_arrow_type(StructType.fromDDL(returns))

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        one = prepare()
        for first, *more in batches:
            parts = []
            for at in range(0, max(1, len(first)), _ROWS_AT_ONCE):
                rows = zip(
                    first.slice(at, _ROWS_AT_ONCE).cast(pa.binary()).to_pylist(),
                    *(col.slice(at, _ROWS_AT_ONCE).to_pylist() for col in more),
                )
                parts.append(pa.array([one(*row) for row in rows], type=kind))
            yield pa.concat_arrays(parts)

    def run_single(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run((batch,) for batch in batches)

    several = F.arrow_udf(run, f"struct<{returns}>").asNondeterministic()
    single = F.arrow_udf(run_single, f"struct<{returns}>").asNondeterministic()
    return lambda *cols: single(*cols) if len(cols) == 1 else several(*cols)


def with_fields(df: DataFrame, made: Column, names: list[str]) -> DataFrame:
    """``df`` plus the named fields of the struct ``made``.

    A column of ``df`` that has the name of a new one is replaced.
    """
    held, new = "_made_by_text_function", {n.lower(): F.col(f"_made_by_text_function.{n}").alias(n) for n in names}
    old = [new.pop(c.lower(), F.col(f"`{c}`")) for c in df.columns]
    return df.withColumn(held, made).select(*old, *new.values())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: losing executors later repeats no work before this point.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
