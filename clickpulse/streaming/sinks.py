"""Totals kept by ``foreachBatch``, whatever the batch split, lateness or restarts.

Each micro-batch adds its own partial totals as one folder named after the
epoch; reading merges them.  No message is too late, as nothing is closed, and
a retried micro-batch replaces its folder, so it never counts twice.

A long-running stream makes many epoch folders.  ``compact`` merges all of
them into one snapshot; readers then list and read the snapshot and the epochs
after it only.  Folders already merged are left for the store's operator to
expire.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.store import list_dirs, path_exists

#: Epochs per parent folder: readers skip whole parents that a snapshot covers.
_EPOCHS_PER_BLOCK = 1000


class EpochTotals:
    """A table of totals by ``keys`` below ``root``.

    ``merge`` gives, for each other column of ``schema``, the aggregate that
    merges partial totals, such as ``F.sum``.  A table of keys alone holds
    each once.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: list[str], merge: dict[str, Callable[[str], Column]]
    ):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.keys, self.merge = keys, merge

    def _epoch_path(self, epoch: int) -> str:
        return f"{self.root}/block={epoch // _EPOCHS_PER_BLOCK:012d}/epoch={epoch:015d}"

    def add(self, partial: DataFrame, epoch: int) -> None:
        """Write the partial totals of ``epoch``, replacing those of an earlier attempt."""
        partial.write.mode("overwrite").parquet(self._epoch_path(epoch))

    def read_epoch(self, epoch: int) -> DataFrame:
        """The partial totals that ``epoch`` added."""
        return self.spark.read.schema(self.schema).parquet(self._epoch_path(epoch))

    def _finished(self, parent: str, name: str) -> list[int]:
        folders = [d for d in list_dirs(self.spark, parent) if d.startswith(f"{name}=")]
        return [int(d.split("=")[1]) for d in folders if path_exists(self.spark, f"{parent}/{d}/_SUCCESS")]

    def snapshot(self) -> int:
        """The last epoch that the newest snapshot covers; -1 without one."""
        return max(self._finished(f"{self.root}/snapshots", "upto"), default=-1)

    def epochs(self, after: int) -> list[int]:
        """Finished epochs after ``after``."""
        blocks = [int(d.split("=")[1]) for d in list_dirs(self.spark, self.root) if d.startswith("block=")]
        open_blocks = [b for b in blocks if (b + 1) * _EPOCHS_PER_BLOCK > after + 1]
        found = [e for b in open_blocks for e in self._finished(f"{self.root}/block={b:012d}", "epoch")]
        return sorted(e for e in found if e > after)

    def last_epoch(self) -> int:
        """The newest finished epoch; -1 before the first."""
        upto = self.snapshot()
        return max([upto, *self.epochs(upto)])

    def _merged(self, upto: int, epochs: list[int], where: Column | None = None) -> DataFrame:
        paths = [self._epoch_path(e) for e in epochs]
        if upto >= 0:
            paths.append(f"{self.root}/snapshots/upto={upto:015d}")
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        parts = self.spark.read.schema(self.schema).parquet(*paths)
        return self.merged(parts if where is None else parts.where(where))

    def merged(self, parts: DataFrame) -> DataFrame:
        """Partial totals of the table's columns merged by its keys."""
        if not self.merge:
            return parts.select(*self.keys).distinct()
        return parts.groupBy(*self.keys).agg(*(how(name).alias(name) for name, how in self.merge.items()))

    def read(self, where: Column | None = None) -> DataFrame:
        """The totals so far; ``where`` restricts keys before anything is merged."""
        upto = self.snapshot()
        return self._merged(upto, self.epochs(upto), where)

    def compact(self) -> int:
        """Merge everything so far into one snapshot; the last epoch in it (-1: nothing to merge)."""
        upto = self.snapshot()
        if epochs := self.epochs(upto):
            self._merged(upto, epochs).write.mode("overwrite").parquet(f"{self.root}/snapshots/upto={epochs[-1]:015d}")
            upto = epochs[-1]
        return upto
