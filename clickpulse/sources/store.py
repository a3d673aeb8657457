"""A versioned table: every write is a new version, readers see the newest.

Parquet cannot be overwritten while it is read, and a failed overwrite
loses the old data.  A versioned table writes each version to its own
folder; a version counts once its ``_SUCCESS`` marker exists, so the
previous version stays readable until the new one has committed.  Old
versions are left in place for the operator of the store to expire.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from clickpulse.session import work_dir


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def list_entries(spark: SparkSession, path: str) -> list[str]:
    """Names of all files and folders directly below ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in a new work folder, so that reading it twice doesn't build it twice."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A Parquet table at ``root`` made of ``version=<n>`` folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        found = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith("version="):
                n = int(name.split("=", 1)[1])
                if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    found.append(n)
        return sorted(found)

    def latest_path(self) -> str | None:
        versions = self.versions()
        return f"{self.root}/version={versions[-1]}" if versions else None

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as a new version; returns its folder."""
        # Number past every folder, committed or not, so a new write never
        # lands in the remains of a failed one.
        taken = [int(d.split("=", 1)[1]) for d in list_dirs(self.spark, self.root) if d.startswith("version=")]
        n = max(int(time.time() * 1000), (max(taken) + 1) if taken else 0)
        path = f"{self.root}/version={n}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read(self, schema: str | None = None) -> DataFrame:
        """The newest committed version, or an empty frame of ``schema``."""
        path = self.latest_path()
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)
