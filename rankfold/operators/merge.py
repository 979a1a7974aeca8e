"""Latest-wins merges and an append-only versioned table for idempotent upserts.

``latest_per_key`` keeps, per key, the row with the greatest ordering value.  It is
an aggregate (``max_by``), so it is partial-aggregated before the shuffle, is
associative and commutative, and applying the same rows again changes nothing:
exactly the properties an upsert needs when batches are replayed or arrive out of
order.

``VersionedTable`` stores each state of a keyed table as a new immutable version
folder (``v=00000001``, ...) under a root in the shared file system.  A merge reads
the newest committed version, unions the incoming rows, keeps the latest per key
and writes the next version; readers always see a complete version.  Spark writes a
``_SUCCESS`` marker on job commit, so half-written versions are never read.
"""

from __future__ import annotations

import os
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankfold.operators.sinks import write_partitions
from rankfold.session import materialize


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Per key, the row whose ``order`` tuple is greatest (NULLs rank lowest)."""
    values = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), ordering).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values]))


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the sub-folders of ``root`` that hold a committed write."""
    jvm = getattr(spark, "_jvm", None) or spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        if status.isDirectory():
            sub = status.getPath()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(sub, "_SUCCESS")):
                names.append(sub.getName())
    return names


class VersionedTable:
    """A keyed table kept as immutable versions; merges are idempotent upserts."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str],
                 order: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.order = list(order)

    def versions(self) -> list[int]:
        found = []
        for name in committed_folders(self.spark, self.root):
            if name.startswith("v="):
                found.append(int(name[2:]))
        return sorted(found)

    def _path(self, version: int) -> str:
        return os.path.join(self.root, f"v={version:08d}")

    def read(self, version: int | None = None) -> DataFrame:
        """The given version, or the newest committed one (empty when none exists)."""
        versions = self.versions()
        if version is None:
            version = versions[-1] if versions else None
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(version))

    def merge(self, incoming: DataFrame, version: int | None = None) -> DataFrame:
        """Upserts ``incoming`` and returns the new version's contents.

        ``version`` names the version to write (for example a stream's batch id); the
        merge then starts from the newest version below it, so replaying a batch
        rewrites the same version with the same rows.
        """
        existing_versions = self.versions()
        if version is None:
            version = (existing_versions[-1] + 1) if existing_versions else 1
        base_versions = [v for v in existing_versions if v < version]
        base = self.read(base_versions[-1]) if base_versions else None
        cols = [f.name for f in self.schema.fields]
        rows = incoming.select(*cols)
        if base is not None:
            rows = base.select(*cols).unionByName(rows)
        merged = latest_per_key(rows, self.keys, self.order).select(*cols)
        merged.write.mode("overwrite").parquet(self._path(version))
        return self.read(version)


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.getFileStatus(p).isDirectory()


class PartitionedLatestTable:
    """A keyed latest-wins table whose merges rewrite only the partitions they touch.

    Every key lives in exactly one partition (the partition columns are a function of
    the key).  A merge reads the existing rows of the partitions that the incoming
    rows touch, keeps the latest row per key and writes the result to a pending folder
    first.  Only then are the partitions replaced from there.  Replacing is not atomic, so
    a merge that was stopped may leave a partition missing; the next read or merge sees
    the pending folder without its done marker and replaces the partitions again.
    The first merge has nothing to replace: its pending folder becomes the table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str],
                 order: Sequence[str | Column], partition_by: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.order = list(order)
        self.partition_by = list(partition_by)

    def _replace(self, pending: str) -> None:
        """Puts the partitions of a complete ``pending`` folder in place and marks it done."""
        write_partitions(self.spark.read.schema(self.schema).parquet(pending), self.root, self.partition_by)
        fs, done = _file_system(self.spark, f"{pending}.done")
        fs.create(done).close()

    def _create(self, rows: DataFrame, pending: str) -> None:
        """Writes the table's first rows partition by partition to ``pending`` and moves the folder into place.

        Tasks put their files in place themselves, since the folder counts only once the whole
        write is done; otherwise the driver would move one file after the other.
        """
        if not set(self.keys) <= set(self.partition_by):  # else each partition is in one task already
            rows = rows.hint("rebalance", *self.partition_by)
        (rows.write.partitionBy(*self.partition_by)
         .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(pending))
        fs, made_here = _file_system(self.spark, pending)
        _, root = _file_system(self.spark, self.root)
        if not fs.rename(made_here, root):
            raise OSError(f"cannot move {pending} to {self.root}")

    def recover(self) -> None:
        """Finishes merges that were stopped while replacing partitions, oldest first."""
        names = set(committed_folders(self.spark, f"{self.root}.pending"))
        for name in sorted(names):
            pending = f"{self.root}.pending/{name}"
            if path_exists(self.spark, f"{pending}/_SUCCESS") and not path_exists(self.spark, f"{pending}.done"):
                self._replace(pending)

    def read(self) -> DataFrame:
        self.recover()
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.root)

    def merge(self, incoming: DataFrame) -> DataFrame:
        """Upserts ``incoming``; returns the rewritten partitions' new contents.

        ``incoming`` is evaluated once.  A merge into an existing table writes it first and
        scans only partitions between its smallest and largest partition values.
        """
        cols = [f.name for f in self.schema.fields]
        rows = incoming.select(*cols)
        self.recover()
        existing = path_exists(self.spark, self.root)
        if existing:
            rows = materialize(rows, "incoming")
            touched = rows.select(*self.partition_by).distinct()
            ends = rows.agg(*(f(c) for c in self.partition_by for f in (F.min, F.max))).first()
            within = F.lit(True)
            for n, c in enumerate(self.partition_by):
                within &= F.col(c).between(F.lit(ends[2 * n]), F.lit(ends[2 * n + 1]))
            rows = self.read().where(within).join(touched, self.partition_by, "left_semi").select(*cols).unionByName(rows)
        pending = f"{self.root}.pending/{time.time_ns():020d}"
        merged = latest_per_key(rows, self.keys, self.order).select(*cols)
        if not existing:
            self._create(merged, pending)
            return self.read()
        merged.write.parquet(pending)
        self._replace(pending)
        fs, made_here = _file_system(self.spark, pending)
        fs.delete(made_here, True)
        return self.read().where(within).join(touched, self.partition_by, "left_semi")
