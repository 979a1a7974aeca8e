"""Writers for results, archives and quarantines.

All writers go through Spark's committers: output appears only when the job
commits, and a rerun either replaces the whole folder or, for partitioned
archives, only the partitions the rerun touches (dynamic partition overwrite).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spreadsheet-style CSV: quotes doubled inside quoted fields, values kept as they are.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, quote_all: bool = False,
              partition_by: Sequence[str] = ()) -> None:
    """Writes CSV with a header; ``quote_all`` quotes every field."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS)
    if quote_all:
        writer = writer.option("quoteAll", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Reads a folder written by ``write_csv`` back with a declared schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("multiLine", "true").csv(path))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replaces a parquet table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replaces only the partitions present in ``df`` (dynamic partition overwrite).

    A dynamic overwrite commits partition by partition; when the table does not exist
    yet there is nothing to replace, so the first write is a plain partitioned write
    whose files land in place, which is much faster for tables with many partitions.
    """
    from rankfold.operators.merge import path_exists

    writer = df.write.partitionBy(*partition_by)
    if path_exists(df.sparkSession, path):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    writer.parquet(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Writes rejected rows with their reason; a rerun replaces the quarantine."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Reads a parquet table with a declared schema (partition columns keep their type)."""
    return spark.read.schema(schema).parquet(path)
