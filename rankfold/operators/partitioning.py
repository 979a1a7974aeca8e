"""Partitioning decisions that depend on settings, not on the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Session setting: into how many parts landed rows are dealt before their bodies are parsed.
PARSE_PARTITIONS = "spark.rankfold.parsePartitions"


def spread_by(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` as it is scanned, or hash-partitioned by ``cols`` if ``PARSE_PARTITIONS`` is set.

    Bodies are wide, so moving them costs as much as reading them.  Only a table written as one
    large row group, which one task would read and parse, gains from it.  Spread by a unique
    key (a row id), not by a grouping key that may hold many rows.
    """
    parts = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(parts), *cols) if parts else df
