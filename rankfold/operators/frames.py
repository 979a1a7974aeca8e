"""Combining DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Appends frames by column name, keeping duplicates; a column missing from some
    frames is NULL in their rows (snapshots whose JSON lacked a field, say)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
