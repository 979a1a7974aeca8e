"""Top-k over a whole table and within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; the plan is a per-partition top-k and a merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``; ``position`` numbers them 1..k.

    ``row_number() <= k`` lets Catalyst insert a WindowGroupLimit below the shuffle,
    so each map task forwards at most k rows per group and a hot group never lands
    whole in one task.  ``order`` must end in a unique key so ties are stable.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    col = position or "_position"
    ranked = df.withColumn(col, F.row_number().over(w)).where(F.col(col) <= k)
    if position:
        return ranked.withColumn(position, F.col(position).cast("int"))
    return ranked.drop(col)
