"""Grouped statistics built from decomposable partial aggregates.

Means are carried as (sum, count) so they can be re-grouped exactly (a pooled,
weighted mean) and so every aggregate is split into a map-side partial and a
final merge: a key holding a third of all rows costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_count(df: DataFrame, keys: Sequence[str], value: str, total: str = "total",
              value_sum: str = "value_sum") -> DataFrame:
    """Per key: number of non-null ``value`` rows and their sum."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(total), F.sum(value).alias(value_sum)))


def pooled_mean(stats: DataFrame, keys: Sequence[str], total: str = "total",
                value_sum: str = "value_sum", out: str = "score") -> DataFrame:
    """Re-groups (sum, count) rows by ``keys``: one weighted mean per group."""
    return stats.groupBy(*keys).agg((F.sum(value_sum) / F.sum(total)).alias(out))


def mean_of_means(stats: DataFrame, keys: Sequence[str], means: dict[str, str],
                  sums: dict[str, str]) -> DataFrame:
    """Unweighted mean of each column in ``means`` and sum of each in ``sums``."""
    aggs = [F.avg(src).alias(dst) for dst, src in means.items()]
    aggs += [F.sum(src).alias(dst) for dst, src in sums.items()]
    return stats.groupBy(*keys).agg(*aggs)


def weighted_quantiles(counts: DataFrame, group: Sequence[str], value: str, weight: str,
                       quantiles: dict[str, float]) -> DataFrame:
    """Quantiles per group from (value, weight) rows, each answer a value that occurs.

    For quantile q over n weighted values the answer is the smallest value whose
    cumulative weight reaches q*n, so it sits at a sorted position within q*n.  The
    input is one row per distinct value, so the window sorts only the distinct
    values of each group, never the raw rows.
    """
    w_run = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*group)
    running = (counts
               .withColumn("_cum", F.sum(weight).over(w_run))
               .withColumn("_n", F.sum(weight).over(w_all)))
    picks = [F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_n"), F.col(value))).alias(name)
             for name, q in quantiles.items()]
    return running.groupBy(*group).agg(*picks)


def two_level_distinct_count(df: DataFrame, keys: Sequence[str], distinct_col: str,
                             inner_aggs: Sequence[Column], outer_aggs: Sequence[Column]) -> DataFrame:
    """Counts distinct ``distinct_col`` per ``keys`` next to other aggregates.

    Groups first by keys + distinct_col (both stages partial-aggregated), then by keys,
    instead of an expand-based COUNT(DISTINCT) mixed with other aggregates.
    """
    inner = df.groupBy(*keys, distinct_col).agg(*inner_aggs)
    return inner.groupBy(*keys).agg(*outer_aggs)
