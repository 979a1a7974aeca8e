"""Quality rules: word statistics and robust multivariate outliers.

Documents first meet two plain rules (enough words, not mostly repeated wording).  The
rest are judged by how far their statistics lie from those of their language and source.
Location and scatter come from the minimum covariance determinant: the half of the group
with the smallest determinant, found by concentration steps - measure all distances, keep
the nearest half, estimate again.  Each step is one grouped aggregate over all rows, so a
group of any size is spread over all tasks.

Defined results: a null or empty text has no words and fails the base rules.  Null
languages and sources form groups of their own.  Where a group has fewer than ``LEAST``
documents to estimate from, its documents are judged by all of their language, and where
these are too few as well, by all documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.session import materialize

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 5
LEAST = 50
STEPS = 4
#: Squared distance beyond which a document is rejected: the 0.999 quantile of the chi-square
#: distribution with one degree of freedom for each of the four statistics.
FAR = 18.467
#: What the variance of the nearest half is multiplied by to give that of all, by the number of
#: statistics that vary in it (normal distribution).
CONSISTENT = (1.0, 7.01, 3.26, 2.46, 2.11)
#: Words from which on a document's mean word length counts as exact.
SETTLED = 1000.0
#: Least variance of each statistic.  Shares get that of a rare event's share among 25 words.
RIDGE = (0.04, 0.01, 0.01, 0.01)
_ODD = np.random.default_rng(5).integers(1 << 62, size=WINDOW, dtype=np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words inside any ``WINDOW`` words in a row that occur at least twice."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rows = sum(ids[k:k + n] * _ODD[k] for k in range(WINDOW))
    order = np.argsort(rows)
    same = rows[order][1:] == rows[order][:-1]
    again = np.zeros(n + 1, np.int64)
    again[order[1:][same]] = again[order[:-1][same]] = 1
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again[:n]
    edges[WINDOW:] -= again[:n]
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def statistics(text: Column) -> Column:
    """The counts named in ``COUNTS`` as a struct."""

    def counts(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], names=list(COUNTS))

    return F.arrow_udf(counts, ", ".join(f"{c} long" for c in COUNTS))(text)


def measured(docs: DataFrame, *carried: str) -> DataFrame:
    """Language, source, the ``carried`` columns and the counts of each document."""
    return docs.select(*carried, "lang", "source", statistics(F.col("text")).alias("s")).select(*carried, "lang", "source", "s.*")


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def features() -> list[Column]:
    """Shares and lengths on scales where ordinary documents are roughly symmetric.

    Each share has a floor, so that a group in which nearly all documents have none does
    not make the first one an outlier.
    """
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [F.log(F.col("word_chars") / n + 1), *(F.sqrt(F.col(c) / n + 0.01) for c in ("n_symbols", "n_dup_lines", "n_repeat_words"))]


def weights() -> list[Column]:
    """What each statistic's gap is multiplied by: the mean length of few words scatters more than that of many."""
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [F.sqrt(n * SETTLED / (n + SETTLED)), *[F.lit(1.0)] * 3]


def gaps(x: Column, weight: Column, centre: Column, d: int) -> list[Column]:
    return [(x[i] - centre[i]) * weight[i] for i in range(d)]


def distance(gap: list[Column], inverse: Column) -> Column:
    """Squared Mahalanobis distance; ``inverse`` holds the matrix row by row."""
    d = len(gap)
    return sum((gap[i] * gap[j] * inverse[i * d + j] for i in range(d) for j in range(d)), F.lit(0.0))


def inverse(columns: int) -> Column:
    """Inverts each group's covariance, estimated from that of its nearest half."""

    def invert(covariance: pd.Series) -> pd.Series:
        out = []
        for flat in covariance:
            matrix = np.nan_to_num(np.array(flat, float)).reshape(columns, columns)
            varying = np.count_nonzero(np.diag(matrix) > 1e-9)
            out.append(np.linalg.inv(matrix * CONSISTENT[varying] + np.diag(RIDGE)).ravel().tolist())
        return pd.Series(out, dtype=object)

    return F.pandas_udf(invert, "array<double>")(F.array(*(F.col(f"c{min(i, j)}{max(i, j)}") for i in range(columns) for j in range(columns))))


def fit(measured: DataFrame) -> DataFrame:
    """Robust centre and inverse scatter for each language and source of ``measured``.

    Estimates are made for language and source (level 0), language (1) and all documents (2).
    """
    d = len(RIDGE)
    key = ["level", "lang", "source"]
    named = [F.col(k).alias(f"group_{k}") for k in key]
    same = F.col("level").eqNullSafe(F.col("group_level")) & same_group()
    judged = measured.where(~base_failed()).select(
        F.explode(F.array(*map(F.lit, range(3)))).alias("level"), "lang", "source", F.array(*features()).alias("x"), F.array(*weights()).alias("w"))
    judged = judged.withColumn("lang", F.when(F.col("level") < 2, F.col("lang"))).withColumn("source", F.when(F.col("level") < 1, F.col("source")))
    groups = judged.groupBy(*key).agg(
        F.count("*").alias("n"), F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(d))).alias("centre"))
    flat = [1 / r if i == j else 0.0 for i, r in enumerate(RIDGE) for j in range(d)]
    groups = materialize(groups.where((F.col("n") >= LEAST) | (F.col("level") == 2)).select(*named, "centre", F.array(*map(F.lit, flat)).alias("inverse")), "scatter")
    for _ in range(STEPS):
        gap = gaps(F.col("x"), F.col("w"), F.col("centre"), d)
        near = judged.join(groups, same).select(*key, "w", "centre", F.array(*gap).alias("gap"), distance(gap, F.col("inverse")).alias("far"))
        half = near.groupBy(*named).agg(F.percentile_approx("far", 0.5, 1000).alias("median"))
        g, w = F.col("gap"), F.col("w")
        moments = near.join(half, same).where("far <= median").groupBy(*key).agg(
            F.array(*(F.first("centre")[i] + F.sum(g[i] * w[i]) / F.sum(w[i] * w[i]) for i in range(d))).alias("centre"),
            *(F.covar_pop(g[i], g[j]).alias(f"c{i}{j}") for i in range(d) for j in range(i, d)))
        groups = materialize(moments.select(*named, "centre", inverse(d).alias("inverse")), "scatter")
    found = measured.select("lang", "source").distinct()
    for level in range(3):
        on = F.lit(True) if level == 2 else F.col("lang").eqNullSafe(F.col("group_lang")) if level else same_group()
        own = groups.where(F.col("group_level") == level).select("group_lang", "group_source", F.struct("centre", "inverse").alias(f"level{level}"))
        found = found.join(F.broadcast(own), on, "left").drop("group_lang", "group_source")
    return materialize(found.select(F.col("lang").alias("group_lang"), F.col("source").alias("group_source"),
                                    F.coalesce("level0", "level1", "level2").alias("scatter")).select("group_lang", "group_source", "scatter.*"), "scatter")


def same_group() -> Column:
    return F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))


def judge(measured: DataFrame, groups: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed``, ``outlying`` and ``kept``.

    ``outlying`` is the squared distance from the robust centre, and null if no document
    passes the base rules.
    """
    far = distance(gaps(F.array(*features()), F.array(*weights()), F.col("centre"), len(RIDGE)), F.col("inverse"))
    judged = measured.join(groups, same_group(), "left").select(*measured.columns, base_failed().alias("base_failed"), far.alias("outlying"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("outlying", F.lit(0.0)) <= FAR))
