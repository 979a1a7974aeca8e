"""Jobs over landed CSV files kept as text lines (``csv_lines``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.operators.sinks import read_csv, write_csv, write_quarantine
from rankfold.plans import ratings as plans
from rankfold.session import materialize, run_dir
from rankfold.sources import landed_csv as src
from rankfold.sources import tables


def _land(spark: SparkSession, root: str, job: str, prefix: str = "") -> src.Landed:
    """Types the landed lines of files named ``prefix...`` and writes them, rejects included, in one pass."""
    lines = tables.csv_lines(spark, root).where(F.col("file_name").startswith(prefix))
    return src.land(lines, os.path.join(run_dir(spark, job), "landed"))


def ratings_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Writes the typed ratings table and the quarantine; returns the typed rows."""
    return _land(spark, root, "ratings_csv_load", src.RATINGS_PREFIX).ratings


def movies_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Writes the typed movie lines and the quarantine; returns the line that counts per movie."""
    return _land(spark, root, "movies_csv_load", src.MOVIES_PREFIX).movies


def mixed_lines_split(spark: SparkSession, root: str) -> DataFrame:
    return src.classify_lines(tables.csv_lines(spark, root)).select("file_name", "line_no", "kind", "fields")


def title_ranking_from_lines(spark: SparkSession, root: str, more_than: int = 10) -> DataFrame:
    """The title ranking straight from mixed raw lines; rejected lines are quarantined."""
    routed = src.classify_lines(tables.csv_lines(spark, root))
    ratings, movies, rejects = src.mixed_records(materialize(routed, "title_ranking_from_lines"))
    write_quarantine(rejects, os.path.join(run_dir(spark, "title_ranking_from_lines"), "quarantine"))
    return plans.title_ranking(ratings, movies, more_than=more_than)


def genre_stats_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Genre statistics from the landed files, stored as CSV with a header."""
    landed = _land(spark, root, "genre_stats_from_csv")
    stats = plans.genre_stats(landed.ratings, landed.movies)
    out = os.path.join(run_dir(spark, "genre_stats_from_csv"), "genre_stats")
    write_csv(stats, out)
    return read_csv(spark, out, "genre string, count_rating bigint, avg_rating double").orderBy(
        F.desc("count_rating"), F.asc("genre"))


def worst_movies_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Worst catalogued movies from the landed files."""
    landed = _land(spark, root, "worst_movies_from_csv")
    return plans.worst_movies_sql(landed.ratings, landed.movies)
