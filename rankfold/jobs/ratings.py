"""Rating analytics jobs over the landed ``ratings`` and ``movies`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.operators.merge import VersionedTable
from rankfold.operators.sinks import read_csv, write_csv, write_quarantine
from rankfold.plans import ratings as plans
from rankfold.session import materialize, run_dir
from rankfold.sources import tables


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tables.ratings(spark, root), tables.movies(spark, root)


def item_averages(spark: SparkSession, root: str) -> DataFrame:
    return plans.item_averages(tables.ratings(spark, root))


def title_ranking(spark: SparkSession, root: str, more_than: int = 10) -> DataFrame:
    """Writes the ranking in order with the mean as text, and returns it typed."""
    ranking = materialize(plans.title_ranking(*_inputs(spark, root), more_than=more_than), "title_ranking")
    out = os.path.join(run_dir(spark, "title_ranking"), "ranking")
    write_csv(ranking.select("title", F.col("score").cast("string").alias("score")), out)
    return ranking.select("title", "score").orderBy(F.desc("score"), F.desc("title"))


def genre_stats(spark: SparkSession, root: str) -> DataFrame:
    """Writes the genre statistics as CSV with a header and returns them in order."""
    stats = plans.genre_stats(*_inputs(spark, root))
    out = os.path.join(run_dir(spark, "genre_stats"), "genre_stats")
    write_csv(stats, out)
    return read_csv(spark, out, "genre string, count_rating bigint, avg_rating double").orderBy(
        F.desc("count_rating"), F.asc("genre"))


def worst_movies(spark: SparkSession, root: str) -> DataFrame:
    return plans.worst_movies(*_inputs(spark, root))


def worst_movies_sql(spark: SparkSession, root: str) -> DataFrame:
    return plans.worst_movies_sql(*_inputs(spark, root))


def genre_top_movies(spark: SparkSession, root: str) -> DataFrame:
    return plans.genre_top_movies(*_inputs(spark, root))


CURRENT_RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_epoch", T.LongType()),
])


def current_ratings_table(spark: SparkSession, path: str) -> VersionedTable:
    """The current-ratings upsert table at ``path``: latest epoch, then larger rating, wins."""
    return VersionedTable(spark, path, CURRENT_RATINGS_SCHEMA, ["user_id", "movie_id"], ["rated_epoch", "rating"])


def current_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Upserts the rating events into a current-ratings table and returns the table."""
    table = current_ratings_table(spark, os.path.join(run_dir(spark, "current_ratings"), "current_ratings"))
    return table.merge(plans.current_ratings(tables.ratings(spark, root)))


def ratings_validation(spark: SparkSession, root: str) -> DataFrame:
    """Writes rating rows that break the schema, with their reason, to a quarantine."""
    rejects = plans.ratings_validation(tables.ratings(spark, root))
    out = os.path.join(run_dir(spark, "ratings_validation"), "quarantine")
    write_quarantine(rejects, out)
    return spark.read.parquet(out)


def movie_genres(spark: SparkSession, root: str) -> DataFrame:
    return plans.movie_genres(tables.movies(spark, root))


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    return plans.orphan_ratings(*_inputs(spark, root))


def unrated_movies(spark: SparkSession, root: str) -> DataFrame:
    return plans.unrated_movies(*_inputs(spark, root))


def shared_titles(spark: SparkSession, root: str) -> DataFrame:
    return plans.shared_titles(tables.movies(spark, root))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    return plans.rating_histogram(tables.ratings(spark, root))


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    return plans.user_activity(tables.ratings(spark, root))


def genre_year_stats(spark: SparkSession, root: str) -> DataFrame:
    return plans.genre_year_stats(*_inputs(spark, root))


def rating_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return plans.rating_daily_counts(tables.ratings(spark, root))


def title_year_stats(spark: SparkSession, root: str) -> DataFrame:
    return plans.title_year_stats(*_inputs(spark, root))


def approx_users_per_movie(spark: SparkSession, root: str) -> DataFrame:
    return plans.approx_users_per_movie(tables.ratings(spark, root))


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return plans.approx_rating_quantiles(*_inputs(spark, root))
