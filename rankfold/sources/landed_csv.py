"""Landed CSV files, kept as one row per text line (file_name, line_no, line).

The files are spreadsheet exports of the movie catalog (``movieId,title,genres``)
and of rating events (``userId,movieId,rating,timestamp``).  They carry byte-order
marks, repeated headers, blank lines, padding, quoted numbers and lines with the
wrong number of fields, so each line is split and checked on its own: good lines
become typed rows and the rest go to a quarantine with file, line number and text.
Parsing is all built-in column expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.functions.text import csv_fields, is_decimal_text, is_integer_text, strip_bom
from rankfold.operators.merge import latest_per_key

RATINGS_PREFIX = "landing/ratings-"
MOVIES_PREFIX = "landing/movies-"
# First fields that mark a header line of either file kind.
RATING_HEADER = "userId"
MOVIE_HEADER = "movieId"


def _field(n: int) -> Column:
    # get() gives NULL past the end where getItem would fail under ANSI mode
    return F.get(F.col("fields"), n - 1)


def split_lines(lines: DataFrame) -> DataFrame:
    """Adds ``text`` (line without BOM), ``fields`` (array) and ``n_fields``; blank lines get 0 fields."""
    text = strip_bom(F.col("line"))
    return (lines
            .withColumn("text", text)
            .withColumn("blank", F.trim(F.col("text")) == "")
            .withColumn("fields", F.when(~F.col("blank"), csv_fields(F.col("text"))))
            .withColumn("n_fields", F.coalesce(F.size("fields"), F.lit(0)).cast("int")))


def _is_rating_shape() -> Column:
    return ((F.col("n_fields") == 4) & is_integer_text(_field(1)) & is_integer_text(_field(2))
            & is_decimal_text(_field(3)) & ((_field(4) == "") | is_integer_text(_field(4))))


def _is_movie_shape() -> Column:
    return (F.col("n_fields") == 3) & is_integer_text(_field(1))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Routes every line by its own content, never by file name.

    kind is ``blank``, ``header`` (first field ``userId`` or ``movieId``), ``rating``
    (4 fields: integer, integer, decimal, integer or empty), ``movie`` (3 fields,
    integer first) or ``reject``.  Output: file_name, line_no, kind, fields.
    """
    s = split_lines(lines)
    kind = (F.when(F.col("blank"), "blank")
            .when(_field(1).isin(RATING_HEADER, MOVIE_HEADER), "header")
            .when(_is_rating_shape(), "rating")
            .when(_is_movie_shape(), "movie")
            .otherwise("reject"))
    return s.select("file_name", "line_no", kind.alias("kind"), F.col("n_fields").alias("fields"),
                    F.col("fields").alias("values"), "line")


LANDED_SCHEMA = ("file_name string, line_no bigint, user_id bigint, movie_id bigint, rating double, rated_epoch bigint, "
                 "title string, genres string, line string, reason string, kind string")
RATING_COLUMNS = ("file_name", "line_no", "user_id", "movie_id", "rating", "rated_epoch")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line of the ``landing/ratings-*`` and ``landing/movies-*`` files that carries something, typed.

    kind is ``rating``, ``movie`` or ``reject``.  A line of a ratings file is accepted with
    exactly 4 fields of the rating shape, an empty timestamp giving NULL; one of a movies file
    with exactly 3 fields and an integer first, an empty genre list giving NULL.  Rejected
    lines keep their text and a reason.  Blank lines and headers are left out.
    """
    s = split_lines(lines)
    of_ratings, of_movies = F.col("file_name").startswith(RATINGS_PREFIX), F.col("file_name").startswith(MOVIES_PREFIX)
    header = F.when(of_ratings, _field(1) == RATING_HEADER).otherwise(_field(1) == MOVIE_HEADER)
    s = s.where((of_ratings | of_movies) & ~F.col("blank")).where(~header)
    kind = F.when(of_ratings & _is_rating_shape(), "rating").when(of_movies & _is_movie_shape(), "movie").otherwise("reject")
    s = s.select("*", kind.alias("kind"))
    rating, movie, reject = (F.col("kind") == k for k in ("rating", "movie", "reject"))
    expected = F.when(of_ratings, 4).otherwise(3)
    return s.select(
        "file_name", "line_no",
        F.when(rating, _field(1)).cast("bigint").alias("user_id"),
        F.when(rating, _field(2)).when(movie, _field(1)).cast("bigint").alias("movie_id"),
        F.when(rating, _field(3)).cast("double").alias("rating"),
        F.when(rating & (_field(4) != ""), _field(4)).cast("bigint").alias("rated_epoch"),
        F.when(movie, _field(2)).alias("title"),
        F.when(movie & (_field(3) != ""), _field(3)).alias("genres"),
        F.when(reject, F.col("line")).alias("line"),
        F.when(reject, F.when(F.col("n_fields") != expected, F.format_string("fields=%d", F.col("n_fields"))).otherwise("value")).alias("reason"),
        "kind")


@dataclass(frozen=True)
class Landed:
    """Typed rows of landed lines, and the lines that did not parse."""

    typed: DataFrame

    @property
    def ratings(self) -> DataFrame:
        """One row per accepted rating line; repeated lines each give a row."""
        return self.typed.where("kind = 'rating'").select(*RATING_COLUMNS)

    @property
    def movie_lines(self) -> DataFrame:
        return self.typed.where("kind = 'movie'").select("movie_id", "title", "genres", "file_name", "line_no")

    @property
    def movies(self) -> DataFrame:
        """One row per movie_id, from the accepted line with the larger (file_name, line_no).

        The choice is an aggregate, so a repeated id never gathers its lines in one place.
        """
        return latest_per_key(self.movie_lines, ["movie_id"], ["file_name", "line_no"])

    @property
    def rejects(self) -> DataFrame:
        return self.typed.where("kind = 'reject'").select("file_name", "line_no", "line", "reason")


def read_landed(spark: SparkSession, path: str) -> Landed:
    """What ``land`` wrote at ``path``; each kind is a folder of its own."""
    return Landed(spark.read.schema(LANDED_SCHEMA).parquet(path))


def land(lines: DataFrame, path: str) -> Landed:
    """Writes the typed lines by kind, which splits each line once, and reads them back."""
    typed_lines(lines).write.mode("overwrite").partitionBy("kind").parquet(path)
    return read_landed(lines.sparkSession, path)


def mixed_records(routed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Records of both file kinds together, as a reduce-side job would see them, from ``classify_lines`` rows.

    Returns (ratings as movie_id, rating), (movies as movie_id, title with the line of
    the larger (file_name, line_no) winning per id) and the rejected lines.
    """
    value = lambda n, kind: F.get(F.col("values"), n).cast(kind)
    of = lambda kind: routed.where(F.col("kind") == kind)
    ratings = of("rating").select(value(1, "bigint").alias("movie_id"), value(2, "double").alias("rating"))
    movies = of("movie").select(value(0, "bigint").alias("movie_id"), value(1, "string").alias("title"), "file_name", "line_no")
    rejects = of("reject").select("file_name", "line_no", "line", F.lit("reject").alias("reason"))
    return ratings, latest_per_key(movies, ["movie_id"], ["file_name", "line_no"]).select("movie_id", "title"), rejects
