"""Rating analytics over ``ratings`` (user_id, movie_id, rating, rated_epoch) and
``movies`` (movie_id, title, genres).

Conventions shared by every plan here:

* a rating counts when it is not NULL; repeated rows and re-ratings each count and
  values are taken as stored, in range or not;
* ratings are reduced to (count, sum) per movie *before* any join with the catalog,
  so the join sees one row per movie instead of one per rating and a movie that
  draws a tenth of all ratings never skews a join partition;
* tags are the non-empty pieces of ``genres`` split at ``|``, exact text.

Each ``*_SQL`` constant is the same question in DuckDB SQL over tables named
``ratings`` and ``movies``; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.functions.text import genre_tags
from rankfold.functions.time import epoch_day
from rankfold.operators.aggregate import pooled_mean, sum_count, two_level_distinct_count, weighted_quantiles
from rankfold.operators.merge import latest_per_key
from rankfold.operators.topk import top_k, top_k_per_group

# Label for rated movie ids that have no catalog row.
UNKNOWN_TITLE = "Unknown Movie"


def counted(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull())


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Per movie_id: total (counted ratings) and rating_sum."""
    return sum_count(ratings, ["movie_id"], "rating", total="total", value_sum="rating_sum")


def movie_tags(movies: DataFrame) -> DataFrame:
    """One row per tag occurrence: movie_id, position (1-based), genre."""
    return (movies.select("movie_id", F.posexplode(genre_tags("genres")).alias("pos", "genre"))
            .select("movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre"))


# ---------------------------------------------------------------------------
# item_averages

def item_averages(ratings: DataFrame) -> DataFrame:
    """Mean rating per movie id, catalogued or not."""
    return counted(ratings).groupBy("movie_id").agg(F.avg("rating").alias("score"))


ITEM_AVERAGES_SQL = """
SELECT movie_id, avg(rating) AS score
FROM ratings WHERE rating IS NOT NULL
GROUP BY movie_id
"""


# ---------------------------------------------------------------------------
# title_ranking

def title_ranking(ratings: DataFrame, movies: DataFrame, more_than: int = 10) -> DataFrame:
    """Mean rating per title over ids with more than ``more_than`` ratings.

    Ids sharing a title are pooled with a weighted mean (sum over count), ids with no
    catalog row share the ``Unknown Movie`` label; ordered by score then title,
    both descending.
    """
    kept = movie_stats(ratings).where(F.col("total") > more_than)
    labelled = (kept.join(movies.select("movie_id", "title"), "movie_id", "left")
                .withColumn("title", F.coalesce(F.col("title"), F.lit(UNKNOWN_TITLE))))
    pooled = pooled_mean(labelled, ["title"], total="total", value_sum="rating_sum", out="score")
    return pooled.orderBy(F.desc("score"), F.desc("title"))


TITLE_RANKING_SQL = """
WITH s AS (
  SELECT movie_id, count(*) AS total, sum(rating) AS rating_sum
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) > 10
)
SELECT coalesce(m.title, 'Unknown Movie') AS title, sum(s.rating_sum) / sum(s.total) AS score
FROM s LEFT JOIN movies m USING (movie_id)
GROUP BY 1
ORDER BY score DESC, title DESC
"""


# ---------------------------------------------------------------------------
# genre_stats

def genre_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count and mean of ratings per tag; a rating counts once per tag of its movie."""
    pairs = movie_stats(ratings).join(movie_tags(movies), "movie_id")
    return (pairs.groupBy("genre")
            .agg(F.sum("total").alias("count_rating"),
                 (F.sum("rating_sum") / F.sum("total")).alias("avg_rating"))
            .orderBy(F.desc("count_rating"), F.asc("genre")))


GENRE_STATS_SQL = """
WITH tags AS (
  SELECT movie_id, unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre FROM movies
)
SELECT genre, count(*) AS count_rating, avg(r.rating) AS avg_rating
FROM ratings r JOIN tags t USING (movie_id)
WHERE r.rating IS NOT NULL
GROUP BY genre
ORDER BY count_rating DESC, genre
"""


# ---------------------------------------------------------------------------
# worst_movies and worst_movies_sql

def worst_movies(ratings: DataFrame, movies: DataFrame, below: float = 2.0, k: int = 30) -> DataFrame:
    """The ``k`` most-rated ids with mean under ``below``; titles attached after the cut."""
    stats = (counted(ratings).groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("total"), F.avg("rating").alias("score"))
             .where(F.col("score") < below))
    cut = top_k(stats, [F.desc("total"), F.asc("movie_id")], k)
    # The cut holds at most k rows, so it is broadcast to pick the catalog rows it
    # names; the catalog is scanned once and never shuffled, however large it is.
    # (movie ids are unique in the catalog, so the matching titles are at most k rows too)
    titles = movies.select("movie_id", "title").join(F.broadcast(cut.select("movie_id")), "movie_id", "left_semi")
    return (cut.join(F.broadcast(titles), "movie_id", "left")
            .select("movie_id", F.coalesce(F.col("title"), F.lit(UNKNOWN_TITLE)).alias("title"),
                    "score", "total")
            .orderBy(F.desc("total"), F.asc("movie_id")))


WORST_MOVIES_SQL = """
WITH s AS (
  SELECT movie_id, count(*) AS total, avg(rating) AS score
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
  HAVING avg(rating) < 2.0
  ORDER BY total DESC, movie_id LIMIT 30
)
SELECT s.movie_id, coalesce(m.title, 'Unknown Movie') AS title, s.score, s.total
FROM s LEFT JOIN movies m USING (movie_id)
ORDER BY s.total DESC, s.movie_id
"""

# Spark SQL form of the catalogued-only variant; ``{ratings}`` and ``{movies}`` are
# bound to DataFrames and ``:below``/``:k`` to named parameters.
WORST_MOVIES_SPARK_SQL = """
SELECT m.movie_id, m.title, s.score, s.total
FROM (SELECT movie_id, avg(rating) AS score, count(*) AS total
      FROM {ratings} WHERE rating IS NOT NULL GROUP BY movie_id) s
JOIN {movies} m ON m.movie_id = s.movie_id
WHERE s.score < :below
ORDER BY s.total DESC, s.movie_id
LIMIT :k
"""


def worst_movies_sql(ratings: DataFrame, movies: DataFrame, below: float = 2.0, k: int = 30) -> DataFrame:
    """Catalogued movies only: ids missing from the catalog drop before the cut."""
    spark = ratings.sparkSession
    cut = spark.sql(WORST_MOVIES_SPARK_SQL, args={"below": float(below), "k": int(k)},
                    ratings=ratings, movies=movies)
    return cut.orderBy(F.desc("total"), F.asc("movie_id"))


WORST_MOVIES_CATALOGUED_SQL = """
SELECT m.movie_id, m.title, s.score, s.total
FROM (SELECT movie_id, avg(rating) AS score, count(*) AS total
      FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id) s
JOIN movies m ON m.movie_id = s.movie_id
WHERE s.score < 2.0
ORDER BY s.total DESC, s.movie_id
LIMIT 30
"""


# ---------------------------------------------------------------------------
# genre_top_movies

def genre_top_movies(ratings: DataFrame, movies: DataFrame, more_than: int = 10, k: int = 10) -> DataFrame:
    """Per tag, the ``k`` best-rated catalogued movies with more than ``more_than`` ratings."""
    stats = (movie_stats(ratings).where(F.col("total") > more_than)
             .select("movie_id", (F.col("rating_sum") / F.col("total")).alias("score"), "total"))
    members = movies.select("movie_id", "title", F.explode(F.array_distinct(genre_tags("genres"))).alias("genre"))
    scored = members.join(stats, "movie_id")
    ranked = top_k_per_group(scored, ["genre"], [F.desc("score"), F.desc("total"), F.asc("movie_id")], k,
                             position="position")
    return ranked.select("genre", "position", "movie_id", "title", "score", "total")


GENRE_TOP_MOVIES_SQL = """
WITH s AS (
  SELECT movie_id, avg(rating) AS score, count(*) AS total
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) > 10
), tags AS (
  SELECT DISTINCT movie_id, title, unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre
  FROM movies
), r AS (
  SELECT t.genre, t.movie_id, t.title, s.score, s.total,
         row_number() OVER (PARTITION BY t.genre ORDER BY s.score DESC, s.total DESC, t.movie_id) AS position
  FROM tags t JOIN s USING (movie_id)
)
SELECT genre, CAST(position AS INTEGER) AS position, movie_id, title, score, total
FROM r WHERE position <= 10
"""


# ---------------------------------------------------------------------------
# current_ratings

def current_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user, movie): latest rated_epoch wins, NULL epochs
    rank lowest, ties go to the larger rating; NULL ratings are ignored."""
    rows = counted(ratings).select("user_id", "movie_id", "rating", "rated_epoch")
    return latest_per_key(rows, ["user_id", "movie_id"], ["rated_epoch", "rating"])


CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id,
       arg_max(rating, (coalesce(rated_epoch, -9223372036854775808), rated_epoch IS NOT NULL, rating)) AS rating,
       max(rated_epoch) AS rated_epoch
FROM ratings WHERE rating IS NOT NULL
GROUP BY user_id, movie_id
"""


# ---------------------------------------------------------------------------
# ratings_validation

def on_scale(rating) -> F.Column:
    """True for 0.5, 1.0, ..., 5.0."""
    return (rating >= 0.5) & (rating <= 5.0) & (F.floor(rating * 2) == rating * 2)


def ratings_validation(ratings: DataFrame) -> DataFrame:
    """Rows breaking the rating schema, each with the first failing reason."""
    r = F.col("rating")
    reason = (F.when(r.isNull(), "null_rating")
              .when(~on_scale(r), "off_scale")
              .when(F.col("rated_epoch").isNull(), "null_time"))
    return (ratings.select("user_id", "movie_id", "rating", "rated_epoch", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


RATINGS_VALIDATION_SQL = """
SELECT user_id, movie_id, rating, rated_epoch,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN NOT (rating >= 0.5 AND rating <= 5.0 AND floor(rating * 2) = rating * 2) THEN 'off_scale'
            WHEN rated_epoch IS NULL THEN 'null_time' END AS reason
FROM ratings
WHERE rating IS NULL OR NOT (rating >= 0.5 AND rating <= 5.0 AND floor(rating * 2) = rating * 2)
   OR rated_epoch IS NULL
"""


# ---------------------------------------------------------------------------
# catalog profiling

def movie_genres(movies: DataFrame) -> DataFrame:
    return movie_tags(movies).select("movie_id", "position", "genre")


MOVIE_GENRES_SQL = """
WITH t AS (
  SELECT movie_id, list_filter(string_split(genres, '|'), lambda x: x <> '') AS tags FROM movies
)
SELECT movie_id, CAST(generate_subscripts(tags, 1) AS INTEGER) AS position, unnest(tags) AS genre FROM t
"""


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated ids missing from the catalog, with how many rows (NULL ratings too) name each."""
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    return per_movie.join(movies.select("movie_id"), "movie_id", "left_anti")


ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS ratings FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
"""


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalogued movies with no non-null rating."""
    rated = counted(ratings).select("movie_id").distinct()
    return movies.select("movie_id", "title").join(rated, "movie_id", "left_anti")


UNRATED_MOVIES_SQL = """
SELECT movie_id, title FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings WHERE rating IS NOT NULL)
"""


def shared_titles(movies: DataFrame) -> DataFrame:
    """Titles held by two or more ids, with the ids in ascending order."""
    return (movies.groupBy("title")
            .agg(F.count(F.lit(1)).alias("movies"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
            .where(F.col("movies") >= 2))


SHARED_TITLES_SQL = """
SELECT title, count(*) AS movies, list_sort(list(movie_id)) AS movie_ids
FROM movies GROUP BY title HAVING count(*) >= 2
"""


# ---------------------------------------------------------------------------
# rating profiling

def rating_histogram(ratings: DataFrame) -> DataFrame:
    return counted(ratings).groupBy("rating").agg(F.count(F.lit(1)).alias("ratings"))


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS ratings FROM ratings WHERE rating IS NOT NULL GROUP BY rating
"""


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, mean, distinct movies, first and last non-null epoch."""
    return two_level_distinct_count(
        counted(ratings), ["user_id"], "movie_id",
        inner_aggs=[F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
                    F.min("rated_epoch").alias("lo"), F.max("rated_epoch").alias("hi")],
        outer_aggs=[F.sum("n").alias("ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"),
                    F.count(F.lit(1)).alias("movies"),
                    F.min("lo").alias("first_epoch"), F.max("hi").alias("last_epoch")],
    )


USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS ratings, avg(rating) AS avg_rating, count(DISTINCT movie_id) AS movies,
       min(rated_epoch) AS first_epoch, max(rated_epoch) AS last_epoch
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


def genre_year_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count and mean of ratings per tag and UTC calendar year of rating."""
    dated = counted(ratings).where(F.col("rated_epoch").isNotNull()).withColumn(
        "year", F.year(epoch_day(F.col("rated_epoch"))).cast("int"))
    per_movie_year = sum_count(dated, ["movie_id", "year"], "rating", total="total", value_sum="rating_sum")
    pairs = per_movie_year.join(movie_tags(movies).select("movie_id", "genre"), "movie_id")
    return pairs.groupBy("genre", "year").agg(
        F.sum("total").alias("count_rating"), (F.sum("rating_sum") / F.sum("total")).alias("avg_rating"))


GENRE_YEAR_STATS_SQL = """
WITH tags AS (
  SELECT movie_id, unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre FROM movies
)
SELECT genre, CAST(year(DATE '1970-01-01' + CAST(floor(rated_epoch / 86400) AS INTEGER)) AS INTEGER) AS year,
       count(*) AS count_rating, avg(rating) AS avg_rating
FROM ratings r JOIN tags t USING (movie_id)
WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL
GROUP BY 1, 2
"""


def rating_daily_counts(ratings: DataFrame) -> DataFrame:
    """Count and mean of ratings per UTC day of rating."""
    return (counted(ratings).where(F.col("rated_epoch").isNotNull())
            .groupBy(epoch_day(F.col("rated_epoch")).alias("day"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating")))


RATING_DAILY_COUNTS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(rated_epoch / 86400) AS INTEGER) AS day,
       count(*) AS ratings, avg(rating) AS avg_rating
FROM ratings WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL
GROUP BY 1
"""


def release_year(title) -> F.Column:
    """The year of a title ending in ``(yyyy)`` after trimming spaces, else NULL."""
    t = F.trim(title)
    return F.when(t.rlike(r"\([0-9]{4}\)$"), F.regexp_extract(t, r"\(([0-9]{4})\)$", 1).cast("int"))


def title_year_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per release year from titles: catalogued movies, their ratings and mean rating."""
    per_movie = movies.select("movie_id", release_year(F.col("title")).alias("release_year")).join(
        movie_stats(ratings), "movie_id", "left")
    return per_movie.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("ratings"),
        (F.sum("rating_sum") / F.sum("total")).alias("avg_rating"))


TITLE_YEAR_STATS_SQL = """
WITH m AS (
  SELECT movie_id,
         CASE WHEN regexp_matches(trim(title, ' '), '\\(([0-9]{4})\\)$')
              THEN CAST(regexp_extract(trim(title, ' '), '\\(([0-9]{4})\\)$', 1) AS INTEGER) END AS release_year
  FROM movies
), s AS (
  SELECT movie_id, count(*) AS total, sum(rating) AS rating_sum
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
)
SELECT release_year, count(*) AS movies, CAST(coalesce(sum(total), 0) AS BIGINT) AS ratings,
       sum(rating_sum) / sum(total) AS avg_rating
FROM m LEFT JOIN s USING (movie_id)
GROUP BY release_year
"""


# ---------------------------------------------------------------------------
# approximate statistics

def approx_users_per_movie(ratings: DataFrame) -> DataFrame:
    """Distinct users per movie, counted exactly in two grouping levels.

    A HyperLogLog sketch would hold a fixed array of registers for every movie in
    every task, which outweighs the data when a task sees many movies; grouping by
    (movie, user) and then by movie is linear in the input, partial-aggregated at
    both levels (so a heavily rated movie is spread over its users), and exact.
    """
    pairs = counted(ratings).groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("movie_id").agg(F.count(F.lit(1)).cast("double").alias("users"))


def approx_rating_quantiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Quartiles of ratings per tag, over (rating, tag) pairs as in genre_stats.

    Ratings are first counted per (movie, rating value); the rating scale has few
    values, so the tag join and the cumulative count run over a handful of rows per
    movie and the answers are exact.
    """
    per_value = counted(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_value.join(movie_tags(movies).select("movie_id", "genre"), "movie_id")
    per_genre_value = pairs.groupBy("genre", "rating").agg(F.sum("n").alias("n"))
    return weighted_quantiles(per_genre_value, ["genre"], "rating", "n",
                              {"p25": 0.25, "p50": 0.5, "p75": 0.75})
