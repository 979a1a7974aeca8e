"""Properties: equivalent forms agree, results survive repartitioning, and random
dirty inputs match a brute-force computation."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankfold.plans import listings as lp
from rankfold.plans import ratings as rp
from rankfold.sources import payloads as pp
from rankfold.sources import tables

from .helpers import assert_same_rows


def test_worst_movies_forms_agree_without_orphans(spark, sf001):
    movies = tables.movies(spark, sf001)
    ratings = tables.ratings(spark, sf001).join(movies.select("movie_id"), "movie_id", "left_semi")
    assert [tuple(r) for r in rp.worst_movies(ratings, movies).collect()] == \
        [tuple(r) for r in rp.worst_movies_sql(ratings, movies).collect()]


def test_results_survive_repartitioning(spark, sf001):
    ratings, movies = tables.ratings(spark, sf001), tables.movies(spark, sf001)
    shuffled = ratings.repartition(7, F.rand(seed=3))
    assert_same_rows(rp.genre_stats(shuffled, movies).collect(), rp.genre_stats(ratings, movies).collect())
    assert_same_rows(rp.user_activity(shuffled).collect(), rp.user_activity(ratings).collect())
    payloads, districts = tables.rank_payloads(spark, sf001), tables.districts(spark, sf001)
    spread = payloads.repartition(5, F.rand(seed=5))
    assert_same_rows(lp.consensus_region_ranking(pp.flatten_snapshots(spread, districts)).collect(),
                     lp.consensus_region_ranking(pp.flatten_snapshots(payloads, districts)).collect())


# made-up rating rows for the test: NULL and off-scale ratings, repeats, orphan ids
rating_rows = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 6),
              st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.5, 4.0, 5.0, 3.3, -1.0, 10.0]))),
    min_size=0, max_size=40)
genre_lists = st.lists(st.one_of(st.none(), st.sampled_from(["A", "B|C", "A||B|", "", "(none)", "C|C", "b"])),
                       min_size=5, max_size=5)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rating_rows, genres=genre_lists)
def test_genre_stats_and_title_ranking_match_brute_force(spark, rows, genres):
    ratings = spark.createDataFrame([(u, m, r, 100) for u, m, r in rows],
                                    "user_id bigint, movie_id bigint, rating double, rated_epoch bigint")
    titles = ["T1", "T2", "T1", "T4", "T5"]
    movies = spark.createDataFrame([(i + 1, titles[i], genres[i]) for i in range(5)],
                                   "movie_id bigint, title string, genres string")
    counted = [(m, r) for _, m, r in rows if r is not None]
    # genre statistics
    pairs = defaultdict(list)
    for m, r in counted:
        if m <= 5 and genres[m - 1]:
            for tag in [t for t in genres[m - 1].split("|") if t]:
                pairs[tag].append(r)
    expected = [(g, len(v), sum(v) / len(v)) for g, v in pairs.items()]
    assert_same_rows(rp.genre_stats(ratings, movies).collect(), expected)
    # title ranking with a support threshold of 2
    per_movie = defaultdict(list)
    for m, r in counted:
        per_movie[m].append(r)
    pooled = defaultdict(list)
    for m, values in per_movie.items():
        if len(values) > 2:
            pooled[titles[m - 1] if m <= 5 else "Unknown Movie"] += values
    expected = [(t, sum(v) / len(v)) for t, v in pooled.items()]
    assert_same_rows(rp.title_ranking(ratings, movies, more_than=2).collect(), expected)
