"""Rating plans against their DuckDB statements over the landed tables."""

import pytest

from rankfold.jobs import ratings as jobs
from rankfold.plans import ratings as plans

from .helpers import assert_same_rows, duck

CASES = [
    (jobs.item_averages, plans.ITEM_AVERAGES_SQL),
    (jobs.title_ranking, plans.TITLE_RANKING_SQL),
    (jobs.genre_stats, plans.GENRE_STATS_SQL),
    (jobs.worst_movies, plans.WORST_MOVIES_SQL),
    (jobs.worst_movies_sql, plans.WORST_MOVIES_CATALOGUED_SQL),
    (jobs.genre_top_movies, plans.GENRE_TOP_MOVIES_SQL),
    (jobs.current_ratings, plans.CURRENT_RATINGS_SQL),
    (jobs.ratings_validation, plans.RATINGS_VALIDATION_SQL),
    (jobs.movie_genres, plans.MOVIE_GENRES_SQL),
    (jobs.orphan_ratings, plans.ORPHAN_RATINGS_SQL),
    (jobs.unrated_movies, plans.UNRATED_MOVIES_SQL),
    (jobs.shared_titles, plans.SHARED_TITLES_SQL),
    (jobs.rating_histogram, plans.RATING_HISTOGRAM_SQL),
    (jobs.user_activity, plans.USER_ACTIVITY_SQL),
    (jobs.genre_year_stats, plans.GENRE_YEAR_STATS_SQL),
    (jobs.rating_daily_counts, plans.RATING_DAILY_COUNTS_SQL),
    (jobs.title_year_stats, plans.TITLE_YEAR_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, which, job, sql):
    root = f"{data_root}/{which}"
    assert_same_rows(job(spark, root).collect(), duck(root).execute(sql).fetchall())


def test_ordered_outputs_keep_their_order(spark, sf001):
    rows = jobs.title_ranking(spark, sf001).collect()
    keys = [(-r["score"], r["title"]) for r in rows]
    assert [r["score"] for r in rows] == sorted((r["score"] for r in rows), reverse=True)
    assert len(keys) == len(set(r["title"] for r in rows))
    stats = jobs.genre_stats(spark, sf001).collect()
    assert [(-r["count_rating"], r["genre"]) for r in stats] == sorted((-r["count_rating"], r["genre"]) for r in stats)


def test_approx_users_within_five_percent(spark, sf001):
    got = {r["movie_id"]: r["users"] for r in jobs.approx_users_per_movie(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT movie_id, count(DISTINCT user_id) FROM ratings WHERE rating IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_rating_quartiles_hold_their_positions(spark, sf001):
    got = {r["genre"]: r for r in jobs.approx_rating_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    pairs = con.execute("""
        WITH tags AS (SELECT movie_id, unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre
                      FROM movies)
        SELECT genre, list_sort(list(rating)) FROM ratings JOIN tags USING (movie_id)
        WHERE rating IS NOT NULL GROUP BY genre""").fetchall()
    assert set(got) == {g for g, _ in pairs}
    for genre, values in pairs:
        n = len(values)
        for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            v = got[genre][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n, (genre, col, v)
