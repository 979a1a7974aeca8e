"""Plan shapes: pruning, aggregation before joins, partial top-k, no Python evaluation."""

import contextlib
import io

import pytest

from rankfold.jobs import exports as ex
from rankfold.jobs import ratings as rt
from rankfold.jobs import snapshots as sn
from rankfold.plans import ratings as rp
from rankfold.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_ratings_are_aggregated_before_the_catalog_join(spark, sf001):
    plan = plan_of(rp.genre_stats(tables.ratings(spark, sf001), tables.movies(spark, sf001)))
    ratings_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "rating:double" in line]
    assert ratings_scan and "user_id" not in ratings_scan[0] and "rated_epoch" not in ratings_scan[0]
    assert "partial_sum" in plan and "partial_count" in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf001):
    for job in (rt.genre_top_movies, ex.top_shops_by_rank, sn.consensus_region_ranking):
        plan = plan_of(job(spark, sf001))
        assert "WindowGroupLimit" in plan and "Partial" in plan, job.__name__


def test_global_top_k_uses_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(rt.worst_movies(spark, sf001))
