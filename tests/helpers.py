"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("ratings", "movies", "districts", "csv_lines", "rank_payloads", "rank_exports", "feed_docs")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each landed table under ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(actual, expected):
    a, b = normalise(actual), normalise(expected)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)} expected"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"first differences: {diffs[:3]}"
