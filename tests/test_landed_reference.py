"""Landed-CSV jobs against a plain-Python line-by-line reference over the same lines."""

import re
from collections import defaultdict

import pytest

from rankfold.jobs import landed as jobs
from rankfold.sources import tables

from .helpers import assert_same_rows

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def split_fields(line):
    """Commas outside quotes split; quotes are dropped, doubled quotes inside quotes
    give one quote; fields are trimmed of spaces."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"' and line[i + 1:i + 2] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cur.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            fields.append("".join(cur).strip(" "))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur).strip(" "))
    return fields


def classify(line):
    text = line[1:] if line.startswith("\ufeff") else line
    if text.strip(" ") == "":
        return "blank", []
    f = split_fields(text)
    if f[0] in ("userId", "movieId"):
        return "header", f
    if (len(f) == 4 and INT.match(f[0]) and INT.match(f[1]) and DEC.match(f[2])
            and (f[3] == "" or INT.match(f[3]))):
        return "rating", f
    if len(f) == 3 and INT.match(f[0]):
        return "movie", f
    return "reject", f


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark, data_root):
    root = f"{data_root}/{request.param}"
    lines = [tuple(r) for r in tables.csv_lines(spark, root).collect()]
    return root, [(fn, no, line, *classify(line)) for fn, no, line in lines]


def _ratings(rows, prefix="landing/ratings-"):
    return [(fn, no, int(f[0]), int(f[1]), float(f[2]), int(f[3]) if f[3] else None)
            for fn, no, _, kind, f in rows if fn.startswith(prefix) and kind == "rating"]


def _movies(rows, prefix="landing/movies-"):
    best = {}
    for fn, no, _, kind, f in rows:
        if (prefix is None or fn.startswith(prefix)) and kind == "movie":
            mid = int(f[0])
            if mid not in best or (fn, no) > best[mid][3:5]:
                best[mid] = (mid, f[1], f[2] or None, fn, no)
    return list(best.values())


def test_mixed_lines_split(spark, landed):
    root, rows = landed
    expected = [(fn, no, kind, 0 if kind == "blank" else len(f)) for fn, no, _, kind, f in rows]
    assert_same_rows(jobs.mixed_lines_split(spark, root).collect(), expected)


def test_ratings_csv_load(spark, landed):
    root, rows = landed
    assert_same_rows(jobs.ratings_csv_load(spark, root).collect(), _ratings(rows))


def test_movies_csv_load(spark, landed):
    root, rows = landed
    assert_same_rows(jobs.movies_csv_load(spark, root).collect(), _movies(rows))


def test_title_ranking_from_lines(spark, landed):
    root, rows = landed
    titles = {m[0]: m[1] for m in _movies(rows, prefix=None)}
    sums, counts = defaultdict(float), defaultdict(int)
    for _, _, _, kind, f in rows:
        if kind == "rating":
            sums[int(f[1])] += float(f[2])
            counts[int(f[1])] += 1
    pooled_sum, pooled_n = defaultdict(float), defaultdict(int)
    for mid, n in counts.items():
        if n > 10:
            label = titles.get(mid, "Unknown Movie")
            pooled_sum[label] += sums[mid]
            pooled_n[label] += n
    expected = sorted(((t, pooled_sum[t] / pooled_n[t]) for t in pooled_n), key=lambda r: (r[1], r[0]), reverse=True)
    got = [tuple(r) for r in jobs.title_ranking_from_lines(spark, root).collect()]
    assert [g[0] for g in got] == [e[0] for e in expected]
    assert [g[1] for g in got] == pytest.approx([e[1] for e in expected])


def _per_movie(rows):
    movies = {m[0]: m for m in _movies(rows)}
    stats = defaultdict(list)
    for r in _ratings(rows):
        stats[r[3]].append(r[4])
    return movies, stats


def test_genre_stats_from_csv(spark, landed):
    root, rows = landed
    movies, stats = _per_movie(rows)
    pairs = defaultdict(list)
    for mid, values in stats.items():
        if mid in movies and movies[mid][2]:
            for tag in [t for t in movies[mid][2].split("|") if t]:
                pairs[tag] += values
    expected = [(g, len(v), sum(v) / len(v)) for g, v in pairs.items()]
    got = jobs.genre_stats_from_csv(spark, root).collect()
    assert_same_rows(got, expected)
    assert [(-r[1], r[0]) for r in got] == sorted((-r[1], r[0]) for r in got)


def test_worst_movies_from_csv(spark, landed):
    root, rows = landed
    movies, stats = _per_movie(rows)
    cands = [(mid, movies[mid][1], sum(v) / len(v), len(v)) for mid, v in stats.items()
             if mid in movies and sum(v) / len(v) < 2.0]
    expected = sorted(cands, key=lambda r: (-r[3], r[0]))[:30]
    assert [tuple(r) for r in jobs.worst_movies_from_csv(spark, root).collect()] == expected
