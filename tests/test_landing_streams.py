"""Streams over landed lines and arrivals: any order, grouping, restart or repeated file gives the batch result."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rankfold.jobs import landed as landed_jobs
from rankfold.streaming.events import EVENT, log_events
from rankfold.streaming.landing import ingest_landing

from .helpers import assert_same_rows


def _write(folder, tables):
    """Lands tables as files, each newer than the one before."""
    os.makedirs(folder, exist_ok=True)
    for table in tables:
        n = len(os.listdir(folder))
        path = os.path.join(folder, f"part-{n:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))


@pytest.mark.parametrize("ratings_first", [True, False])
def test_genre_statistics_follow_the_files(spark, sf001, tmp_path, ratings_first):
    lines = pq.read_table(os.path.join(sf001, "csv_lines.parquet"))
    names = sorted(pc.unique(lines["file_name"]).to_pylist(), key=lambda n: (n.startswith("landing/ratings") != ratings_first, n), reverse=False)
    files = [lines.filter(pc.equal(lines["file_name"], n)) for n in names]
    half = len(files) // 2
    run = lambda: ingest_landing(spark, str(tmp_path / "in"), "*.parquet", str(tmp_path / "out"), str(tmp_path / "checkpoint"), 2)
    _write(tmp_path / "in", [*files[:half], files[0]])
    run()
    _write(tmp_path / "in", [files[0], *reversed(files[half:])])
    ingest = run()
    assert_same_rows(ingest.stats().collect(), landed_jobs.genre_stats_from_csv(spark, sf001).collect())
    assert_same_rows(ingest.landed().ratings.collect(), landed_jobs.ratings_csv_load(spark, sf001).collect())
    assert ingest.landed().rejects.count() > 0


def test_a_later_line_moves_the_ratings_of_a_movie(spark, tmp_path):
    """Made-up lines: the movie lands after its rating, and is renamed twice, out of order."""
    lines = lambda name, *text: pa.table({"file_name": [name] * len(text), "line_no": list(range(1, len(text) + 1)), "line": list(text)})
    seen = []
    for table in (lines("landing/ratings-1.csv", "1,5,4.0,10", "2,5,2.0,10"), lines("landing/movies-2.csv", "5,Title,A|A|B"),
                  lines("landing/movies-1.csv", "5,Older,C"), lines("landing/movies-3.csv", "5,Newer,D"), lines("landing/movies-2.csv", "5,Again,E")):
        _write(tmp_path / "in", [table])
        ingest = ingest_landing(spark, str(tmp_path / "in"), "*.parquet", str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        seen.append(sorted(tuple(r) for r in ingest.stats().collect()))
    assert seen == [[], [("A", 4, 3.0), ("B", 2, 3.0)], [("A", 4, 3.0), ("B", 2, 3.0)], [("D", 2, 3.0)], [("D", 2, 3.0)]]


def test_a_repeated_batch_changes_nothing(spark, sf001, tmp_path):
    from rankfold.streaming.landing import LandingIngest

    ingest = LandingIngest(spark, str(tmp_path / "out"))
    lines = spark.read.parquet(os.path.join(sf001, "csv_lines.parquet"))
    first, second = (lines.where(f"file_name {op} 'landing/movies-999'") for op in ("<", ">"))
    ingest.apply(first, 0)
    ingest.apply(second, 1)
    before = ingest.stats().collect()
    ingest.apply(second, 1)
    assert_same_rows(ingest.stats().collect(), before)


@pytest.mark.parametrize("chunks", [1, 4])
def test_event_log_equals_distinct_events(spark, sf001, tmp_path, chunks):
    arrivals = pq.read_table(os.path.join(sf001, "rating_arrivals.parquet"))
    step = -(-arrivals.num_rows // chunks)
    parts = [arrivals.slice(n * step, step) for n in range(chunks)]
    run = lambda: log_events(spark, str(tmp_path / "in"), "*.parquet", str(tmp_path / "log"), str(tmp_path / "checkpoint"), 1)
    _write(tmp_path / "in", parts[chunks // 2:])
    run()
    _write(tmp_path / "in", parts[:chunks // 2] + parts[-1:])
    log = run()
    first = {}
    for row in sorted(spark.read.parquet(os.path.join(sf001, "rating_arrivals.parquet")).collect(), key=lambda r: (r.landed_at, r.arrival_id)):
        first.setdefault(tuple(row[c] for c in EVENT), row)
    assert 0 < len(first) < arrivals.num_rows
    assert_same_rows(log.collect(), [tuple(r[c] for c in log.columns) for r in first.values()])
