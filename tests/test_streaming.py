"""Streams land files in two waves with a restart between them, and must end equal
to the batch computation over the same rows."""

import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rankfold.plans import listings as lp
from rankfold.plans import ratings as rp
from rankfold.sources import payloads as payload_src
from rankfold.sources import tables
from rankfold.streaming import ratings as rating_stream
from rankfold.streaming import snapshots as snapshot_stream

from .helpers import assert_same_rows


def _land(table_path, folder, chunks):
    """Copies a table into ``chunks`` files in row order, with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(table_path)
    step = -(-t.num_rows // chunks)
    paths = []
    for i in range(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _write_file(spark, rows, schema, path):
    """Writes rows as one parquet file at ``path`` with Spark's own timestamp encoding."""
    staging = os.path.join(tempfile.mkdtemp(dir=os.path.dirname(os.path.dirname(path))), "rows")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    shutil.copy(glob.glob(os.path.join(staging, "part-*.parquet"))[0], path)


def _two_waves(tmp_path, table_path, chunks, run):
    """Lands the first files, runs, lands the rest, runs again on the same checkpoint."""
    staged = tmp_path / "staged"
    landing = tmp_path / "landing"
    landing.mkdir()
    paths = _land(table_path, str(staged), chunks)
    half = len(paths) // 2
    for p in paths[:half]:
        os.link(p, landing / os.path.basename(p))
    run(str(landing))
    for p in paths[half:]:
        os.link(p, landing / os.path.basename(p))
    return run(str(landing))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_item_means_survive_restart(spark, data_root, which, tmp_path):
    sf001 = f"{data_root}/{which}"
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    got = _two_waves(tmp_path, tables.table_path(sf001, "ratings"), 4,
                     lambda folder: rating_stream.running_item_means(spark, folder, "part-*.parquet", out, ckpt,
                                                                     max_files_per_trigger=1))
    ratings = tables.ratings(spark, sf001)
    expected = rp.counted(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("total"),
                                                           F.avg("rating").alias("score"))
    assert_same_rows(got.collect(), expected.collect())


def test_daily_counts_survive_restart(spark, sf001, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    got = _two_waves(tmp_path, tables.table_path(sf001, "ratings"), 4,
                     lambda folder: rating_stream.running_daily_counts(spark, folder, "part-*.parquet", out, ckpt,
                                                                       max_files_per_trigger=1))
    assert_same_rows(got.collect(), rp.rating_daily_counts(tables.ratings(spark, sf001)).collect())


def test_late_rows_drop_after_the_watermark(spark, tmp_path):
    # made-up rating events: days 1 and 5 arrive first, then day 6, then a late row
    # for day 1.  Spark drops rows older than the previous batch's watermark, so the
    # late row in the third batch is dropped and day 1 keeps its single row.
    folder = tmp_path / "landing"
    folder.mkdir()
    day = 86400
    waves = [[(1, 1, 4.0, 1 * day + 10), (1, 2, 2.0, 5 * day + 10)],
             [(2, 2, 5.0, 6 * day)],
             [(2, 1, 3.0, 1 * day + 20), (3, 3, 1.0, 9 * day)]]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "user_id bigint, movie_id bigint, rating double, rated_epoch bigint"
    for i, rows in enumerate(waves):
        path = str(folder / f"part-{i:03d}.parquet")
        _write_file(spark, rows, schema, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    got = rating_stream.finalized_daily_counts(spark, str(folder), "part-*.parquet", out, ckpt,
                                               lateness="1 day", max_files_per_trigger=1)
    days = {r["day"].toordinal() - 719163: r["ratings"] for r in got.collect()}
    # day 1 was finalised with one row before its late row came; day 9 is still open
    assert days == {1: 1, 5: 1, 6: 1}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_snapshot_ingest_survives_restart(spark, data_root, which, tmp_path):
    sf001 = f"{data_root}/{which}"
    payloads, districts = tables.rank_payloads(spark, sf001), tables.districts(spark, sf001)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    ingest = _two_waves(tmp_path, tables.table_path(sf001, "rank_payloads"), 6,
                        lambda folder: snapshot_stream.ingest_snapshots(spark, folder, "part-*.parquet", districts,
                                                                        out, ckpt, max_files_per_trigger=1))
    assert_same_rows(ingest.listings().collect(), payload_src.flatten_snapshots(payloads, districts).collect())
    expected = lp.shop_stats(lp.with_shop(payload_src.flatten_snapshots(payloads, districts)))
    got = ingest.shop_stats().select("region", "shop_id", "avg_review", "avg_rank", "appearances")
    assert_same_rows(got.collect(), expected.collect())


def test_snapshot_rerun_replaces_rows_and_empty_rerun_clears_them(spark, tmp_path):
    # made-up payloads for the test: a rerun, an empty rerun and a failed fetch
    schema = snapshot_stream.PAYLOAD_SCHEMA
    districts = spark.createDataFrame([("동",)], "region string")
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    waves = [
        [(1, "240101-09/rank-동.json", t, t, 200, '{"restaurants":[{"id":1},{"id":2}]}')],
        [(2, "240101-09/rank-동.json", t, t + dt.timedelta(minutes=5), 200, '{"restaurants":[{"id":3}]}')],
        [(3, "240101-09/rank-동.json", t, t + dt.timedelta(minutes=9), 200, '{"restaurants":[]}'),
         (4, "240101-09/rank-동.json", t, t + dt.timedelta(minutes=12), 500, "<html/>")],
    ]
    folder = tmp_path / "landing"
    folder.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    seen = []
    for i, rows in enumerate(waves):
        path = str(folder / f"part-{i:03d}.parquet")
        _write_file(spark, rows, schema, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        ingest = snapshot_stream.ingest_snapshots(spark, str(folder), "part-*.parquet", districts, out, ckpt)
        seen.append(sorted(r["shop_id"] for r in ingest.listings().collect()))
    assert seen == [[1, 2], [3], []]
