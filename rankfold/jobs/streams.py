"""Streaming jobs run over a table folder until they have caught up.

Each job streams the landed table's files (``<root>/<table>.parquet``) with its
checkpoint and sinks in a fresh run folder, and returns the sink's final table.
Running the same stream again with the same checkpoint resumes where it stopped.
``files`` is the most files that one micro-batch reads; unset, it reads all that have landed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rankfold.operators.merge import is_folder, path_exists
from rankfold.session import run_dir
from rankfold.sources import tables
from rankfold.streaming import events as event_stream
from rankfold.streaming import feed as feed_stream
from rankfold.streaming import landing as landing_stream
from rankfold.streaming import ratings as rating_stream
from rankfold.streaming import snapshots as snapshot_stream


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_dir(spark, job)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def _landed(spark: SparkSession, root: str, table: str) -> tuple[str, str]:
    """Folder and name pattern of a table's files, be it one file or a folder of them."""
    path = f"{root}/{table}.parquet"
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return (path, "*.parquet") if is_folder(spark, path) else (root, f"{table}.parquet")


def ratings_stream_item_means(spark: SparkSession, root: str, files: int | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "ratings_stream_item_means")
    return rating_stream.running_item_means(spark, *_landed(spark, root, "ratings"), out, ckpt, max_files_per_trigger=files)


def ratings_stream_daily_counts(spark: SparkSession, root: str, files: int | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "ratings_stream_daily_counts")
    return rating_stream.running_daily_counts(spark, *_landed(spark, root, "ratings"), out, ckpt, max_files_per_trigger=files)


def ratings_stream_late_drop(spark: SparkSession, root: str, lateness: str = "2 days", files: int | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "ratings_stream_late_drop")
    return rating_stream.finalized_daily_counts(spark, *_landed(spark, root, "ratings"), out, ckpt, lateness=lateness,
                                                 max_files_per_trigger=files)


def snapshot_stream_ingest(spark: SparkSession, root: str, files: int | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "snapshot_stream_ingest")
    ingest = snapshot_stream.ingest_snapshots(spark, *_landed(spark, root, "rank_payloads"),
                                              tables.districts(spark, root), out, ckpt, max_files_per_trigger=files)
    return ingest.listings()


def snapshot_stream_shop_stats(spark: SparkSession, root: str, files: int | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "snapshot_stream_shop_stats")
    ingest = snapshot_stream.ingest_snapshots(spark, *_landed(spark, root, "rank_payloads"),
                                              tables.districts(spark, root), out, ckpt, max_files_per_trigger=files)
    return ingest.shop_stats().select("region", "shop_id", "appearances", "avg_review", "avg_rank")


def feed_stream_rows(spark: SparkSession, root: str, files: int | None = None) -> DataFrame:
    out, ckpt = _paths(spark, "feed_stream_rows")
    return feed_stream.ingest_feed(spark, *_landed(spark, root, "feed_docs"), out, ckpt, max_files_per_trigger=files).rows()


def landing_stream_genre_stats(spark: SparkSession, root: str, files: int | None = None) -> DataFrame:
    """Genre statistics kept current while rating and movie lines land in any order."""
    out, ckpt = _paths(spark, "landing_stream_genre_stats")
    return landing_stream.ingest_landing(spark, *_landed(spark, root, "csv_lines"), out, ckpt, max_files_per_trigger=files).stats()


def rating_event_log(spark: SparkSession, root: str, files: int | None = None) -> DataFrame:
    """Each rating event once, as it first arrived."""
    out, ckpt = _paths(spark, "rating_event_log")
    return event_stream.log_events(spark, *_landed(spark, root, "rating_arrivals"), out, ckpt, max_files_per_trigger=files)
