"""Incremental ingest of landed ranking payloads.

Each micro-batch of newly landed payloads is checked (rejects go to a quarantine),
reduced to the winning payload per file path, and merged into a *snapshot index*:
one row per file path holding its current payload's compact shop list, partitioned
by month.  Only the months a batch touches are rewritten, in the index and in the two
tables derived from it, which have the same partitions:

* ``listings``         -- one row per listed shop;
* ``shop_label_stats`` -- per (hour label, region, shop): rows, review sum and count,
  rank sum.  Shop statistics over all time are a sum of these partial aggregates.

An hour lists a few thousand shops.  Partitions as small as that would cost more time in
making and finding their folders and files than in the rows.

A rerun of a file replaces that file's rows because the month's partition is
rebuilt from the index, where the later payload has replaced the earlier.  Every
accepted snapshot of a known district also leaves one marker row (rank NULL) in
``listings`` so that a month whose shops all disappeared is still rewritten;
readers drop the markers.  All merges are latest-wins or full rewrites of a
partition, so a replayed batch writes the same files again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.operators.merge import PartitionedLatestTable, path_exists
from rankfold.operators.sinks import write_partitions
from rankfold.sources.payloads import (
    LISTING_COLUMNS,
    check_payloads,
    current_from_checked,
    review_from_text,
    shop_id_from_text,
    with_compact_shops,
)
from rankfold.streaming.common import file_stream, run_batches

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

_SHOP = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "name", "address", "review_avg")])

INDEX_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("payload_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("shops", T.ArrayType(_SHOP)),
    T.StructField("snapshot_label", T.StringType()),
    T.StructField("snapshot_month", T.StringType()),
])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("review_avg", T.DoubleType()),
    T.StructField("snapshot_label", T.StringType()),
    T.StructField("snapshot_month", T.StringType()),
])

STATS_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("review_sum", T.DoubleType()),
    T.StructField("review_n", T.LongType()),
    T.StructField("rank_sum", T.LongType()),
    T.StructField("snapshot_label", T.StringType()),
    T.StructField("snapshot_month", T.StringType()),
])


def _month(label: Column) -> Column:
    """The month of a ``yyMMdd-HH`` label, as ``yyyy-MM``."""
    return F.concat(F.lit("20"), F.substring(label, 1, 2), F.lit("-"), F.substring(label, 3, 2))


def _listing_rows(index_rows: DataFrame, districts: DataFrame) -> DataFrame:
    known = index_rows.join(districts.select("region"), "region", "left_semi")
    exploded = known.select("region", "snapshot_ts", "snapshot_label", "snapshot_month",
                            F.posexplode_outer("shops").alias("pos", "shop"))
    return exploded.select(
        "region", "snapshot_ts",
        (F.col("pos") + 1).cast("int").alias("rank"),
        shop_id_from_text(F.col("shop.id")).alias("shop_id"),
        F.col("shop.name").alias("name"),
        F.col("shop.address").alias("address"),
        review_from_text(F.col("shop.review_avg")).alias("review_avg"),
        "snapshot_label", "snapshot_month",
    )


def _label_stats(listing_rows: DataFrame) -> DataFrame:
    return listing_rows.groupBy("snapshot_month", "snapshot_label", "region", "shop_id").agg(
        F.count("rank").alias("n"),
        F.sum("review_avg").alias("review_sum"),
        F.count("review_avg").alias("review_n"),
        F.sum("rank").cast("bigint").alias("rank_sum"),
    )


class SnapshotIngest:
    """The tables one ingest stream maintains under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.index = PartitionedLatestTable(spark, os.path.join(self.root, "index"), INDEX_SCHEMA,
                                            ["file_path"], ["landed_at", "payload_id"], ["snapshot_month"])
        self.listings_path = os.path.join(self.root, "listings")
        self.stats_path = os.path.join(self.root, "shop_label_stats")
        self.quarantine_path = os.path.join(self.root, "quarantine")
        self.query = None  # the running query, when started to keep running

    def apply(self, payloads: DataFrame, districts: DataFrame, batch_id: int) -> None:
        """Ingests one batch of landed payloads."""
        checked = with_compact_shops(check_payloads(payloads)).drop("body").persist()
        try:
            rejected = checked.where(~F.col("accepted")).select(
                "payload_id", "file_path", "http_status", "landed_at", "reason")
            rejected.write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")
            winners = current_from_checked(checked).withColumn("snapshot_month", _month(F.col("snapshot_label")))
            rows = _listing_rows(self.index.merge(winners), districts)
            write_partitions(rows, self.listings_path, ["snapshot_month"])
            # grouping deals a month's shops to every task; together again, they make one file
            stats = _label_stats(rows).hint("rebalance", "snapshot_month")
            write_partitions(stats, self.stats_path, ["snapshot_month"])
        finally:
            checked.unpersist()

    def listings(self) -> DataFrame:
        if not path_exists(self.spark, self.listings_path):
            return self.spark.createDataFrame([], LISTINGS_SCHEMA).select(*LISTING_COLUMNS)
        return (self.spark.read.schema(LISTINGS_SCHEMA).parquet(self.listings_path)
                .where(F.col("rank").isNotNull()).select(*LISTING_COLUMNS))

    def shop_stats(self) -> DataFrame:
        """Per (region, shop_id): appearances, mean review, mean rank, over all labels."""
        if not path_exists(self.spark, self.stats_path):
            parts = self.spark.createDataFrame([], STATS_SCHEMA)
        else:
            parts = self.spark.read.schema(STATS_SCHEMA).parquet(self.stats_path)
        totals = (parts.where(F.col("shop_id").isNotNull() & (F.col("n") > 0))
                  .groupBy("region", "shop_id")
                  .agg(F.sum("n").alias("appearances"), F.sum("review_sum").alias("rs"),
                       F.sum("review_n").alias("rc"), F.sum("rank_sum").alias("rk")))
        return totals.select(
            "region", "shop_id", "appearances",
            F.when(F.col("rc") > 0, F.col("rs") / F.col("rc")).alias("avg_review"),
            (F.col("rk") / F.col("appearances")).alias("avg_rank"))


def ingest_snapshots(spark: SparkSession, folder: str, pattern: str, districts: DataFrame, root: str,
                     checkpoint: str, max_files_per_trigger: int | None = None,
                     every: str | None = None) -> SnapshotIngest:
    """Runs the ingest stream over the landed payload files until it has caught up,
    or, with ``every``, keeps it running (the query is ``ingest.query``)."""
    ingest = SnapshotIngest(spark, root)
    stream = file_stream(spark, folder, pattern, PAYLOAD_SCHEMA, max_files_per_trigger)
    ingest.query = run_batches(stream, lambda batch, batch_id: ingest.apply(batch, districts, batch_id), checkpoint,
                               every=every)
    return ingest
