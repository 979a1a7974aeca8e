"""Ranking-snapshot jobs over ``rank_payloads`` and ``districts``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.functions.time import hour_label
from rankfold.operators.merge import PartitionedLatestTable
from rankfold.operators.sinks import read_csv, read_table, write_csv, write_partitions, write_quarantine
from rankfold.plans import history as hist
from rankfold.plans import listings as lp
from rankfold.plans import snapshots as sp
from rankfold.session import materialize, run_dir
from rankfold.sources import payloads as src
from rankfold.sources import tables

LISTINGS_SCHEMA = T.StructType([
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("review_avg", T.DoubleType()),
    T.StructField("region", T.StringType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("snapshot_label", T.StringType()),
    T.StructField("region", T.StringType()),
])


def listings(spark: SparkSession, root: str) -> DataFrame:
    """The listing rows of the current accepted payloads of the known districts."""
    return src.flatten_snapshots(tables.rank_payloads(spark, root), tables.districts(spark, root))


def known_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return src.known_region_snapshots(tables.rank_payloads(spark, root), tables.districts(spark, root))


def snapshot_sizes(spark: SparkSession, root: str) -> DataFrame:
    return src.known_region_sizes(tables.rank_payloads(spark, root), tables.districts(spark, root))


VALIDATION_SCHEMA = "payload_id bigint, file_path string, accepted boolean, reason string"


def payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Checks every payload, writes the outcomes and the rejected payloads (with
    reason and body) to a quarantine, and returns the outcomes.  Bodies are parsed
    once: both outputs come from the same cached check."""
    checked = src.check_payloads(tables.rank_payloads(spark, root)).drop("restaurants").persist()
    out = run_dir(spark, "payload_validation")
    try:
        write_quarantine(checked.where(~F.col("accepted")).select(
            "payload_id", "file_path", "http_status", "landed_at", "reason", "body"), os.path.join(out, "quarantine"))
        outcomes = os.path.join(out, "outcomes")
        checked.select("payload_id", "file_path", "accepted", "reason").write.mode("overwrite").parquet(outcomes)
    finally:
        checked.unpersist()
    return read_table(spark, outcomes, VALIDATION_SCHEMA)


def archive_snapshots(payloads: DataFrame, path: str) -> DataFrame:
    """Archives the current accepted payload of each path, byte for byte, partitioned
    by hour label and region.  The archive is a latest-wins table: a batch rewrites
    only the (label, region) partitions it touches, and a payload only replaces one
    that landed earlier, so archiving the same rows again, in any order or batching,
    gives the same archive.  Returns the touched partitions' contents."""
    checked = src.check_payloads(payloads)
    keep = F.struct("payload_id", "landed_at", "body", "snapshot_label", "region")
    current = (checked.groupBy("file_path")
               .agg(src.latest_accepted(checked, keep).alias("p"))
               .where(F.col("p").isNotNull())
               .select("p.*"))
    table = PartitionedLatestTable(current.sparkSession, path, ARCHIVE_SCHEMA, ["snapshot_label", "region"],
                                   ["landed_at", "payload_id"], ["snapshot_label", "region"])
    return table.merge(current)


def snapshot_archive(spark: SparkSession, root: str) -> DataFrame:
    out = os.path.join(run_dir(spark, "snapshot_archive"), "archive")
    return archive_snapshots(tables.rank_payloads(spark, root), out).select(  # a new archive: all of it
        "snapshot_label", "region", "payload_id", "landed_at", "body")


def flatten_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Writes the listings table partitioned by district, and rejected payloads to a
    quarantine; returns the listings table.  Bodies are parsed once: the checked
    rows, reduced to compact shop lists, feed both outputs."""
    checked = src.with_compact_shops(src.check_payloads(tables.rank_payloads(spark, root))).drop("body").persist()
    try:
        out = run_dir(spark, "flatten_snapshots")
        write_quarantine(checked.where(~F.col("accepted")).select("payload_id", "file_path", "http_status", "reason"),
                         os.path.join(out, "quarantine"))
        current = src.current_from_checked(checked).join(tables.districts(spark, root).select("region"),
                                                         "region", "left_semi")
        path = os.path.join(out, "listings")
        write_partitions(src.explode_listings(current), path, ["region"])
    finally:
        checked.unpersist()
    return read_table(spark, path, LISTINGS_SCHEMA).select(*src.LISTING_COLUMNS)


def region_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes one CSV folder per district (header, every field quoted) and reads it back."""
    rows = listings(spark, root).select(
        "region",
        hour_label(F.col("snapshot_ts")).alias("snapshot_label"),
        (F.col("rank") - 1).alias("row_index"),
        "shop_id", "name", "review_avg", "rank")
    out = os.path.join(run_dir(spark, "region_csv_export"), "export")
    write_csv(rows, out, quote_all=True, partition_by=["region"])
    schema = ("snapshot_label string, row_index int, shop_id bigint, name string, review_avg double, "
              "rank int, region string")
    return read_csv(spark, out, schema).select(
        "region", "snapshot_label", "row_index", "shop_id", "name", "review_avg", "rank")


def snapshot_manifest(spark: SparkSession, root: str) -> DataFrame:
    return sp.snapshot_manifest(tables.rank_payloads(spark, root))


def missing_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return sp.missing_snapshots(snapshot_sizes(spark, root), tables.districts(spark, root))


def unknown_region_files(spark: SparkSession, root: str) -> DataFrame:
    return sp.unknown_region_files(tables.rank_payloads(spark, root), tables.districts(spark, root))


def payload_rerun_log(spark: SparkSession, root: str) -> DataFrame:
    return sp.payload_rerun_log(tables.rank_payloads(spark, root))


def distinct_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return sp.distinct_snapshots(snapshot_sizes(spark, root))


def rank_changes(spark: SparkSession, root: str) -> DataFrame:
    snaps = known_snapshots(spark, root)
    return lp.rank_changes(src.explode_listings(snaps, keep_empty=True))


def rank_exits(spark: SparkSession, root: str) -> DataFrame:
    snaps = known_snapshots(spark, root)
    return lp.rank_exits(src.explode_listings(snaps, keep_empty=True))


def shop_review_trend(spark: SparkSession, root: str) -> DataFrame:
    return lp.shop_review_trend(listings(spark, root))


def shop_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return lp.shop_first_last_seen(listings(spark, root))


def multi_region_shops(spark: SparkSession, root: str) -> DataFrame:
    return lp.multi_region_shops(listings(spark, root))


def daily_region_scores(spark: SparkSession, root: str) -> DataFrame:
    return lp.daily_region_scores(listings(spark, root))


def consensus_region_ranking(spark: SparkSession, root: str) -> DataFrame:
    return lp.consensus_region_ranking(listings(spark, root))


def listed_shop_ids(spark: SparkSession, root: str) -> DataFrame:
    return lp.listed_shop_ids(listings(spark, root))


def shop_name_counts(spark: SparkSession, root: str) -> DataFrame:
    return lp.value_counts(listings(spark, root), "name")


def address_counts(spark: SparkSession, root: str) -> DataFrame:
    return lp.value_counts(listings(spark, root), "address")


def distinct_shop_names(spark: SparkSession, root: str) -> DataFrame:
    return lp.distinct_shop_names(listings(spark, root))


def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Loads rank exports and ranking payloads into one history table, and returns its listings.

    Export rows without a usable hour label go to a quarantine.
    """
    districts, out = tables.districts(spark, root), run_dir(spark, "listing_history")
    exports = materialize(hist.known_exports(tables.rank_exports(spark, root), districts), "exports")
    write_quarantine(hist.unlabelled(exports), os.path.join(out, "quarantine"))
    table = hist.history_table(spark, os.path.join(out, "history"))
    table.merge(hist.export_hours(exports).unionByName(hist.payload_hours(known_snapshots(spark, root))))
    return hist.listing_rows(table.read())


def region_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Each district's 0-based position in code-point order of its name.

    The districts table is a fixed list of a few dozen rows, so one ordered window
    over it is cheap.
    """
    d = tables.districts(spark, root).select("region")
    return d.withColumn("ordinal", (F.row_number().over(Window.orderBy("region")) - 1).cast("int"))


def region_listings(spark: SparkSession, root: str, region_code: int = 3100) -> DataFrame:
    """Listing rows of one district; only its payloads are parsed."""
    chosen = tables.districts(spark, root).where(F.col("region_code") == region_code)
    return src.flatten_snapshots(tables.rank_payloads(spark, root), chosen)


def payload_region_summary(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Raw payloads to per-district summary in one plan: flatten, top shops, summary."""
    shops = lp.top_shops(lp.with_shop(listings(spark, root)), k=k)
    return lp.region_summary(shops)


def approx_top_shops(spark: SparkSession, root: str) -> DataFrame:
    return lp.approx_top_shops(listings(spark, root))


def approx_distinct_shops_per_region(spark: SparkSession, root: str) -> DataFrame:
    return lp.approx_distinct_shops_per_region(lp.with_shop(listings(spark, root)))


def approx_median_review_by_region(spark: SparkSession, root: str) -> DataFrame:
    return lp.approx_median_review_by_region(listings(spark, root))
