"""One listing history from the older rank exports and the landed ranking payloads.

The history holds one row per district and hour, with its source and its listed shops.  A
payload beats an export, a later payload an earlier one.  The choice is a latest-wins merge,
so files can be loaded in any order and again without changing the outcome, and a payload with
an empty list still replaces an exported hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.functions.time import label_is_valid
from rankfold.operators.merge import PartitionedLatestTable
from rankfold.sources.exports import export_region, exports_to_listings
from rankfold.sources.payloads import FLATTEN_SNAPSHOTS_SQL, KNOWN_SNAPSHOTS_SQL, review_from_text, shop_id_from_text

_SHOP = "struct<rank: int, shop_id: bigint, name: string, address: string, review_avg: double>"
SCHEMA = f"snapshot_ts timestamp, source string, landed_at timestamp, payload_id bigint, shops array<{_SHOP}>, region string, month int"
COLUMNS = ("region", "snapshot_ts", "rank", "shop_id", "name", "address", "review_avg", "source")


def history_table(spark: SparkSession, path: str) -> PartitionedLatestTable:
    """The history at ``path``, partitioned by district and month.  Sources sort as they take precedence."""
    return PartitionedLatestTable(spark, path, T.StructType.fromDDL(SCHEMA), ["region", "snapshot_ts", "month"],
                                  ["source", "landed_at", "payload_id", F.xxhash64("shops")], ["region", "month"])


def _hours(rows: DataFrame) -> DataFrame:
    month = F.year("snapshot_ts") * 100 + F.month("snapshot_ts")
    return rows.select("snapshot_ts", "source", "landed_at", "payload_id", "shops", "region", month.cast("int").alias("month"))


def payload_hours(snapshots: DataFrame) -> DataFrame:
    """Hours of the current payloads (``known_region_snapshots``), empty lists included."""
    shops = F.transform("shops", lambda s, i: F.struct(
        (i + 1).cast("int").alias("rank"), shop_id_from_text(s["id"]).alias("shop_id"), s["name"].alias("name"),
        s["address"].alias("address"), review_from_text(s["review_avg"]).alias("review_avg")))
    return _hours(snapshots.select("region", "snapshot_ts", F.lit("payload").alias("source"), "landed_at", "payload_id", shops.alias("shops")))


def known_exports(exports: DataFrame, districts: DataFrame) -> DataFrame:
    """Export rows of the known districts; rows equal in every column count once."""
    known = exports.withColumn("region", export_region(F.col("file_name"))).join(districts.select("region"), "region", "left_semi")
    return known.drop("region").distinct()


def unlabelled(exports: DataFrame) -> DataFrame:
    """Export rows whose label names no hour."""
    return exports.where(~label_is_valid("snapshot_label"))


def export_hours(exports: DataFrame) -> DataFrame:
    """Hours of the export rows with a usable label.  An hour is loaded as a whole, as it was exported."""
    rows = exports_to_listings(exports.where(label_is_valid("snapshot_label")))
    shop = F.struct("rank", "shop_id", "name", F.lit(None).cast("string").alias("address"), "review_avg")
    hours = rows.groupBy("region", "snapshot_ts").agg(F.array_sort(F.collect_list(shop)).alias("shops"))
    return _hours(hours.select("*", F.lit("export").alias("source"), F.lit(None).cast("timestamp").alias("landed_at"),
                               F.lit(None).cast("bigint").alias("payload_id")))


def listing_rows(hours: DataFrame) -> DataFrame:
    """One row per listed shop of the history."""
    return hours.select("region", "snapshot_ts", "source", F.explode("shops").alias("s")).select("region", "snapshot_ts", "s.*", "source").select(*COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``rank_exports``, ``rank_payloads`` and ``districts``.


LISTING_HISTORY_SQL = rf"""
WITH rows AS (
  SELECT DISTINCT *, regexp_extract(file_name, '^rank-export-(.*)\.csv$', 1) AS region FROM rank_exports
), labelled AS (
  SELECT *, CAST(try_strptime('20' || snapshot_label, '%Y%m%d-%H') AS TIMESTAMP) AS snapshot_ts FROM rows
  WHERE regexp_matches(snapshot_label, '^[0-9]{{6}}-[0-9]{{2}}$') AND region IN (SELECT region FROM districts)
)
SELECT region, snapshot_ts, CAST(rank AS INTEGER) AS rank, shop_id, name, NULL AS address, review_avg, 'export' AS source
FROM labelled WHERE snapshot_ts IS NOT NULL
  AND (region, snapshot_ts) NOT IN (SELECT region, snapshot_ts FROM ({KNOWN_SNAPSHOTS_SQL}) k)
UNION ALL
SELECT region, snapshot_ts, rank, shop_id, name, address, review_avg, 'payload' FROM ({FLATTEN_SNAPSHOTS_SQL}) f
"""
