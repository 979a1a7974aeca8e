"""Checks over the landed ranking files themselves: which files exist, which were
fetched again, which name unknown districts, and which district-hours are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfold.operators.partitioning import spread_by
from rankfold.sources.payloads import admit_repeated_keys, check_payloads, path_label, path_region, restaurants_of


def snapshot_manifest(payloads: DataFrame) -> DataFrame:
    """Every landed payload: hour label, region, body size in bytes, shops listed.

    ``listed`` describes the body whatever the status or path: the array size when
    the body is a JSON object holding a ``restaurants`` array, else NULL.
    """
    admit_repeated_keys(payloads.sparkSession)
    return spread_by(payloads, "payload_id").select(
        "payload_id",
        path_label(F.col("file_path")).alias("snapshot_label"),
        path_region(F.col("file_path")).alias("region"),
        F.octet_length("body").cast("bigint").alias("bytes"),
        F.array_size(restaurants_of(F.col("body"))).cast("int").alias("listed"),
    )


def unknown_region_files(payloads: DataFrame, districts: DataFrame) -> DataFrame:
    """Payloads with a snapshot path whose region is not exactly a known district."""
    named = payloads.select("payload_id", "file_path", path_region(F.col("file_path")).alias("region"))
    return named.where(F.col("region").isNotNull()).join(districts.select("region"), "region", "left_anti") \
        .select("payload_id", "file_path", "region")


def payload_rerun_log(payloads: DataFrame) -> DataFrame:
    """Paths held by two or more payloads, with the payload that counts (NULL if none is accepted)."""
    checked = check_payloads(payloads).select("file_path", "payload_id", "landed_at", "accepted")
    kept = F.max_by(F.when(F.col("accepted"), F.col("payload_id")),
                    F.struct(F.col("accepted"), F.col("landed_at"), F.col("payload_id")))
    return (checked.groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("payloads"), kept.alias("kept_payload_id"))
            .where(F.col("payloads") >= 2))


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per snapshot hour: known districts with an accepted payload, and listing rows."""
    return snapshots.groupBy("snapshot_ts").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum("listed").cast("bigint").alias("listings"),
    )


def missing_snapshots(snapshots: DataFrame, districts: DataFrame) -> DataFrame:
    """Known districts missing from an hour label that other known districts have.

    The candidate grid is every label times every district.  It is generated per
    label from the district ordinals (an equi-join on the ordinal, with the number
    of districts as a scalar subquery), so no cartesian product is planned; its size
    is labels x districts, the size of the answer's domain.
    """
    spark = snapshots.sparkSession
    labels = snapshots.select("snapshot_label").distinct()
    numbered = districts.select("region").withColumn(
        "ordinal", F.row_number().over(Window.orderBy("region")) - 1)
    grid = spark.sql(
        "SELECT snapshot_label, explode(sequence(0, (SELECT count(*) FROM {d}) - 1)) AS ordinal FROM {l}",
        d=districts, l=labels)
    candidates = grid.join(numbered, "ordinal").select("region", "snapshot_label")
    present = snapshots.select("region", "snapshot_label")
    return candidates.join(present, ["region", "snapshot_label"], "left_anti")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``rank_payloads`` and ``districts``.

def _known() -> str:
    from rankfold.sources.payloads import KNOWN_SNAPSHOTS_SQL

    return KNOWN_SNAPSHOTS_SQL


DISTINCT_SNAPSHOTS_SQL = f"""
SELECT snapshot_ts, count(*) AS regions, CAST(sum(json_array_length(body, '$.restaurants')) AS BIGINT) AS listings
FROM ({_known()}) GROUP BY snapshot_ts
"""

MISSING_SNAPSHOTS_SQL = f"""
WITH present AS (SELECT region, snapshot_label FROM ({_known()}))
SELECT d.region, l.snapshot_label
FROM districts d, (SELECT DISTINCT snapshot_label FROM present) l
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.region = d.region AND p.snapshot_label = l.snapshot_label)
"""

UNKNOWN_REGION_FILES_SQL = r"""
SELECT payload_id, file_path, regexp_extract(file_path, '^([0-9]{6}-[0-9]{2})/rank-(.+)\.json$', 2) AS region
FROM rank_payloads
WHERE regexp_matches(file_path, '^([0-9]{6}-[0-9]{2})/rank-(.+)\.json$')
  AND regexp_extract(file_path, '^([0-9]{6}-[0-9]{2})/rank-(.+)\.json$', 2) NOT IN (SELECT region FROM districts)
"""

SNAPSHOT_MANIFEST_SQL = r"""
SELECT payload_id,
       CASE WHEN regexp_matches(file_path, '^([0-9]{6}-[0-9]{2})/rank-(.+)\.json$')
            THEN regexp_extract(file_path, '^([0-9]{6}-[0-9]{2})/rank-(.+)\.json$', 1) END AS snapshot_label,
       CASE WHEN regexp_matches(file_path, '^([0-9]{6}-[0-9]{2})/rank-(.+)\.json$')
            THEN regexp_extract(file_path, '^([0-9]{6}-[0-9]{2})/rank-(.+)\.json$', 2) END AS region,
       CAST(octet_length(encode(body)) AS BIGINT) AS bytes,
       CASE WHEN json_valid(body) AND json_type(body, '$.restaurants') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.restaurants') AS INTEGER) END AS listed
FROM rank_payloads
"""
