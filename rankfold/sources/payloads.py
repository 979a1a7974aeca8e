"""Landed responses of the hourly ranking collector.

Each payload is one fetch of ``<yyMMdd-HH>/rank-<region>.json``: a JSON object whose
``restaurants`` array lists shops in rank order.  Responses can be error pages,
error documents, cut-off bodies or reruns of the same file, so every payload is
checked first:

* ``status`` -- the HTTP status is not 200;
* ``path``   -- the path is not ``yyMMdd-HH/rank-REGION.json`` with a real date and hour;
* ``json``   -- the body is not one well-formed JSON value;
* ``shape``  -- the body is not an object holding an array under ``restaurants``.

Among accepted payloads of one path the latest landed (then the larger payload_id)
counts: a rerun replaces the earlier file.  The body is parsed once, into Spark's
VARIANT type, and each shop is reduced to a compact struct before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.functions.text import is_decimal_text
from rankfold.functions.time import label_is_valid, label_to_timestamp
from rankfold.operators.partitioning import spread_by

SNAPSHOT_PATH = r"^([0-9]{6}-[0-9]{2})/rank-(.+)\.json$"

LISTING_COLUMNS = ("region", "snapshot_ts", "rank", "shop_id", "name", "address", "review_avg")


def path_label(path: Column) -> Column:
    """The ``yyMMdd-HH`` part of a snapshot path, NULL when the path has another form."""
    return F.when(path.rlike(SNAPSHOT_PATH), F.regexp_extract(path, SNAPSHOT_PATH, 1))


def path_region(path: Column) -> Column:
    """The region between ``rank-`` and ``.json`` of a snapshot path, NULL otherwise."""
    return F.when(path.rlike(SNAPSHOT_PATH), F.regexp_extract(path, SNAPSHOT_PATH, 2))


_END = "end of body"


def _parse_inside(body: Column) -> Column:
    """The body parsed inside an array, with a marker behind it.

    The parser stops after the first complete value.  Here the body must end where the
    marker begins.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')))


def _whole_value(inside: Column) -> Column:
    """The body in an array of ``_parse_inside`` if it is one well-formed JSON value, NULL otherwise."""
    ends = F.try_variant_get(inside, "$[1]", "string") == _END
    return F.when(ends, F.try_variant_get(inside, "$[0]", "variant"))


def admit_repeated_keys(spark: SparkSession) -> None:
    """Sets the session to read JSON objects that repeat a key, which are well-formed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def restaurants_of(body: Column) -> Column:
    """The ``restaurants`` array of a body that is one well-formed JSON object holding
    an array there; NULL for anything else."""
    return F.try_variant_get(_whole_value(_parse_inside(body)), "$.restaurants", "array<variant>")


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Adds label, region, snapshot_ts, restaurants (ARRAY<VARIANT>), reason and accepted.

    reason is the first failing check (status, path, json, shape); accepted is true
    exactly when reason is NULL.  Regions are not checked against districts here.
    Bodies are parsed where they are read, or spread by payload_id if a setting asks for it.
    (Not by file_path: a path fetched very often would be parsed by a single task.)
    """
    admit_repeated_keys(payloads.sparkSession)
    payloads = spread_by(payloads, "payload_id")
    path = F.col("file_path")
    label = path_label(path)
    path_ok = F.coalesce(label_is_valid(label) & (path_region(path) != ""), F.lit(False))
    reason = (F.when(F.col("http_status") != 200, "status")
              .when(~path_ok, "path")
              .when(F.col("_doc").isNull(), "json")
              .when(F.col("restaurants").isNull(), "shape"))
    # a column for each step: an expression used several times over would parse the body each time
    return (payloads
            .withColumn("snapshot_label", label)
            .withColumn("region", path_region(path))
            .withColumn("snapshot_ts", label_to_timestamp(label))
            .withColumn("_parsed", F.when((F.col("http_status") == 200) & path_ok, _parse_inside(F.col("body"))))
            .withColumn("_doc", _whole_value(F.col("_parsed")))
            .withColumn("restaurants", F.try_variant_get("_doc", "$.restaurants", "array<variant>"))
            .withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .drop("_parsed", "_doc"))


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """payload_id, file_path, accepted, reason for every landed payload."""
    return check_payloads(payloads).select("payload_id", "file_path", "accepted", "reason")


def _typed(value: Column, *kinds: str) -> Column:
    """A JSON value as text if its type is one of ``kinds``."""
    return F.when(F.schema_of_variant(value).isin(*kinds), F.try_variant_get(value, "$", "string"))


def _shop_id(value: Column) -> Column:
    """An id that is a JSON integer or a string of digits."""
    text = _typed(value, "STRING", "BIGINT")
    return F.when((F.schema_of_variant(value) == "BIGINT") | text.rlike("^[0-9]+$"), text)


def _compact_shops(restaurants: Column) -> Column:
    """Each array element reduced to its id, name, address and review_avg as text."""
    fields = "struct<id: variant, name: variant, address: variant, review_avg: string>"
    shops = F.transform(restaurants, lambda e: F.try_variant_get(e, "$", fields))
    return F.transform(shops, lambda shop: F.struct(
        _shop_id(shop["id"]).alias("id"),
        _typed(shop["name"], "STRING").alias("name"),
        _typed(shop["address"], "STRING").alias("address"),
        shop["review_avg"].alias("review_avg"),
    ))


def with_compact_shops(checked: DataFrame) -> DataFrame:
    """Replaces the parsed ``restaurants`` array by ``shops``: compact structs of text."""
    return checked.withColumn("shops", _compact_shops(F.col("restaurants"))).drop("restaurants")


def latest_accepted(checked: DataFrame, value: Column) -> Column:
    """``max_by`` of ``value`` over accepted rows, latest landed_at then larger payload_id.

    Rejected rows get a NULL ordering, which ``max_by`` skips.
    """
    accepted = F.col("accepted")
    return F.max_by(F.when(accepted, value), F.when(accepted, F.struct("landed_at", "payload_id")))


def current_from_checked(checked: DataFrame, content: str = "shops") -> DataFrame:
    """The payload that counts per path, from rows of ``check_payloads`` and their ``content``.

    Columns: file_path, snapshot_label, region, snapshot_ts, payload_id, landed_at and the
    content, for example the shops of ``with_compact_shops``.  The latest landed_at, then the
    larger payload_id, wins; ``max_by`` keeps only the winner per partition before any
    shuffle, so a path fetched many times costs one row on the wire.
    """
    snap = F.struct("snapshot_label", "region", "snapshot_ts", "payload_id", "landed_at", content)
    return (checked.groupBy("file_path")
            .agg(latest_accepted(checked, snap).alias("s"))
            .where(F.col("s").isNotNull())
            .select("file_path", "s.*"))


def current_snapshots(payloads: DataFrame) -> DataFrame:
    """One row per snapshot path with an accepted payload: the one that counts."""
    return current_from_checked(with_compact_shops(check_payloads(payloads)))


def in_known_regions(payloads: DataFrame, districts: DataFrame) -> DataFrame:
    """Payloads whose path names one of the districts exactly; the others are never parsed."""
    known = districts.select(F.col("region").alias("known_region"))
    return payloads.join(known, path_region(F.col("file_path")) == F.col("known_region"), "left_semi")


def known_region_snapshots(payloads: DataFrame, districts: DataFrame) -> DataFrame:
    """current_snapshots whose region is exactly one of the districts."""
    return current_snapshots(in_known_regions(payloads, districts))


def known_region_sizes(payloads: DataFrame, districts: DataFrame) -> DataFrame:
    """As ``known_region_snapshots``, with the number of shops ``listed`` instead of the shops."""
    checked = check_payloads(in_known_regions(payloads, districts))
    return current_from_checked(checked.withColumn("listed", F.size("restaurants")).drop("restaurants"), "listed")


def shop_id_from_text(text: Column) -> Column:
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def review_from_text(text: Column) -> Column:
    return F.when(is_decimal_text(text), text.try_cast("double"))


def explode_listings(snapshots: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One listing row per shop element; rank is the 1-based array position.

    With ``keep_empty`` a snapshot with an empty list still gives one row, with NULL
    rank and shop, so later steps can tell it exists.  Needs no shuffle:
    ``posexplode`` runs inside the scan's stage.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = snapshots.select("region", "snapshot_ts", explode("shops").alias("pos", "shop"))
    return exploded.select(
        "region",
        "snapshot_ts",
        (F.col("pos") + 1).cast("int").alias("rank"),
        shop_id_from_text(F.col("shop.id")).alias("shop_id"),
        F.col("shop.name").alias("name"),
        F.col("shop.address").alias("address"),
        review_from_text(F.col("shop.review_avg")).alias("review_avg"),
    )


def flatten_snapshots(payloads: DataFrame, districts: DataFrame) -> DataFrame:
    """Listing rows of the accepted, current payloads of the known districts."""
    return explode_listings(known_region_snapshots(payloads, districts))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables ``rank_payloads`` and ``districts``.

# The payload that counts per snapshot path, among accepted payloads.
CURRENT_PAYLOADS_SQL = r"""
SELECT payload_id, file_path, landed_at, body,
       regexp_extract(file_path, '^([0-9]{6}-[0-9]{2})/rank-(.+)\.json$', 1) AS snapshot_label,
       regexp_extract(file_path, '^([0-9]{6}-[0-9]{2})/rank-(.+)\.json$', 2) AS region,
       CAST(strptime('20' || substr(file_path, 1, 9), '%Y%m%d-%H') AS TIMESTAMP) AS snapshot_ts
FROM rank_payloads
WHERE http_status = 200
  AND regexp_matches(file_path, '^([0-9]{6}-[0-9]{2})/rank-(.+)\.json$')
  AND try_strptime('20' || substr(file_path, 1, 9), '%Y%m%d-%H') IS NOT NULL
  AND json_valid(body)
  AND json_type(body, '$.restaurants') = 'ARRAY'
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, payload_id DESC) = 1
"""

# Current payloads of the known districts.
KNOWN_SNAPSHOTS_SQL = f"""
SELECT * FROM ({CURRENT_PAYLOADS_SQL}) c WHERE c.region IN (SELECT region FROM districts)
"""

# One listing row per array element of the known districts' current payloads.
FLATTEN_SNAPSHOTS_SQL = rf"""
WITH elems AS (
  SELECT k.region, k.snapshot_ts, u.e, CAST(u.i AS INTEGER) AS rank
  FROM ({KNOWN_SNAPSHOTS_SQL}) k, unnest(json_extract(k.body, '$.restaurants[*]')) WITH ORDINALITY AS u(e, i)
)
SELECT region, snapshot_ts, rank,
       CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT)
            WHEN json_type(e, '$.id') = 'VARCHAR' AND regexp_matches(json_extract_string(e, '$.id'), '^[0-9]+$')
            THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) END AS shop_id,
       CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS name,
       CASE WHEN json_type(e, '$.address') = 'VARCHAR' THEN json_extract_string(e, '$.address') END AS address,
       CASE WHEN json_type(e, '$.review_avg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(e, '$.review_avg') AS DOUBLE)
            WHEN json_type(e, '$.review_avg') = 'VARCHAR'
                 AND regexp_matches(json_extract_string(e, '$.review_avg'),
                                    '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(json_extract_string(e, '$.review_avg') AS DOUBLE) END AS review_avg
FROM elems
"""

# Every payload with the first failing check.
PAYLOAD_VALIDATION_SQL = r"""
SELECT payload_id, file_path, reason IS NULL AS accepted, reason
FROM (
  SELECT payload_id, file_path,
         CASE WHEN http_status <> 200 THEN 'status'
              WHEN NOT regexp_matches(file_path, '^([0-9]{6}-[0-9]{2})/rank-(.+)\.json$')
                   OR try_strptime('20' || substr(file_path, 1, 9), '%Y%m%d-%H') IS NULL THEN 'path'
              WHEN NOT json_valid(body) THEN 'json'
              WHEN coalesce(json_type(body, '$.restaurants'), '') <> 'ARRAY' OR json_type(body) <> 'OBJECT'
              THEN 'shape' END AS reason
  FROM rank_payloads
)
"""
