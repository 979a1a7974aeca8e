"""Parquet tables of landed data, one file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column lists of the landed tables, as the ingest layer writes them.
RATINGS_COLUMNS = ("user_id", "movie_id", "rating", "rated_epoch")
MOVIES_COLUMNS = ("movie_id", "title", "genres")
DISTRICTS_COLUMNS = ("region", "region_code", "lat", "lng")
CSV_LINES_COLUMNS = ("file_name", "line_no", "line")
RANK_PAYLOADS_COLUMNS = ("payload_id", "file_path", "fetched_at", "landed_at", "http_status", "body")
RANK_EXPORTS_COLUMNS = ("file_name", "row_index", "shop_id", "name", "review_avg", "rank", "snapshot_label")
FEED_DOCS_COLUMNS = ("doc_id", "file_path", "fetched_at", "http_status", "body")

_COLUMNS = {
    "ratings": RATINGS_COLUMNS,
    "movies": MOVIES_COLUMNS,
    "districts": DISTRICTS_COLUMNS,
    "csv_lines": CSV_LINES_COLUMNS,
    "rank_payloads": RANK_PAYLOADS_COLUMNS,
    "rank_exports": RANK_EXPORTS_COLUMNS,
    "feed_docs": FEED_DOCS_COLUMNS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` under ``root``, selecting its known columns in order.

    Column pruning and filter pushdown reach the parquet scan through Catalyst, so
    callers select only what they use.
    """
    df = spark.read.parquet(table_path(root, name))
    cols = _COLUMNS.get(name)
    return df.select(*cols) if cols else df


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratings")


def movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies")


def districts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "districts")


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_lines")


def rank_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rank_payloads")


def rank_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rank_exports")


def feed_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_docs")
