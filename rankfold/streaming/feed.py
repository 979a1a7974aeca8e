"""Incremental extraction of licence rows from newly fetched feed documents.

Each micro-batch of fetched documents is parsed; usable ones are reduced to the
latest fetch per path and merged into a document index keyed by path and
partitioned by (dataset, feed_date).  The licence-row table is rebuilt only for the
(dataset, day) partitions a batch touches, so a later fetch of a day replaces that
day's rows and unusable documents change nothing.  A counted document without rows
leaves one marker row (row_pos NULL) so its day is still rewritten; readers drop it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.functions.text import null_if_empty
from rankfold.functions.time import yyyymmdd_to_date
from rankfold.operators.merge import PartitionedLatestTable, path_exists
from rankfold.operators.sinks import write_partitions
from rankfold.sources.feed import ROW_COLUMNS, ROW_FIELDS, parse_docs
from rankfold.streaming.common import file_stream, run_batches

DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

_ROW = T.StructType([T.StructField(f, T.StringType()) for f in ROW_FIELDS])

INDEX_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("rows", T.ArrayType(_ROW)),
    T.StructField("dataset", T.StringType()),
    T.StructField("feed_date", T.DateType()),
])

ROWS_SCHEMA = T.StructType([
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("licence_no", T.StringType()),
    T.StructField("shop_name", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("approved_on", T.DateType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("feed_date", T.DateType()),
])


class FeedIngest:
    """The tables one feed stream maintains under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.index = PartitionedLatestTable(spark, os.path.join(self.root, "index"), INDEX_SCHEMA,
                                            ["file_path"], ["fetched_at", "doc_id"], ["dataset", "feed_date"])
        self.rows_path = os.path.join(self.root, "rows")
        self.query = None  # the running query, when started to keep running

    def apply(self, docs: DataFrame) -> None:
        parsed = parse_docs(docs).persist()
        try:
            self._apply(parsed)
        finally:
            parsed.unpersist()

    def _apply(self, parsed: DataFrame) -> None:
        usable = parsed.where(F.col("usable")).select(
            "file_path", "doc_id", "fetched_at", F.col("doc.row").alias("rows"), "dataset", "feed_date")
        touched = self.index.merge(usable)
        exploded = touched.select("dataset", "feed_date", F.posexplode_outer("rows").alias("pos", "r"))
        rows = exploded.select(
            F.col("pos").cast("int").alias("row_pos"),
            null_if_empty(F.col("r.LCNS_NO")).alias("licence_no"),
            null_if_empty(F.col("r.SHOP_NM")).alias("shop_name"),
            null_if_empty(F.col("r.GU_NM")).alias("district"),
            null_if_empty(F.col("r.STATUS_NM")).alias("status"),
            yyyymmdd_to_date(F.col("r.APV_DATE")).alias("approved_on"),
            "dataset", "feed_date")
        write_partitions(rows, self.rows_path, ["dataset", "feed_date"])

    def rows(self) -> DataFrame:
        if not path_exists(self.spark, self.rows_path):
            return self.spark.createDataFrame([], ROWS_SCHEMA).select(*ROW_COLUMNS)
        return (self.spark.read.schema(ROWS_SCHEMA).parquet(self.rows_path)
                .where(F.col("row_pos").isNotNull()).select(*ROW_COLUMNS))


def ingest_feed(spark: SparkSession, folder: str, pattern: str, root: str, checkpoint: str,
                max_files_per_trigger: int | None = None, every: str | None = None) -> FeedIngest:
    """Runs the feed stream over the landed document files until it has caught up,
    or, with ``every``, keeps it running (the query is ``ingest.query``)."""
    ingest = FeedIngest(spark, root)
    stream = file_stream(spark, folder, pattern, DOCS_SCHEMA, max_files_per_trigger)
    ingest.query = run_batches(stream, lambda batch, batch_id: ingest.apply(batch), checkpoint, every=every)
    return ingest
