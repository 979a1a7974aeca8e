"""Readers for landed files in their original layouts.

The parquet tables the jobs read are one landing form; the same data also arrives
as files: spreadsheet CSVs, one JSON document per ``<yyMMdd-HH>/rank-<region>.json``
and one XML document per feed day.  Each reader declares its schema (inference
strips leading zeros and reads every file twice), takes the region or hour label
from the file path through the ``_metadata`` column, and yields the same columns
as the table sources so every plan runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankfold.operators.sinks import CSV_OPTIONS
from rankfold.sources.tables import table_path

# ``_metadata.file_path`` is a URI: spaces and some other characters arrive
# percent-encoded while ``+`` stays literal, so ``+`` is protected before decoding.
_PLUS = "%2B"


def _decoded_path() -> F.Column:
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit(_PLUS)))


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, pattern: str = "*") -> DataFrame:
    """Spreadsheet CSV with a header and a declared schema (quotes doubled inside quotes).

    In a folder only files whose names match ``pattern`` are read.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("pathGlobFilter", pattern).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Spreadsheet CSV with names from the header and inferred types.

    Inference reads the input an extra time; prefer ``read_csv_typed`` for jobs.
    """
    return (spark.read.options(**CSV_OPTIONS).option("inferSchema", "true")
            .option("samplingRatio", str(sampling_ratio)).csv(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with their file name and 1-based line number, as ``csv_lines`` holds them.

    Each file split is read by one task, in order, so ``monotonically_increasing_id``
    rises through a split's lines.  Line numbers are that position within the split
    plus the number of lines in the file's earlier splits; the offsets come from a
    table with one row per split, so no task ever holds a whole file.
    """
    from pyspark.sql import Window

    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"))
    splits = lines.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return (lines.join(offsets, ["file_name", "block"])
            .select("file_name", (F.col("offset") + F.col("seq") - F.col("first") + 1).cast("bigint").alias("line_no"),
                    "line"))


def read_csv_by_region(spark: SparkSession, path: str, schema: StructType | str,
                       pattern: str = r"^(?:.*/)?[^/]*?-([^/]+)\.csv$") -> DataFrame:
    """One CSV per region; adds ``region`` captured from the file name by ``pattern``.

    A byte-order mark before the first header cell is dropped by the reader's
    UTF-8 decoding, and a leading unnamed index column reads as ``_c0``.
    """
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    return df.withColumn("region", F.regexp_extract(_decoded_path(), pattern, 1))


def read_json_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Ranking snapshot files under ``root`` as landed-payload rows.

    Each ``<yyMMdd-HH>/rank-<region>.json`` becomes one row with ``file_path``
    relative to ``root`` and the raw ``body``, so the payload checks and the
    flattening apply unchanged.  The whole file is read as one text value
    (``wholetext``), which keeps bodies byte for byte, pretty-printed or not.
    """
    base = root.rstrip("/")
    files = (spark.read.option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "rank-*.json").text(base, wholetext=True))
    rel = F.regexp_extract(_decoded_path(), r"([^/]+/[^/]+)$", 1)
    modified = F.col("_metadata.file_modification_time")
    return files.select(
        F.xxhash64(rel, modified).alias("payload_id"),
        rel.alias("file_path"),
        modified.alias("fetched_at"),
        modified.alias("landed_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def read_xml_rows(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """One record per ``row`` element of the feed documents, with a declared schema
    so licence codes keep their leading zeros; adds the source ``file_path``."""
    return (spark.read.schema(schema).option("rowTag", "row").option("ignoreSurroundingSpaces", "false")
            .xml(path).withColumn("file_path", _decoded_path()))


def load_files(spark: SparkSession, folder: str, root: str) -> None:
    """Writes the tables that jobs read under ``root``, from the landed files in ``folder``.

    These are ``ratings*.csv``, ``movies*.csv`` and ``districts*.csv``, with their columns in
    the order of the tables, and ``<yyMMdd-HH>/rank-<region>.json``.  Kinds without a row
    are left out.  A table that exists already is an error.
    """
    found = {
        "ratings": read_csv_typed(spark, folder, "user_id bigint, movie_id bigint, rating double, rated_epoch bigint", "ratings*.csv"),
        "movies": read_csv_typed(spark, folder, "movie_id bigint, title string, genres string", "movies*.csv"),
        "districts": read_csv_typed(spark, folder, "region string, region_code bigint, lat string, lng string", "districts*.csv"),
        "rank_payloads": read_json_snapshots(spark, folder),
    }
    for name, rows in found.items():
        if not rows.isEmpty():
            rows.write.parquet(table_path(root, name))


def file_manifest(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every file under ``root`` with its path, size and modification time.

    Only file metadata is selected, so the binary source never reads contents.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root))
    return files.select(F.col("path"), F.col("length"), F.col("modificationTime").alias("modified"))


def sql_over(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Runs SQL in which ``{name}`` refers to the DataFrame passed as ``name``."""
    return spark.sql(query, **tables)
