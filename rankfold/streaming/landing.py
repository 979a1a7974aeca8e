"""Genre statistics that stay current while rating and movie files land in any order.

Each micro-batch types its lines once and writes ratings, movie lines and rejects by kind.
A *catalog* then takes them in: one row per movie id with the number and sum of its ratings
and the movie line that counts so far.  Ratings of a movie that hasn't landed wait there, and
when a later line changes a movie, all its ratings move to the new tags at once, because the
statistics are worked out from the catalog.  It grows with the movies, not with the ratings.

A landed file counts once: its name is kept with the batch that took it in, and later offers
of the same name are passed over.  Every table of a batch is written under the batch's number
and only reads those of earlier ones, so a batch that Spark repeats after a stop writes the
same again.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.functions.text import genre_tags
from rankfold.operators.merge import committed_folders
from rankfold.sources import landed_csv
from rankfold.streaming.common import file_stream, run_batches

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
FILES_SCHEMA = "file_name string"
CATALOG_SCHEMA = "movie_id bigint, ratings bigint, rating_sum double, movie struct<file_name: string, line_no: bigint, title: string, genres: string>"
STATS_SCHEMA = "genre string, count_rating bigint, avg_rating double"


class LandingIngest:
    """The tables one landing stream maintains under ``root``, a folder ``batch=N`` in each per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.query = None  # the running query, when started to keep running

    def _path(self, table: str, batch: int) -> str:
        return os.path.join(self.root, table, f"batch={batch:010d}")

    def _batches(self, table: str) -> list[int]:
        return sorted(int(name[6:]) for name in committed_folders(self.spark, os.path.join(self.root, table)))

    def _before(self, table: str, batch: int, schema: str, newest: bool = False) -> DataFrame:
        """What ``table`` held before ``batch``: all batches, or the newest if each holds everything."""
        earlier = [n for n in self._batches(table) if n < batch]
        paths = [self._path(table, n) for n in (earlier[-1:] if newest else earlier)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def apply(self, lines: DataFrame, batch: int) -> None:
        """Takes in the lines of one micro-batch."""
        files = self._path("files", batch)
        named = lines.select("file_name").distinct().join(self._before("files", batch, FILES_SCHEMA), "file_name", "left_anti")
        named.write.mode("overwrite").parquet(files)
        new = lines.join(self.spark.read.schema(FILES_SCHEMA).parquet(files), "file_name", "left_semi")
        # one file can be offered twice in a batch
        landed = landed_csv.land(new.dropDuplicates(["file_name", "line_no"]), self._path("landed", batch))

        none = F.lit(None).cast(T.StructType.fromDDL("file_name string, line_no bigint, title string, genres string"))
        rated = landed.ratings.groupBy("movie_id").agg(F.count("*").alias("ratings"), F.sum("rating").alias("rating_sum")).withColumn("movie", none)
        named = landed.movie_lines.select("movie_id", F.lit(0).cast("bigint").alias("ratings"), F.lit(0.0).alias("rating_sum"),
                                          F.struct("file_name", "line_no", "title", "genres").alias("movie"))
        known = self._before("catalog", batch, CATALOG_SCHEMA, newest=True)
        catalog = reduce(DataFrame.unionByName, (known, rated, named)).groupBy("movie_id").agg(
            F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum"), F.max("movie").alias("movie"))
        catalog.write.mode("overwrite").parquet(self._path("catalog", batch))
        genre_totals(self.spark.read.schema(CATALOG_SCHEMA).parquet(self._path("catalog", batch))).write.mode("overwrite").parquet(self._path("stats", batch))

    def landed(self) -> landed_csv.Landed:
        """The typed ratings and movie lines, and the rejected lines, of all files."""
        return landed_csv.Landed(reduce(DataFrame.unionByName, (
            landed_csv.read_landed(self.spark, self._path("landed", n)).typed for n in self._batches("stats"))))

    def stats(self) -> DataFrame:
        """``genre, count_rating, avg_rating`` after the last batch."""
        return self._before("stats", 1 << 62, STATS_SCHEMA, newest=True)


def genre_totals(catalog: DataFrame) -> DataFrame:
    """Number and mean of ratings per genre tag; a rating counts once per tag of its movie."""
    tagged = catalog.where("ratings > 0").select("ratings", "rating_sum", F.explode(genre_tags(F.col("movie.genres"))).alias("genre"))
    return tagged.groupBy("genre").agg(F.sum("ratings").alias("count_rating"), (F.sum("rating_sum") / F.sum("ratings")).alias("avg_rating"))


def ingest_landing(spark: SparkSession, folder: str, pattern: str, root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, every: str | None = None) -> LandingIngest:
    """Runs the stream over the landed line files until it has caught up, or, with ``every``,
    keeps it running (the query is ``ingest.query``)."""
    ingest = LandingIngest(spark, root)
    stream = file_stream(spark, folder, pattern, LINES_SCHEMA, max_files_per_trigger)
    ingest.query = run_batches(stream, ingest.apply, checkpoint, every=every)
    return ingest
