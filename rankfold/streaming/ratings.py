"""Running rating statistics over a stream of landed rating files.

* ``running_item_means``  -- count and mean per movie, kept current as files land;
* ``running_daily_counts`` -- count and mean per UTC day of rating, late rows included;
* ``finalized_daily_counts`` -- per-day counts that are emitted once, after a
  lateness threshold passes the day, dropping rows that arrive later still.

The running statistics keep (count, sum) per key in Spark's state store and emit
changed keys each micro-batch; the sink merges them into a versioned table whose
version number is the batch id, so a replayed batch rewrites the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.functions.time import epoch_day
from rankfold.operators.merge import VersionedTable, path_exists
from rankfold.streaming.common import file_stream, run_batches

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_epoch", T.LongType()),
])

_ITEM_STATE = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])

_DAY_STATE = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("ratings", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])

DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("ratings", T.LongType()),
    T.StructField("avg_rating", T.DoubleType()),
])


def _running(spark: SparkSession, stream: DataFrame, key: str, count_col: str, out: str, checkpoint: str,
             schema: T.StructType) -> VersionedTable:
    agg = stream.groupBy(key).agg(F.count(F.lit(1)).alias(count_col), F.sum("rating").alias("rating_sum"))
    table = VersionedTable(spark, out, schema, [key], ["batch_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), version=batch_id + 1)

    run_batches(agg, handle, checkpoint, output_mode="update")
    return table


def running_item_means(spark: SparkSession, folder: str, pattern: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams rating files into per-movie (total, score); returns the current table."""
    stream = file_stream(spark, folder, pattern, RATINGS_SCHEMA, max_files_per_trigger)
    table = _running(spark, stream.where(F.col("rating").isNotNull()), "movie_id", "total", out, checkpoint,
                     _ITEM_STATE)
    return table.read().select("movie_id", "total", (F.col("rating_sum") / F.col("total")).alias("score"))


def running_daily_counts(spark: SparkSession, folder: str, pattern: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams rating files into per-UTC-day (ratings, avg_rating); no lateness cut-off."""
    stream = file_stream(spark, folder, pattern, RATINGS_SCHEMA, max_files_per_trigger)
    dated = (stream.where(F.col("rating").isNotNull() & F.col("rated_epoch").isNotNull())
             .withColumn("day", epoch_day(F.col("rated_epoch"))))
    table = _running(spark, dated, "day", "ratings", out, checkpoint, _DAY_STATE)
    return table.read().select("day", "ratings", (F.col("rating_sum") / F.col("ratings")).alias("avg_rating"))


def finalized_daily_counts(spark: SparkSession, folder: str, pattern: str, out: str, checkpoint: str,
                           lateness: str = "2 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-day counts emitted once the watermark (latest event time seen minus
    ``lateness``) passes the end of the day; rows older than the watermark are dropped.

    Each micro-batch writes the days it finalised to its own folder, replaced on replay.
    """
    stream = file_stream(spark, folder, pattern, RATINGS_SCHEMA, max_files_per_trigger)
    events = (stream.where(F.col("rating").isNotNull() & F.col("rated_epoch").isNotNull())
              .withColumn("event_ts", F.timestamp_seconds("rated_epoch")))
    days = (events.withWatermark("event_ts", lateness)
            .groupBy(F.window("event_ts", "1 day"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select(epoch_day(F.unix_seconds(F.col("window.start"))).alias("day"), "ratings", "avg_rating")
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))

    run_batches(days, handle, checkpoint, output_mode="append")
    if not path_exists(spark, out):
        return spark.createDataFrame([], DAILY_SCHEMA)
    return spark.read.schema(DAILY_SCHEMA).parquet(out).select("day", "ratings", "avg_rating")
