"""A log that holds each rating event once, though some arrive again days later.

Two arrivals are the same event if user, movie, rating and rating time are equal, nulls
included.  The log keeps the first arrival of each, by landing time and then arrival id.  The
rating time is part of an event, so all copies of one belong to the same day of the log: a
micro-batch reads and rewrites only the days that its own arrivals were rated on, however
late they land, and no state is dropped after a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.operators.merge import PartitionedLatestTable
from rankfold.streaming.common import file_stream, run_batches

ARRIVALS_SCHEMA = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_epoch", T.LongType()),
])
EVENT = ("user_id", "movie_id", "rating", "rated_epoch")
#: Day of the log for events without a rating time.
NO_DAY = -(1 << 31)


def event_log(spark: SparkSession, path: str) -> PartitionedLatestTable:
    """The log at ``path``; merging arrivals into it, again or in any order, keeps the first of each event."""
    schema = T.StructType([*ARRIVALS_SCHEMA.fields, T.StructField("rated_day", T.IntegerType())])
    first = [-F.unix_micros("landed_at"), -F.col("arrival_id")]
    return PartitionedLatestTable(spark, path, schema, [*EVENT, "rated_day"], first, ["rated_day"])


def log_events(spark: SparkSession, folder: str, pattern: str, path: str, checkpoint: str,
               max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Streams arrival files into the event log at ``path`` and returns the log."""
    log = event_log(spark, path)
    day = F.coalesce(F.floor(F.col("rated_epoch") / 86400).cast("int"), F.lit(NO_DAY))
    stream = file_stream(spark, folder, pattern, ARRIVALS_SCHEMA, max_files_per_trigger)
    run_batches(stream, lambda batch, _: log.merge(batch.withColumn("rated_day", day)), checkpoint, every=every)
    return log.read().select(*(f.name for f in ARRIVALS_SCHEMA.fields))
