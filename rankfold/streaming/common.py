"""Shared plumbing for the file-stream jobs.

Landed tables arrive as parquet files in a folder.  A stream reads the files whose
names match a glob, oldest first, with a declared schema; progress lives in the
query's checkpoint folder, so a restarted query resumes after the last committed
micro-batch.  Sinks are written from ``foreachBatch`` with operations that give the
same result when Spark replays a batch after a failure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the parquet files in ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", every: str | None = None,
                name: str | None = None) -> StreamingQuery:
    """Runs ``handler`` for each micro-batch.

    By default the query processes everything available now and stops (a scheduled
    catch-up run).  With ``every`` (for example ``"5 minutes"``) it keeps running,
    starting a micro-batch at that interval, and the caller owns the returned query.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    query = writer.start()
    if not every:
        query.awaitTermination()
    return query


def schema_of(spark: SparkSession, folder: str, pattern: str) -> StructType:
    """The schema of the landed files, read once from their footers."""
    return spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
