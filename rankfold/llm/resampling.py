"""Quality by importance resampling.

Two bags of hashed word n-grams describe the target text and the raw corpus.  A document's
importance is how much likelier its n-grams are under the first than under the second.
Adding Gumbel noise to the log weights and taking the largest draws a sample without
replacement in proportion to the weights.

The target model is fitted on at most ``SAMPLE`` example documents; the raw model counts all.

Defined results: a null or empty text has weight 0 on the log scale.  Repeated rows are
weighed and drawn separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.session import materialize

BUCKETS = 10_000
#: Ranges in which draws are counted at once.
RANGES = 1000
SAMPLE = 20_000
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def ngrams(text: str | None) -> np.ndarray:
    """Buckets of all words and word pairs."""
    words = (text or "").encode().lower().split()
    ids = np.fromiter(map(crc32, words), np.uint64, len(words)) * _ODD[0]
    pairs = (ids[:-1] ^ ids[:-1] >> np.uint64(29)) * _ODD[1] + ids[1:]
    return (np.r_[ids, pairs * _ODD[0]] >> np.uint64(33)).astype(np.int64) % BUCKETS


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Counts by bucket, in all ``docs (text, target)`` and in those with ``target``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, target in zip(batch["text"], batch["target"].to_pylist()):
                found = np.bincount(ngrams(text.as_py()), minlength=BUCKETS)
                total[0] += found
                if target:
                    total[1] += found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, total)], names=["bucket", "raw", "target"])

    summed = docs.select("text", "target").mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    counts = np.zeros((2, BUCKETS))
    for bucket, raw, target in summed.collect():
        counts[:, bucket] = raw, target
    return counts


def weigh(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """``doc_id, log_weight`` of all ``docs (doc_id, text)``; ``examples (doc_id)`` names target documents."""
    chosen = examples.where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("target", F.lit(True))), "doc_id", "left")
    counts = count_ngrams(marked) + 1
    gain = np.diff(np.log(counts / counts.sum(1, keepdims=True)), axis=0)[0]

    def weights(texts: pa.Array) -> pa.Array:
        return pa.array([float(gain[ngrams(t.as_py())].sum()) for t in texts], pa.float64())

    return docs.select("doc_id", F.arrow_udf(weights, "double")("text").alias("log_weight"))


def nth_largest(rows: DataFrame, column: str, n: int) -> tuple[float, int]:
    """The ``n``-th largest value of ``column``, and how many of the rows that have it are among the ``n``.

    Rows are counted in ``RANGES`` ranges, then again within the range that holds the value.
    """
    value = F.col(column)
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        part = F.least(F.floor((value - low) / (high - low) * RANGES), F.lit(RANGES - 1))
        counts = rows.where(value.between(low, high)).groupBy(part.alias("part")).agg(F.count("*"), F.min(value), F.max(value)).collect()
        for _, size, low, high in sorted(counts, reverse=True):
            if n <= size:
                break
            n -= size
    return low, n


def resample(weighed: DataFrame, share: float, seed: int = 1) -> DataFrame:
    """``weighed`` with ``kept``: true for the ``share`` of rows with the largest noisy weights."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    noisy = materialize(weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))).withColumn("row", F.monotonically_increasing_id()), "draws")
    room = int(noisy.agg(F.round(F.count("*") * F.lit(share))).first()[0])
    kept = F.lit(False)
    if room > 0:
        cut, left = nth_largest(noisy, "draw", room)
        last, _ = nth_largest(noisy.where(F.col("draw") == cut), "row", left)
        kept = (F.col("draw") > cut) | (F.col("draw") == cut) & (F.col("row") >= last)
    return noisy.select(*weighed.columns, "draw", kept.alias("kept"))
