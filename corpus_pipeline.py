"""Corpus preparation: from raw documents to token ids.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame.  ``run`` writes each
stage's result as a table and reads it back for the next one, so a lost executor costs a
reread and not a recomputation.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankfold.llm import stages
from rankfold.session import materialize

STAGES = [
    ("quality rules", stages.keep_quality),
    ("near duplicates", stages.drop_near_duplicates),
    ("repeated passages", stages.cut_repeats),
    ("source mix", stages.mix_sources),
    ("tokens", stages.tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
