"""Stages of corpus preparation, each ``(spark, docs, root) -> DataFrame``.

``docs`` has the columns of the table ``documents`` and any others, which are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm import bpe, mixture, outliers, repeats, simhash
from rankfold.llm.jobs import CURRICULUM, tokenizer_path
from rankfold.session import materialize


def carried(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` beside the whole row as a struct, so that no other column's name can clash."""
    return docs.select(*columns, F.struct("*").alias("row"))


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    groups = outliers.fit(materialize(outliers.measured(docs), "statistics"))
    measured = outliers.measured(carried(docs, "text", "lang", "source"), "row")
    return outliers.judge(measured, groups).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each SimHash group."""
    return simhash.keep_one(carried(docs, "doc_id", "text"), shingle=4, most=4).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes passages of 200 bytes or more that occur more than once; every document stays."""
    found = repeats.remove_repeats(carried(docs, "text"), length=200)
    text = F.when(F.col("repeats.n_spans") > 0, F.col("repeats.kept")).otherwise(F.col("row.text"))
    size = F.when(F.col("repeats.n_spans") > 0, F.length("repeats.kept")).otherwise(F.col("row.n_chars"))
    new = {"text": text, "n_chars": size.cast("long")}
    return found.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deals documents, some twice, in the order of the training curriculum."""
    return mixture.arrange(carried(docs, "doc_id", "source", "text"), CURRICULUM, share=1.5, most=2.0).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id, ids, decoded``: token ids of every document, and the text they stand for."""
    file = bpe.shared_file(spark, tokenizer_path())
    return docs.select("doc_id", bpe.round_trip(F.col("text"), file).alias("tokens")).select("doc_id", "tokens.*")
