"""Runnable corpus jobs: each takes ``(spark, root)`` and reads ``<table>.parquet`` there."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm import alignment, archives, bpe, disclosure, divergence, licenses, mixture, neighbours, outliers, repeats, resampling, simhash, toxicity
from rankfold.session import materialize


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every document, decodes it again, and returns counts and digests of both."""
    return digest_tokens(read(spark, root, "documents"), tokenizer_path())


def digest_tokens(docs: DataFrame, path: str) -> DataFrame:
    file = bpe.shared_file(docs.sparkSession, path)
    decoded = docs.select("doc_id", bpe.round_trip(F.col("text"), file).alias("tokens")).select("doc_id", "tokens.*")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


#: Training weights over time: sources that fade out, stay, and come in; integrals 5, 2 and 1.
CURRICULUM = (((0.0, 7.0), (1.0, 3.0)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.5), (1.0, 1.5)))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with repeats takes, in order of first use."""
    docs = read(spark, root, "documents").select("doc_id", "source", "text")
    planned = mixture.plan(docs, CURRICULUM, share=1.5, most=2.0)
    return planned.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                          F.col("mix_target").alias("target"), F.col("mix_taken").alias("taken"),
                          F.get("mix_positions", F.lit(0)).alias("position")).orderBy("position", "doc_id")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    measured = materialize(outliers.measured(read(spark, root, "documents"), "doc_id"), "statistics")
    return outliers.judge(measured, outliers.fit(measured)).select("doc_id", *outliers.COUNTS, "base_failed", "kept", "outlying")


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups of near copies they form."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=4, most=4)


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links between near-duplicate embeddings, their components, and which vector of each stays."""
    return neighbours.near_duplicates(read(spark, root, "embeddings"), least=0.95)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from learning."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    chosen = labels.where(~held_out & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.SAMPLE)
    labelled = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.fit(labelled).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document towards the well-written ones, and whether the sample keeps it.

    The sample is as large as the share of well-written documents among labelled ones.
    """
    labels = read(spark, root, "labels")
    share = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    weighed = resampling.weigh(read(spark, root, "documents"), labels.where("quality = 1").select("doc_id"))
    return resampling.resample(weighed, share)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents, with their wording differences from the templates."""
    return licenses.scan(read(spark, root, "documents"))


def audit_replicas(pages: DataFrame, replica: DataFrame) -> DataFrame:
    """Archives both copies of ``pages`` and locates the records in which they differ.

    Returns the ids of their pages.
    """
    first, second = (archives.digest_tree(archives.write_records(p)) for p in (pages, replica))
    return archives.audit(first, second).select("page_id", "archive", "offset", "first_digest", "second_digest")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is passages of 200 bytes or more found elsewhere, and what is left."""
    found = repeats.remove_repeats(read(spark, root, "documents").select("doc_id", "text"), length=200)
    return found.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", "repeats.kept_sha256")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data, and words that give such data away."""
    found = disclosure.sanitise(read(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return found.select("doc_id", *map(count, disclosure.PATTERNS),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "word")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a BPE with byte fallback correspond in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    aligned = alignment.alignments(read(spark, root, "documents"), *files)
    return alignment.measure(aligned, alignment.link_counts(aligned, *files), *files)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the vocabularies of a language's sources lie apart, and which terms mark each source."""
    return divergence.audit(read(spark, root, "documents"), least=30, most=50)
