"""Source divergence audit: how far the vocabulary of each source lies from that of the others.

``CountVectorizer`` turns texts into sparse vectors of exact term counts.  Terms are tagged with
their language, so one fit makes a vocabulary for each language: every term found in ``least``
of its documents, however many these are.  The fit needs each term of a document only once.
Only sums for each language and source are compared, so neighbouring documents of a source
share a vector, and these vectors are summed.  Smoothed shares are compared term by term for every two sources of a language;
terms that a source lacks are not stored, their common share is enough.

Shares are integers, in parts of ``UNIT``, so results don't depend on the order of sums.

Defined results: null texts, languages and sources count as empty ones.  Repeated rows count
as often as they occur.  A group without terms still has shares, all of them alike.  A
language without a vocabulary has pairs of value 0 and no terms; an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfold.llm.bpe import by_size
from rankfold.session import materialize, run_dir

#: A term is a run of ASCII letters and bytes beyond ASCII; all other bytes become spaces.  Only A-Z are lower-cased.
LETTERS = bytes(c if c >= 128 or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32 for c in range(256))
UNIT, SMOOTH = 1_000_000_000, 5


def tagged_terms(langs: pa.Array, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All terms of ``texts`` in order, each behind its language and a space, and the row that each is from."""
    _, offsets, data = texts.buffers()
    first, last = (texts.offset, texts.offset + len(texts))
    offsets = np.frombuffer(offsets, np.int32)[first:last + 1] if offsets else np.zeros(1, np.int32)
    letters = pa.py_buffer(data[offsets[0]:offsets[-1]].to_pybytes().translate(LETTERS) if data else b"")
    words = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), letters]))
    found = pc.not_equal(words.flatten(), "")  # a text that begins or ends with a space has an empty word there
    row = pc.list_parent_indices(words).filter(found)
    return row.to_numpy(), pc.binary_join_element_wise(langs.take(row), words.flatten().filter(found), " ")


def lists(row: np.ndarray, terms: pa.Array, n: int) -> pa.Array:
    """``terms``, which are sorted by ``row``, as one list for each of ``n`` rows."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.bincount(row, minlength=n))], pa.int32()), terms)


def different_terms(lang: Column, text: Column) -> Column:
    """Each tagged term of ``text`` once."""

    def split(langs: pa.Array, texts: pa.Array) -> pa.Array:
        row, terms = tagged_terms(langs, texts)
        terms = terms.dictionary_encode()
        size = max(len(terms.dictionary), 1)
        pairs = np.unique(row * size + terms.indices.to_numpy())
        return lists(pairs // size, terms.dictionary.take(pa.array(pairs % size)), len(texts))

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for langs, texts in batches:
            done = 0
            for part in by_size(texts):  # words take several times the memory of their text
                yield split(langs.slice(done, len(part)), part)
                done += len(part)

    return F.arrow_udf(run, "array<string>")(lang, text)


def terms_by_source(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every tagged term of ``lang, source, text`` rows, in few lists, each of one source."""
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch["source"]))
        done = 0
        for texts in by_size(batch["text"]):
            rows = batch.slice(done, len(texts))
            done += len(texts)
            row, terms = tagged_terms(rows["lang"], texts)
            sources = rows["source"].dictionary_encode()  # numbered in order, as the rows are sorted
            yield pa.RecordBatch.from_arrays([sources.dictionary, lists(sources.indices.to_numpy()[row], terms, len(sources.dictionary))],
                                             names=["source", "terms"])


def share(count: Column, total: Column, size: Column) -> Column:
    """Smoothed share of a term with ``count`` among ``total`` words of ``size`` different terms."""
    whole = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * whole(count + SMOOTH), whole(total + SMOOTH * size)) + 1


def term_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang, term, entries`` for each kept term; entries hold its ``count`` in every ``source`` that has it."""
    spark = docs.sparkSession
    found = docs.select(different_terms(F.col("lang"), F.col("text")).alias("terms"))
    # a vocabulary must not be empty, so it always holds the empty term
    filler = spark.range(least).select(F.array(F.lit("")).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=least, vocabSize=2**31 - 1).fit(
        found.unionByName(filler))
    saved = os.path.join(run_dir(spark, "vocabulary"), "model")
    model.save(saved)
    tag = F.col("tag")
    word = F.substring_index(tag, " ", -1)
    vocabulary = spark.read.parquet(f"{saved}/data").select(F.posexplode("vocabulary").alias("index", "tag")).where("tag <> ''").select(
        "index", F.substring(tag, F.lit(1), F.length(tag) - F.length(word) - 1).alias("lang"), word.alias("term"))
    tagged = docs.select("lang", "source", "text").mapInArrow(terms_by_source, "source string, terms array<string>")
    vector = model.transform(tagged).select("source", F.unwrap_udt("vector").alias("v"))
    counts = vector.select("source", F.explode(F.arrays_zip("v.indices", "v.values")).alias("e")).groupBy(
        F.col("e.indices").alias("index"), "source").agg(F.sum(F.col("e.values").cast("long")).alias("count"))
    entries = counts.groupBy("index").agg(F.collect_list(F.struct("source", "count")).alias("entries"))
    return materialize(vocabulary.join(entries, "index").drop("index"), "term-counts")


def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of share differences between every two sources over the terms of one partition.

    Where both sources lack a term their difference is that of their ``absent`` shares.  All
    terms are counted so at first, and those that a source has are then corrected.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pa.array(langs.indices.to_numpy() == k))
            absent = rows["absent"][0].values.to_numpy()
            entries = rows["entries"].flatten()
            source, held = entries.field("place").to_numpy(), entries.field("share").to_numpy()
            term = np.repeat(np.arange(rows.num_rows), rows["entries"].value_lengths().to_numpy())
            found = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
            for a in range(len(absent)):
                own = np.full(rows.num_rows, absent[a])
                mine = source == a
                own[term[mine]] = held[mine]
                found[a] += (rows.num_rows - mine.sum()) * np.abs(absent[a] - absent)
                found[a] += np.array([np.abs(held[mine] - b).sum() for b in absent], np.int64)
                correction = np.abs(own[term] - held) - np.abs(own[term] - absent[source])
                np.add.at(found[a], source, correction)
    for lang, found in sums.items():
        a, b = np.nonzero(~np.eye(len(found), dtype=bool))
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(found[a, b])],
                                         names=["lang", "a", "b", "value"])


def audit(docs: DataFrame, least: int = 30, most: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for ``docs (text, lang, source)``.

    Part ``pair``: every other source of the language by the summed difference of their shares.
    Part ``term``: the ``most`` terms whose share in the source most exceeds that in the language.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = term_counts(docs, least)
    sizes = counts.groupBy("lang").agg(F.count("*").alias("size"))
    totals = counts.select("lang", F.explode("entries").alias("e")).groupBy("lang", F.col("e.source").alias("source")).agg(F.sum("e.count").alias("total"))
    zero = F.lit(0).cast("long")
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").select(
        "lang", "source", F.coalesce("total", zero).alias("total"), F.coalesce("size", zero).alias("size"),
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place"))
    groups = materialize(groups.withColumn("absent", F.when(F.col("size") > 0, share(zero, F.col("total"), F.col("size")))), "groups")

    langs = groups.where("size > 0").groupBy("lang").agg(
        F.sum("total").alias("words"), F.first("size").alias("size"),
        F.array_sort(F.collect_list(F.struct("place", "source", "total", "absent"))).alias("sources"))
    held = F.transform("entries", lambda e: F.struct(e["source"].alias("source"), e["count"].alias("count"), F.array_position("sources.source", e["source"]).alias("at")))
    known = F.transform(held, lambda e: F.struct(
        (e["at"] - 1).cast("int").alias("place"), e["source"].alias("source"),
        share(e["count"], F.element_at("sources.total", e["at"].cast("int")), F.col("size")).alias("share")))
    in_all = share(F.aggregate("entries", zero, lambda n, e: n + e["count"]), F.col("words"), F.col("size"))
    shares = materialize(counts.join(langs, "lang").select("lang", "term", known.alias("entries"), in_all.alias("in_all"), F.col("sources.absent").alias("absent")), "shares")

    sums = shares.select("lang", "absent", "entries").mapInArrow(distances, "lang string, a long, b long, value long").groupBy(
        "lang", "a", "b").agg(F.sum("value").alias("value"))
    one, other = groups.select("lang", "source", F.col("place").alias("a")), groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = one.join(other, "lang").where("a <> b").join(sums, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", zero).alias("value"))
    above = shares.select("lang", "term", "in_all", F.explode("entries").alias("e")).where("e.share > in_all").select(
        "lang", "e.source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("e.share") - F.col("in_all")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(above.withColumn("rank", rank).where(F.col("rank") <= most))
