"""SimHash near-duplicates through a Gray-order hierarchical index.

A document's fingerprint holds, bit by bit, the majority of its shingle hashes.  Two
fingerprints within ``most`` bits agree on at least ``blocks - most`` of any ``blocks``
blocks, so each is sent once for every such choice of blocks, under their bits.  In each
task the fingerprints of a key are sorted by Gray rank, where neighbours share most bits.
Runs of them form the nodes of a tree that keeps the bits all members have in common.
Pairs of nodes are compared from the top: if the shared bits already differ too often
the whole pair is dropped, if they can't differ enough it is linked whole, and if both
sides are in one group already nothing is left to find.

Only distinct fingerprints are compared and only a spanning forest leaves a task, so large
groups of copies cost one row and large groups of near copies one link per member.

Defined results: a null or wordless text has fingerprint 0 and is linked like any other;
a component is named by its smallest document id, nulls ignored.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.llm.components import components
from rankfold.session import materialize

SEED = 42
FAN = 16
#: Pairs of nodes that a task compares at once.
AT_ONCE = 1 << 18


def fingerprint_text(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    width = min(shingle, len(words))
    spans = zip((ends - sizes)[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in spans])
    ones = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(digests) // 8).view(">i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The 64-bit fingerprint of whole texts, as a signed long."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(t.as_py(), shingle) for t in texts], pa.int64())

    return F.arrow_udf(fingerprints, "long")(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Forest:
    """Groups of row numbers, each named by its smallest."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            if (x == y).all():
                return
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root != (up := self.root[self.root])).any():
                self.root = up


def tree(keys: np.ndarray, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of (first row of each node, bits set in all its codes, bits set in any), leaves first.

    Nodes join up to ``FAN`` nodes of one key; the last level has one node for each key.
    """
    levels = [(np.arange(len(codes) + 1), codes, codes)]
    while True:
        first, every, some = levels[-1]
        own = keys[first[:-1]]
        new_key = np.r_[True, own[1:] != own[:-1]]
        if new_key.all():
            return levels
        since = np.arange(len(own)) - np.maximum.accumulate(np.where(new_key, np.arange(len(own)), 0))
        heads = np.flatnonzero(since % FAN == 0)
        levels.append((np.r_[first[heads], len(codes)], np.bitwise_and.reduceat(every, heads), np.bitwise_or.reduceat(some, heads)))


def near(keys: np.ndarray, codes: np.ndarray, most: int) -> np.ndarray:
    """For each row the first row of its group: codes of one key linked at ``most`` bits or fewer.

    Rows must be sorted by key and Gray rank.
    """
    levels, forest = tree(keys, codes), Forest(len(codes))
    top = np.arange(len(levels[-1][1]))
    work = [(len(levels) - 1, top, top)]
    while work:
        level, a, b = work.pop()
        if len(a) > AT_ONCE:
            work += [(level, a[AT_ONCE:], b[AT_ONCE:])]
            a, b = a[:AT_ONCE], b[:AT_ONCE]
        first, every, some = levels[level]
        sure = np.bitwise_count(every[a] & ~some[b] | every[b] & ~some[a])
        a, b = a[sure <= most], b[sure <= most]
        if not level:
            forest.link(a, b)
            continue
        low, high = np.minimum.reduceat(forest.root, first[:-1]), np.maximum.reduceat(forest.root, first[:-1])
        apart = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        a, b = a[apart], b[apart]
        whole = np.bitwise_count((some[a] | some[b]) & ~(every[a] & every[b])) <= most
        for nodes in (a[whole], b[whole]):
            size = first[nodes + 1] - first[nodes]
            rows = np.repeat(first[nodes] - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
            forest.link(rows, np.repeat(first[nodes], size))
        forest.link(first[a[whole]], first[b[whole]])
        a, b = a[~whole], b[~whole]
        below = np.searchsorted(levels[level - 1][0], first)
        for i, j in itertools.product(range(FAN), repeat=2):
            x, y = below[a] + i, below[b] + j
            ok = (x < below[a + 1]) & (y < below[b + 1]) & ((a != b) | (x <= y if level > 1 else x < y))
            if ok.any():
                work.append((level - 1, x[ok], y[ok]))
    return forest.root


def links(codes: DataFrame, most: int, blocks: int) -> DataFrame:
    """Edges ``a, b`` that connect all distinct ``code`` values within ``most`` bits of each other."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in chosen) for chosen in itertools.combinations(range(blocks), blocks - most)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = codes.select("code", F.posexplode(F.array(*(F.col("code").bitwiseAND(F.lit(m)) for m in signed))).alias("choice", "bits"))

    def spanning(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if some := [b for b in batches if b.num_rows]:
            rows = pa.Table.from_batches(some)
            code, choice, bits = (rows[c].to_numpy().astype(np.uint64) for c in ("code", "choice", "bits"))
            order = np.lexsort((gray_rank(code), bits, choice))
            code, choice, bits = code[order], choice[order], bits[order]
            changes = (choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])
            root = near(np.r_[0, np.cumsum(changes)], code, most)
            linked = root != np.arange(len(root))
            a, b = code[linked].astype(np.int64), code[root[linked]].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return keyed.repartition("choice", "bits").mapInArrow(spanning, "a long, b long")


def grouped(docs: DataFrame, shingle: int, most: int, blocks: int = 6) -> DataFrame:
    """``doc_id, k, code, component_id, root`` of every row of ``docs``; ``k`` is a hash of its text."""
    marked = docs.select("doc_id", F.xxhash64("text").alias("k"), fingerprint(F.col("text"), shingle).alias("code"))
    marked = materialize(marked, "fingerprints")
    codes = marked.groupBy("code").agg(F.min("doc_id").alias("least"))
    roots = components(links(codes, most, blocks)).withColumnRenamed("node", "code")
    named = materialize(codes.join(roots, "code", "left").select("code", "least", F.coalesce("root", "code").alias("root")), "groups")
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(named.join(least, "root").select("code", "root", "component_id"), "code")


def near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``."""
    return grouped(docs, shingle, most).select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """The row of ``docs`` with the smallest id from each group of near-duplicates."""
    first = grouped(docs, shingle, most).groupBy("root").agg(F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "k")).alias("first"))
    first = first.select(F.col("first.doc_id").alias("first_id"), F.col("first.k").alias("first_k"))
    kept = docs.withColumn("k", F.xxhash64("text")).join(first, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("k") == F.col("first_k")), "left_semi")
    return kept.dropDuplicates(["doc_id", "k"]).select(*docs.columns)
