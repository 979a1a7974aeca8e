"""Cross-tokenizer alignment: which tokens of two tokenizers cover the same bytes.

Both encode the same bytes, a space and the text.  Offsets where a token of each ends are
*shared cuts*.  They are found by divide and conquer: look for a shared cut near the middle of
an interval, by bisection, then do the same on both sides of it.  An interval without one
becomes a group of tokens that only correspond as a whole.  All intervals of a batch of texts
are halved together, so the work is done on arrays.

Two tokens can only end together if the shorter one ends the longer one.  The vocabularies
therefore bound the number of different links (some 300,000 for two common ones), whatever the
corpus, and a table of their counts can be sent to every task.

Defined results: null and empty texts, and texts whose bytes a tokenizer doesn't reproduce (one
that writes spaces as another character, say), have no tokens and no groups.  Strings of special
tokens are plain text.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rankfold.llm.bpe import by_size, return_memory
from rankfold.session import materialize

#: How a text is split into words before the byte-level merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"


class Tokenizers:
    """A byte-level BPE (ranks file) and a BPE with byte fallback (model file)."""

    def __init__(self, ranks: str, model: str):
        with open(ranks, "rb") as lines:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
        self.second = SentencePieceProcessor(model_file=model)
        a = [b""] * (max(known.values()) + 1)
        for token, rank in known.items():
            a[rank] = token
        n = self.second.get_piece_size()
        b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else b"" if self.second.is_control(i) else p.replace("▁", " ").encode()
             for i, p in enumerate(map(self.second.id_to_piece, range(n)))]
        self.bytes = pa.array(a, pa.binary()), pa.array(b, pa.binary())
        self.lengths = tuple(np.fromiter(map(len, tokens), np.int64, len(tokens)) for tokens in (a, b))
        self.width = len(b)

    @property
    def links(self) -> np.ndarray:
        """Sorted codes (``a * width + b``) of all pairs of tokens in which one ends the other."""
        a, b = ({token: i for i, token in enumerate(tokens.to_pylist()) if token} for tokens in self.bytes)
        ends = lambda tokens, others: ((i, others[t[k:]]) for t, i in tokens.items() for k in range(len(t)) if t[k:] in others)
        return np.array(sorted({i * self.width + j for i, j in ends(a, b)} | {i * self.width + j for j, i in ends(b, a)}), np.int64)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both tokenizers for the tokens of each text, and where each text's end.

        A text has none if the bytes of either tokenizer aren't those of a space and the text.
        """
        whole = [" " + text if text else "" for text in texts]
        ids = [[self.first.encode_to_numpy(text, disallowed_special=()) for text in whole],
               [np.array(found, np.int32) for found in self.second.encode(texts, num_threads=1)]]
        exact = np.ones(len(texts), bool)
        for found, tokens in zip(ids, self.bytes):
            written = tokens.take(pa.array(np.concatenate([*found, np.array([], np.int32)]).astype(np.int32)))
            starts = np.frombuffer(written.buffers()[1], np.int32)[np.cumsum([0, *map(len, found)])]
            data = written.buffers()[2].to_pybytes() if len(written) else b""
            exact &= [data[i:j] == text.encode() for i, j, text in zip(starts[:-1], starts[1:], whole)]
        kept = [[i if e else i[:0] for i, e in zip(found, exact)] for found in ids]
        return [(np.concatenate([*found, np.array([], np.int32)]).astype(np.int64), np.cumsum([*map(len, found)], dtype=np.int64)) for found in kept]


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Has Spark hand Python ``rows`` rows at a time for the jobs within: token lists are several times as large as their texts."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@lru_cache(maxsize=1)
def tokenizers(ranks: str, model: str) -> Tokenizers:
    return Tokenizers(ranks, model)


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of the offsets that ``b`` holds too; both are sorted and end alike."""
    found = [np.array([len(a) - 1])] if len(a) else []
    low, high = np.array([0]), np.array([len(a) - 1])
    while True:
        open_ = low < high
        low, high = low[open_], high[open_]
        if not len(low):
            return np.sort(np.concatenate(found)) if found else np.array([], np.int64)
        cut = np.full(len(low), -1)
        searching, step = np.arange(len(low)), 0
        while len(searching):
            for side in (1, -1) if step else (1,):
                at = (low[searching] + high[searching]) // 2 + side * step
                inside = (at >= low[searching]) & (at < high[searching]) & (cut[searching] < 0)
                where, at = searching[inside], at[inside]
                same = b[np.searchsorted(b, a[at])] == a[at]
                cut[where[same]] = at[same]
            step += 1
            searching = searching[(cut[searching] < 0) & (step <= (high[searching] - low[searching] + 1) // 2)]
        split = cut >= 0
        found.append(cut[split])
        low, high = np.r_[low[split], cut[split] + 1], np.r_[cut[split], high[split]]


def lists(flat: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(flat, pa.int32()))


def align(known: Tokenizers, texts: pa.Array) -> pa.StructArray:
    """Token ids of each text, and how many tokens of each kind every group has."""
    ids, rows = zip(*known.encode(texts.fill_null("").to_pylist()))
    a, b = (np.cumsum(lengths[i]) for lengths, i in zip(known.lengths, ids))
    cuts = shared_cuts(a, b)
    ends = cuts + 1, np.searchsorted(b, a[cuts]) + 1
    row = np.searchsorted(cuts, rows[0])
    groups = [lists(np.diff(e, prepend=0), row) for e in ends]
    return pa.StructArray.from_arrays([*map(lists, ids, rows), *groups], names=["a_ids", "b_ids", "a_sizes", "b_sizes"])


def alignments(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """``docs (doc_id, text)`` as ``doc_id, a_ids, b_ids, a_sizes, b_sizes``, written as a table.

    Group ``k`` holds the next ``a_sizes[k]`` tokens of the first tokenizer and ``b_sizes[k]`` of the second.
    """
    files = share(docs, ranks, model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Tokenizers(*map(SparkFiles.get, files))
        for texts in batches:
            for part in by_size(texts, 1 << 20):
                yield align(known, part)
        del known
        return_memory()

    with small_batches(docs.sparkSession):
        return materialize(docs.select("doc_id", F.arrow_udf(run, SCHEMA)("text").alias("t")).select("doc_id", "t.*"), "alignments")


def share(docs: DataFrame, *paths: str) -> tuple[str, ...]:
    """Ships files to all executors; returns the names they find them by."""
    for path in paths:
        docs.sparkSession.sparkContext.addFile(path)
    return tuple(map(os.path.basename, paths))


def in_parts(batches: Iterator[pa.RecordBatch], most: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of up to ``most`` tokens, or one longer row."""
    for batch in batches:
        ends, start = np.cumsum(batch["a_ids"].value_lengths().to_numpy(), dtype=np.int64), 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def last_tokens(batch: pa.RecordBatch, side: str) -> np.ndarray:
    """Where the last token of each group stands among all tokens of ``batch``."""
    return np.cumsum(batch[f"{side}_sizes"].flatten().to_numpy(), dtype=np.int64) - 1


def link_codes(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Code of the two tokens that end each group."""
    a, b = (batch[f"{side}_ids"].flatten().to_numpy()[last_tokens(batch, side)].astype(np.int64) for side in "ab")
    return a * width + b


def link_counts(aligned: DataFrame, ranks: str, model: str) -> DataFrame:
    """``a, b, count``: how often two tokens end together, over all documents."""
    known = tokenizers(ranks, model)
    width, codes = known.width, aligned.sparkSession.sparkContext.broadcast(known.links)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(codes.value), np.int64)
        for batch in in_parts(batches):
            total += np.bincount(np.searchsorted(codes.value, link_codes(batch, width)), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(codes.value[seen] // width), pa.array(codes.value[seen] % width), pa.array(total[seen])],
                                         names=["a", "b", "count"])

    found = aligned.select("a_ids", "b_ids", "a_sizes", "b_sizes").mapInArrow(count, "a long, b long, count long")
    with small_batches(aligned.sparkSession):
        return materialize(found.groupBy("a", "b").agg(F.sum("count").alias("count")), "links")


def group_digests(batch: pa.RecordBatch) -> list[str]:
    """SHA-256 of each row's groups, written ``a1,a2|b1;a3|b2``; empty without tokens."""
    parts, places, sizes = [], [], 0
    marks = {"a": (",", "|"), "b": (",", ";")}
    for side in "ab":
        ids = batch[f"{side}_ids"]
        flat = ids.flatten().to_numpy()
        closes = np.zeros(len(flat), np.int64)
        closes[last_tokens(batch, side)] = 1
        group = np.cumsum(closes) - closes
        parts.append((flat, closes, group))
        sizes = sizes + np.cumsum(ids.value_lengths().to_numpy(), dtype=np.int64)
    # tokens of a group stand together, those of the first tokenizer in front
    order = np.argsort(np.concatenate([2 * parts[0][2], 2 * parts[1][2] + 1]), kind="stable")
    written = []
    for (flat, closes, _), mark in zip(parts, marks.values()):
        names = np.arange(flat.max(initial=0) + 1).astype(str)
        words = pa.array([w + m for m in mark for w in names.tolist()])
        written.append(words.take(pa.array(closes * len(names) + flat)))
    joined = pa.concat_arrays(written).take(pa.array(order))
    offsets = np.frombuffer(joined.buffers()[1], np.int32)[:len(joined) + 1]
    data = memoryview(joined.buffers()[2] or b"")
    bounds = offsets[np.r_[0, sizes]]
    return [hashlib.sha256(data[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(bounds[:-1], bounds[1:])]


def measure(aligned: DataFrame, counts: DataFrame, ranks: str, model: str) -> DataFrame:
    """Sizes of each document's alignment, and how usual its links are.

    ``n_best`` counts links whose first token is the one (or one of those) that most often ends with the second.
    """
    known = tokenizers(ranks, model)
    width, codes = known.width, known.links
    rows = counts.toArrow()  # no more rows than there are codes
    total = np.zeros(len(codes), np.int64)
    total[np.searchsorted(codes, rows["a"].to_numpy() * width + rows["b"].to_numpy())] = rows["count"].to_numpy()
    best = np.zeros(width, np.int64)
    np.maximum.at(best, codes % width, total)
    table = aligned.sparkSession.sparkContext.broadcast((codes, total, total == best[codes % width]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            codes, total, best = table.value
            at = np.searchsorted(codes, link_codes(batch, width))
            groups = batch["a_sizes"].value_lengths().to_numpy().astype(np.int64)
            edges = np.r_[0, np.cumsum(groups)]
            within = lambda values: np.diff(np.r_[0, np.cumsum(values)][edges])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(batch[c].value_lengths().cast(pa.int64()) for c in ("a_ids", "b_ids", "a_sizes", "a_sizes")),
                 pa.array(within(best[at].astype(np.int64))), pa.array(within(total[at])), pa.array(group_digests(batch), pa.string())],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    found = aligned.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    with small_batches(aligned.sparkSession):
        return materialize(found, "alignment-sizes")
