"""Byte-pair encoding by a depth-first walk over a trie of distinct words.

A word's BPE encoding ends in one *last token*; what precedes that token is encoded
exactly as it would be on its own.  So every trie node needs only its last token: the
encoding of any prefix is read by stepping back token by token, and words that share a
prefix share its states.  The last token of a node is the one vocabulary entry that ends
there and that merges leave alone next to the last token before it.

A task keeps encoded words between batches, in two generations: when the newer one exceeds
``MAX_WORDS`` it becomes the older one, so words in use stay and others leave.

Defined results: a null or empty text has no tokens; text of any length is encoded whole.
"""

from __future__ import annotations

import ctypes
import gc
import itertools
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END = "</w>"
MAX_WORDS = 150_000
#: Bytes of text whose distinct words are encoded together.
TOGETHER = 1 << 21
#: Trie levels between states that are always worked out.
DEEP = 100
#: Text of these characters (no "<", no accents apart from their letters) needs no normalizer but lower case.
PLAIN = re.compile("[!-;=-~À-ÖØ-öø-ÿ]+")
PLAIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
#: The byte alphabet: bytes that don't print are written as the characters from 256 on.
BYTES = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}


class TrieEncoder:
    """Encodes words of one tokenizer file (BPE with an end-of-word suffix)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.ids = spec["model"]["vocab"]
        self.ranks = {tuple(m) if isinstance(m, list) else tuple(m.split(" ")): r
                      for r, m in enumerate(spec["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        #: Ids are kept as four bytes each, so that encodings join into an array at once.
        self.codes = {t: i.to_bytes(4, "little") for t, i in (self.ids | self.special).items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.whole = {t for t in self.ids if self.merge(t) == [t]}
        #: By the last three characters of a token: the lengths of all tokens with that ending, longest first.
        endings = defaultdict(set)
        for t in self.whole:
            body = t.removesuffix(END)
            if len(body) > 2:
                endings[body[-3:] + t[len(body):]].add(len(body))
        self.lengths = {e: (*sorted(n, reverse=True), 2, 1) for e, n in endings.items()}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, *parts: str) -> list[str]:
        """Plain BPE over the symbols of ``parts``: always the best-ranked pair, leftmost first."""
        text = "".join(parts)
        body = text.removesuffix(END)
        symbols = list(body)
        if body != text and symbols:
            symbols[-1] += END
        while len(symbols) > 1:
            ranks = [*map(self.ranks.get, itertools.pairwise(symbols), itertools.repeat(len(self.ranks)))]
            rank = min(ranks)
            if rank == len(self.ranks):
                break
            at = ranks.index(rank)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Token ids of each word, given in the tokenizer's byte alphabet.

        Sorted words are the leaves of their trie in depth-first order: what two
        neighbours share is the path they have in common, and its states stay.  A state
        is worked out when a node below it first asks for it.
        """
        whole, lengths, known, ranks, codes = self.whole, self.lengths, self.neighbours, self.ranks, self.codes
        states: list[str | None] = [""]

        def last_token(n: int, end: str = "") -> str:
            for length in lengths.get(word[max(n - 3, 0):n] + end, (2, 1)):
                if length > n:
                    continue
                token = word[n - length:n] + end
                if token in whole:
                    if length == n:
                        return token
                    before = states[n - length]
                    if before is None:
                        before = states[n - length] = last_token(n - length)
                    pair = (before, token)
                    fits = known.get(pair)
                    if fits is None:
                        fits = known[pair] = pair not in ranks and self.merge(*pair) == [*pair]
                    if fits:
                        return token
            raise ValueError(f"no token ends {word[:n]!r}")

        found, previous = {}, ""
        for word in sorted(words):
            size = len(word)
            shared = 0
            for a, b in zip(word, previous):
                if a != b:
                    break
                shared += 1
            del states[min(shared, size - 1) + 1:]
            states += [None] * (size - len(states))
            for n in range(DEEP, size, DEEP):  # so that a very long word does not nest calls as deep as it is long
                states[n] = states[n] or last_token(n)
            token = last_token(size, END)
            ids, at = codes[token], size - len(token) + len(END)
            while at:
                token = states[at] = states[at] or last_token(at)
                ids = codes[token] + ids
                at -= len(token)
            found[word] = ids
            previous = word
        return found

    def words(self, piece: str) -> list[str]:
        """The words and special tokens of a piece of text without white space."""
        if piece.isascii() and piece.isalpha():
            return [piece.lower()]
        if PLAIN.fullmatch(piece):
            found = PLAIN_WORDS.findall(piece.lower())
            return found if piece.isascii() else [w.encode().decode("latin-1").translate(BYTES) for w in found]
        found = []
        for part in self.special_pattern.split(piece) if self.special_pattern else [piece]:
            if part in self.special:
                found.append(part)
            elif part:
                clean = self.tokenizer.normalizer.normalize_str(part)
                found += [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(clean)]
        return found

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Token ids of distinct pieces of text without white space."""
        if len(self.neighbours) > MAX_WORDS:
            self.neighbours.clear()
        parts = {piece: self.words(piece) for piece in pieces}
        encoded = self.encode_words(set(itertools.chain.from_iterable(parts.values())).difference(self.special))
        encoded |= {w: self.codes[w] for w in self.special}
        return {piece: encoded[words[0]] if len(words) == 1 else b"".join(map(encoded.__getitem__, words))
                for piece, words in parts.items()}

    def look_up(self, pieces: list[str]) -> list[bytes]:
        """Token ids of each piece, known or new."""
        recent, older = self.recent, self.older
        gc.disable()  # the many new objects hold no cycles, and looking for some takes a third of the time
        try:
            missing = [p for p in pieces if p not in recent]
            recent |= {p: older[p] for p in missing if p in older}
            recent |= self.encode_pieces([p for p in missing if p not in older])
        finally:
            gc.enable()
        if len(recent) > MAX_WORDS:
            self.older, self.recent = recent, {}
        return [recent[p] for p in pieces]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text.  Only distinct pieces between white space are looked up."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = split.flatten().dictionary_encode()
        known = self.look_up(coded.dictionary.to_pylist())
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        flat = np.frombuffer(b"".join(known), "<i4")
        row = coded.indices.to_numpy()
        length = size[row]
        end = np.cumsum(length)
        ids = flat[np.repeat((np.cumsum(size) - size)[row] - (end - length), length) + np.arange(end[-1] if len(end) else 0)]
        ends = np.r_[0, end][split.offsets.to_numpy() - split.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    @cached_property
    def vocabulary(self) -> pa.Array:
        return pa.array([self.tokens.get(i, "") for i in range(max(self.tokens) + 1)])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each row, joined by spaces."""
        tokens = self.vocabulary.take(ids.flatten())
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), tokens), " ")
        return pc.if_else(ids.is_valid(), joined, pa.scalar(None, pa.string()))


def by_size(texts: pa.Array, most: int = TOGETHER) -> Iterator[pa.Array]:
    """Slices of up to ``most`` bytes, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def shared_file(spark: SparkSession, path: str) -> str:
    """Ships a tokenizer file to all executors; returns the name they find it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def in_task(file: str, work: Callable[[TrieEncoder, pa.Array], pa.Array], batches: Iterator[pa.Array], cut: bool = True) -> Iterator[pa.Array]:
    """``work`` on all batches of a task, with an encoder that lasts as long as the task.

    Workers live on and serve other stages, so they must not keep vocabulary and words.  With
    ``cut``, texts are handed on in slices: a slice, its ids and the words are in memory together.
    """
    known = TrieEncoder(SparkFiles.get(file))
    for batch in batches:
        for part in by_size(batch) if cut else [batch]:
            yield work(known, part)
    del known
    gc.collect()
    return_memory()


def return_memory() -> None:
    """Has the C library give freed memory back to the system, where it can."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def encode(text: Column, file: str) -> Column:
    """Token ids (``array<int>``) of whole texts, without special tokens around them."""

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_task(file, TrieEncoder.encode, texts)

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, file: str) -> Column:
    """The text of token ids: their vocabulary entries joined by spaces, special tokens included."""

    def run(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_task(file, TrieEncoder.decode, rows, cut=False)

    return F.arrow_udf(run, "string")(ids)


def round_trip(text: Column, file: str) -> Column:
    """A struct of the ``ids`` of whole texts and what they are ``decoded`` to.

    Does what ``encode`` and ``decode`` do, with one Python worker and tokenizer for both.
    """

    def both(known: TrieEncoder, texts: pa.Array) -> pa.Array:
        ids = known.encode(texts)
        return pa.StructArray.from_arrays([ids, known.decode(ids)], names=["ids", "decoded"])

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_task(file, both, texts)

    return F.arrow_udf(run, "ids array<int>, decoded string")(text)
