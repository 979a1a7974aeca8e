"""Passages that occur more than once, found exactly with sharded suffix arrays.

A window is a string of ``length`` bytes.  Its *anchor* is the smallest of all short
strings inside it, by hash, so equal windows have equal anchors wherever they stand.
Anchors are counted first; a window whose anchor occurs once cannot repeat.  For the rest,
the stretch of text whose windows share an anchor goes to the shard of that anchor, where
all its possible twins meet.  Each shard sorts its suffixes and takes the permuted common
prefixes: a window repeats if its suffix shares ``length`` bytes or more with a neighbour.

Equal stretches are pooled before they are sorted, and two copies stand for any number.

The stretches of a very common anchor are dealt among several shards.  What repeats often is
found in each of them.  Every window that a shard holds only once is then looked up, by its
hash, among those of the anchor's other shards.

Defined results: a null text is empty; texts shorter than ``length`` keep every byte.
Bytes left over are decoded as UTF-8, and characters cut in half are dropped.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfold.llm.runs import whole_groups
from rankfold.llm.suffixes import common_prefixes, suffix_array
from rankfold.session import materialize

#: Bytes of an anchor; bytes of stretches sorted together; windows hashed at once.
ANCHOR, SHARD, AT_ONCE = 32, 1 << 18, 1 << 16
#: Texts per shard of a common anchor.
MOST = 2000
#: Stands between stretches; no UTF-8 text holds it.
GAP = b"\xff"
_ODD = np.random.default_rng(7).integers(1 << 63, size=257, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
KEY = ("k1", "k2")
RANGES = "k1 long, k2 long, low long, high long, w1 long, w2 long"


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    size = AT_ONCE + 4096
    back = np.uint64(pow(int(_ODD[256]), -1, 1 << 64))
    return np.cumprod(np.full(size, _ODD[256])), np.cumprod(np.full(size, back))


def stretches(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last start of each run of windows that share an anchor."""
    found = []
    up, down = _powers()
    width = length - ANCHOR + 1
    for base in range(0, len(data) - length + 1, AT_ONCE):
        part = np.frombuffer(data, np.uint8, min(AT_ONCE + length - 1, len(data) - base), base)
        total = np.r_[np.uint64(0), np.cumsum(_ODD[part] * up[:len(part)])]
        hashes = (total[ANCHOR:] - total[:-ANCHOR]) * down[:len(part) - ANCHOR + 1]
        hashes ^= hashes >> np.uint64(31)
        hashes *= _ODD[0]
        place = np.uint64((1 << 17) - 1)
        low = hashes & ~place | np.arange(len(hashes), dtype=np.uint64)
        size = 1
        while size < width:
            step = min(size, width - size)
            low = np.minimum(low[:-step], low[step:])
            size += step
        at = (low & place).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        found.append((hashes[at[first]].view(np.int64), first + base, np.r_[first[1:], len(at)] - 1 + base))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 3


def anchors(docs: DataFrame, length: int) -> DataFrame:
    """``anchor, k1, times``: the anchors of each text and how often it has them.

    A task reads two copies of a text and passes over any others.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            rows = []
            for text, key in zip(batch["text"], batch["k1"].to_pylist()):
                seen[key] += 1
                if seen[key] > 2:
                    continue
                anchor, times = np.unique(stretches((text.as_py() or "").encode(), length)[0], return_counts=True)
                rows.append((anchor, np.full(len(anchor), key), np.minimum(times, 2)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names=["anchor", "k1", "times"])

    return docs.select("text", "k1").mapInArrow(find, "anchor long, k1 long, times long")


def candidates(docs: DataFrame, repeated: DataFrame, length: int) -> DataFrame:
    """Stretches of ``docs`` whose anchors are among those ``repeated (k1, anchors, common)``, equal ones of a text pooled.

    ``common`` holds anchors with the number of shards they are dealt among.  ``shard`` is 0
    for all others.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            rows = []
            for text, anchor, common, *key in zip(*(batch[c] for c in ("text", "anchors", "common", *KEY))):
                key = [k.as_py() for k in key]
                seen[*key] += 1
                if seen[*key] > 2:
                    continue
                shards = {c["anchor"]: 1 + key[0] % c["shards"] for c in common.as_py()}
                data = text.as_py().encode()
                hashes, first, last = stretches(data, length)
                pooled = defaultdict(list)
                for n in np.flatnonzero(np.isin(hashes, anchor.values.to_numpy())):
                    pooled[hashes[n], data[first[n]:last[n] + length]].append(first[n])
                rows += [(h, shards.get(h, 0), part, starts, *key) for (h, part), starts in pooled.items()]
                if len(rows) > 20_000:
                    yield _stretch_rows(rows)
                    rows = []
            if rows:
                yield _stretch_rows(rows)

    return docs.join(repeated, "k1").select("text", "anchors", "common", *KEY).mapInArrow(
        cut, "anchor long, shard long, part binary, starts array<int>, k1 long, k2 long")


def _stretch_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["anchor", "shard", "part", "starts", *KEY])


def repeated_windows(parts: list[bytes], copies: list[int], length: int) -> list[np.ndarray]:
    """For each of the distinct ``parts``: which windows occur more than once."""
    pieces, start, at = [], [], 0
    for part, times in zip(parts, copies):
        start.append(at)
        pieces += [part, GAP] * min(times, 2)
        at += (len(part) + 1) * min(times, 2)
    text = np.frombuffer(b"".join(pieces), np.uint8)
    before, common = common_prefixes(text, suffix_array(text), length)
    same = common >= length
    again = same.copy()
    again[before[same]] = True
    return [again[s:s + len(p) - length + 1] for s, p in zip(start, parts)]


def window_hash(window: bytes) -> tuple[int, int]:
    digest = xxhash.xxh3_128_digest(window)
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def match(parts: DataFrame, length: int) -> DataFrame:
    """``k1, k2, low, high, w1, w2``: byte ranges that repeated windows cover.

    Shards of common anchors also return their different windows with the hashes ``w1`` and
    ``w2``: those found once with their place, those found more often with null keys.
    """

    def compare(shard: list[tuple], dealt: bool) -> pa.RecordBatch:
        pooled = defaultdict(list)
        for part, *where in shard:
            pooled[part].append(where)
        windows = repeated_windows(list(pooled), [sum(len(starts) for starts, *_ in rows) for rows in pooled.values()], length)
        out, often = [], set()
        for again, (part, rows) in zip(windows, pooled.items()):
            edges = np.flatnonzero(np.diff(np.r_[False, again, False].astype(np.int8)))
            for low, high in edges.reshape(-1, 2).tolist():
                out += [(*key, s + low, s + high + length - 1, None, None) for starts, *key in rows for s in starts]
            if dealt:
                often |= {part[i:i + length] for i in np.flatnonzero(again).tolist()}
                (start, *_), *key = rows[0]
                out += [(*key, start + i, start + i + length, *window_hash(part[i:i + length])) for i in np.flatnonzero(~again).tolist()]
        out += [(None, None, None, None, *window_hash(w)) for w in often]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*out)) or [()] * 6], names=[*KEY, "low", "high", "w1", "w2"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "anchor", "shard"):
            shard, size = [], 0
            columns = [table[c] for c in ("part", "starts", *KEY)]
            for low, high in zip(bounds[:-1], bounds[1:]):
                group = list(zip(*(c.slice(low, high - low).to_pylist() for c in columns)))
                if table["shard"][low].as_py():
                    yield compare(group, True)
                elif high - low > 1 or len(group[0][1]) > 1:
                    shard += group
                    size += sum(len(row[0]) for row in group)
                    if size > SHARD:
                        yield compare(shard, False)
                        shard, size = [], 0
            if shard:
                yield compare(shard, False)

    return parts.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard").mapInArrow(sort, RANGES)


def settle(found: DataFrame) -> DataFrame:
    """The ranges of ``match``, with those of windows that other shards hold too."""
    same = Window.partitionBy("w1", "w2")
    across = found.where("w1 is not null").withColumn("shards", F.count("*").over(same)).where("shards > 1 and k1 is not null")
    return found.where("w1 is null").unionByName(across.drop("shards")).select(*KEY, "low", "high")


def cut(text: Column, ranges: Column) -> Column:
    """A struct of what is left of ``text`` without the byte ``ranges``, and what was removed."""

    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.to_pylist(), ranges.to_pylist()):
            data, kept, at, spans, removed = (text or "").encode(), [], 0, 0, 0
            end = -1
            for r in sorted(found or [], key=lambda r: r["low"]):
                if r["low"] > end:
                    kept.append(data[at:r["low"]])
                    spans += 1
                    removed -= r["low"]
                    end = r["high"]
                    removed += end
                elif r["high"] > end:
                    removed += r["high"] - end
                    end = r["high"]
                at = end
            left = b"".join([*kept, data[at:]])
            rows.append((len(data), removed, spans, hashlib.sha256(left).hexdigest(), left.decode(errors="ignore") if spans else text))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)],
                                          names=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return F.arrow_udf(remove, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")(text, ranges)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with ``repeats``: the struct that ``cut`` returns, for windows of ``length`` bytes."""
    keys = (F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"))
    texts = docs.where(F.octet_length("text") >= length).select("text", *keys)
    found = materialize(anchors(texts, length), "anchors")
    often = found.groupBy("anchor").agg(F.sum("times").alias("times"), F.ceil(F.count("*") / MOST).alias("shards")).where("times > 1")
    common = F.when(F.col("shards") > 1, F.struct("anchor", "shards"))
    repeated = found.join(often, "anchor").groupBy("k1").agg(F.collect_set("anchor").alias("anchors"), F.collect_set(common).alias("common"))
    covered = settle(materialize(match(candidates(texts, repeated, length), length), "ranges"))
    ranges = covered.groupBy(*KEY).agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    ranges = ranges.select(*(F.col(k).alias(f"range_{k}") for k in KEY), "ranges")
    joined = docs.join(ranges, (keys[0] == F.col("range_k1")) & (keys[1] == F.col("range_k2")), "left")
    return joined.select(*docs.columns, cut(F.col("text"), F.col("ranges")).alias("repeats"))
