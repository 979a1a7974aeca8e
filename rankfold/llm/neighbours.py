"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest known neighbours.  Random hyperplanes sort
vectors into small buckets that give the first lists; a bucket that is too large is split
by further hyperplanes until it fits.  Then each round compares the neighbours of every
vector with each other, since a neighbour's neighbour is likely one too, and keeps what
improves a list, until no list gains a link.  Edges at or above the threshold stay.  So do
ties, which hold together what is linked within a bucket when the lists are too short to.

A list that ends above the threshold is saturated: there may be more links than it holds.
Such lists are enlarged to the whole component of their vector, in tiles of bounded size,
so links are counted exactly within components and never written out as pairs.

An audit compares sampled vectors with all others.  While too few of their true links are
found, new hyperplanes and further rounds are added; if that doesn't help, it is an error.

Defined results: vectors that are null, zero, or hold null or non-finite numbers link with
nothing.  Vectors of different lengths never link.  Identical vectors are compared once and
counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfold.llm.components import components
from rankfold.llm.runs import whole_groups
from rankfold.session import materialize

#: Neighbours in a list; vectors compared at once; hyperplanes that split a bucket at most.
LIST, TILE, DEPTH = 10, 512, 48
#: Vectors audited at first and at most, and how many of them should have links.
AUDITED, MOST_AUDITED, ENOUGH = 256, 4096, 100
#: Share of pairs at the threshold that may miss each other in all hyperplane tables.
MISSED = 0.002
EDGES = "a long, b long, near double, tie boolean"


def units(table: pa.Table) -> np.ndarray:
    """Unit vectors of the column ``v``, all of one length."""
    column = table["v"].combine_chunks()
    rows = column.flatten().to_numpy().reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Table]]:
    """The rows of ``batch`` by length of their vectors."""
    sizes = batch["size"].to_numpy()
    for size in np.unique(sizes):
        yield int(size), pa.Table.from_batches([batch]).filter(pa.array(sizes == size))


def _edges(a: np.ndarray, b: np.ndarray, near: np.ndarray, tie: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(near), pa.array(tie)], names=["a", "b", "near", "tie"])


def lowest_linked(linked: np.ndarray) -> np.ndarray:
    """The lowest position that each row of a symmetric link matrix is connected with."""
    low = np.arange(len(linked))
    rows = np.flatnonzero(linked.any(1))
    linked = linked[np.ix_(rows, rows)]
    while len(rows):
        new = np.minimum(low[rows], np.where(linked, low[rows], len(low)).min(1))
        if (new == low[rows]).all():
            break
        low[rows] = new
    return low


def nearest_within(least: float, *keys: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares all vectors of each group and returns each one's nearest, and ties between those connected by links."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, *keys):
            ids, found = table["node"].to_numpy(), []
            for low, high in zip(bounds[:-1], bounds[1:]):
                if high - low > 1:
                    rows, own = units(table.slice(low, high - low)), ids[low:high]
                    near = rows @ rows.T
                    near[own[:, None] == own] = -2
                    k = min(LIST, high - low - 1)
                    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                    value = np.take_along_axis(near, best, 1).ravel()
                    ok = value > 0
                    found.append((np.repeat(own, k)[ok], own[best.ravel()][ok], value[ok], np.zeros(ok.sum(), bool)))
                    root = lowest_linked(near >= least)
                    tied = root != np.arange(len(own))
                    found.append((own[tied], own[root[tied]], np.ones(tied.sum()), np.ones(tied.sum(), bool)))
            if found:
                yield _edges(*map(np.concatenate, zip(*found)))

    return compare


def tables_for(bits: int, least: float) -> int:
    """Hyperplane tables after which all but ``MISSED`` of the pairs at the threshold have shared a bucket."""
    together = (1 - np.arccos(min(least, 1.0)) / np.pi) ** bits
    return 1 if together == 1 else int(np.ceil(np.log(MISSED) / np.log1p(-together)))


def sides(rows: np.ndarray, seed: int, table: int) -> np.ndarray:
    """The sides of ``DEPTH`` random hyperplanes on which each vector lies, the first in the highest bit."""
    planes = np.random.default_rng([seed, table, rows.shape[1]]).normal(size=(rows.shape[1], DEPTH))
    return (rows @ planes > 0) @ (1 << np.arange(DEPTH)[::-1])


def bucket(side: np.ndarray, table: int, depth: int | np.ndarray) -> np.ndarray:
    """Key of the vectors that agree on the first ``depth`` hyperplanes of a table."""
    return (table << DEPTH + 1) + (1 << depth) + (side >> DEPTH - depth)


def crowded(vectors: DataFrame, bits: int, tables: int, seed: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length of vectors: sorted keys of the buckets with more than ``TILE`` vectors at any depth, and their counts."""
    large: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    low, high = bits, bits + 1
    while low <= DEPTH:

        def count(batches: Iterator[pa.RecordBatch], low: int = low, high: int = high) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for size, part in by_size(batch):
                    rows = units(part)
                    for table in range(tables):
                        side = sides(rows, seed, table)
                        if low > bits:
                            side = side[np.isin(bucket(side, table, low - 1), large[size][0])] if size in large else side[:0]
                        for depth in range(low, high):
                            keys, n = np.unique(bucket(side, table, depth), return_counts=True)
                            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), size)), pa.array(keys), pa.array(n)], names=["size", "key", "n"])

        found = vectors.select("size", "v").mapInArrow(count, "size long, key long, n long").groupBy("size", "key").agg(F.sum("n").alias("n")).where(F.col("n") > TILE).toArrow()
        if not found.num_rows:
            break
        size, key, n = (found[c].to_numpy() for c in ("size", "key", "n"))
        for s in np.unique(size).tolist():
            keys, counts = (np.concatenate([old, new[size == s]]) for old, new in zip(large.get(s, (key[:0], n[:0])), (key, n)))
            order = np.argsort(keys)
            large[s] = keys[order], counts[order]
        low, high = high, min(high + 8, DEPTH + 1)
    return large


def seeds(vectors: DataFrame, bits: int, seed: int, least: float) -> DataFrame:
    """First neighbours: vectors on the same side of ``bits`` random hyperplanes or more, for several sets of them.

    Vectors that no hyperplane parts are nearly the same; a crowd of them is dealt into
    parts, anew for each set.
    """
    tables = tables_for(bits, least)
    large = crowded(vectors, bits, tables, seed)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, part in by_size(batch):
                rows, (full, counts) = units(part), large.get(size, (np.zeros(0, np.int64),) * 2)
                columns = part.select(["node", "v"]).combine_chunks().to_batches()[0].columns
                for table in range(tables):
                    side = sides(rows, seed, table)
                    depth, parts = np.full(len(side), bits), np.ones(len(side), np.int64)
                    split = np.flatnonzero(np.isin(bucket(side, table, depth), full))
                    while len(split):
                        last = split[depth[split] == DEPTH]
                        parts[last] = -(-counts[np.searchsorted(full, bucket(side[last], table, DEPTH))] // TILE)
                        split = split[depth[split] < DEPTH]
                        depth[split] += 1
                        split = split[np.isin(bucket(side[split], table, depth[split]), full)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(side), size)), pa.array(bucket(side, table, depth)), pa.array(parts), *columns],
                                                     names=["size", "key", "parts", "node", "v"])

    keyed = vectors.select("node", "size", "v").mapInArrow(keys, "size long, key long, parts long, node long, v array<double>")
    dealt = keyed.withColumn("part", F.pmod(F.xxhash64("node", "key", F.lit(seed)), F.col("parts"))).drop("parts")
    group = ["size", "key", "part"]
    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(nearest_within(least, *group), EDGES)


def best(edges: DataFrame) -> DataFrame:
    """The ``LIST`` nearest neighbours of each vector."""
    order = Window.partitionBy("a").orderBy(F.desc("near"), "b")
    return edges.groupBy("a", "b").agg(F.max("near").alias("near")).withColumn("n", F.row_number().over(order)).where(F.col("n") <= LIST).drop("n")


def refine(lists: DataFrame, vectors: DataFrame, turn: int, least: float) -> DataFrame:
    """One round: everything next to a vector, in either direction, is compared with each other.

    A vector in very many lists gets its neighbours dealt into groups anew each round.
    """
    around = lists.select(F.col("a").alias("middle"), F.col("b").alias("node")).union(lists.select("b", "a")).distinct()
    crowd = around.groupBy("middle").agg(F.ceil(F.count("*") / (4 * LIST)).alias("parts"))
    dealt = around.join(crowd, "middle").withColumn("part", F.pmod(F.xxhash64("node", F.lit(turn)), F.col("parts")))
    joined = dealt.join(vectors, "node").select("middle", "part", "node", "v")
    found = joined.repartition("middle", "part").sortWithinPartitions("middle", "part").mapInArrow(nearest_within(least, "middle", "part"), EDGES)
    return best(lists.unionByName(found.where("not tie").drop("tie")))


def count_links(members: DataFrame, least: float) -> DataFrame:
    """``node, links, different``: how many in its component each vector links with, itself included.

    ``links`` counts copies, ``different`` counts equal vectors once.

    ``members``: root, node, v, copies.  Components are cut into tiles; every two tiles of
    a component meet in one group, whose vectors are compared and counted, not paired.
    """
    tiles = members.groupBy("root").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    placed = members.join(tiles, "root").withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).select(
        "root", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "tile", "node", "v", "copies")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "root", "i", "j"):
            rows, copies = units(table), table["copies"].to_numpy()
            tile, i, j = (table[c].to_numpy() for c in ("tile", "i", "j"))
            copies = np.stack([copies, np.ones_like(copies)], 1)
            links = np.zeros((len(rows), 2), np.int64)
            for start, end in zip(bounds[:-1], bounds[1:]):
                middle = start + np.count_nonzero(tile[start:end] == i[start])
                left, right = slice(start, middle), slice(start if i[start] == j[start] else middle, end)
                near = rows[left] @ rows[right].T >= least
                links[left] += near @ copies[right]
                if i[start] != j[start]:
                    links[right] += near.T @ copies[left]
            yield pa.RecordBatch.from_arrays([table["node"].combine_chunks(), *map(pa.array, links.T.copy())], names=["node", "links", "different"])

    counted = met.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j", "tile").mapInArrow(count, "node long, links long, different long")
    return counted.groupBy("node").agg(F.sum("links").alias("links"), F.sum("different").alias("different"))


def audit(vectors: DataFrame, counted: DataFrame, least: float) -> float | None:
    """The mean share of its true links to different vectors that a vector with links has found.

    Vectors are sampled by hash, more of them while too few have links.  If links are so
    rare that ``MOST_AUDITED`` vectors are not enough, the result is null.
    """
    total, asked = vectors.count(), AUDITED
    while True:
        queries = vectors.orderBy(F.xxhash64("node"), "node").limit(asked).select("node", "size", "v").toArrow()
        wanted = {size: part for batch in queries.combine_chunks().to_batches() for size, part in by_size(batch)}

        def compare(batches: Iterator[pa.RecordBatch], wanted: dict[int, pa.Table] = wanted) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for size, part in by_size(batch):
                    if size in wanted:
                        rows, ask = units(part), units(wanted[size])
                        true = np.concatenate([np.count_nonzero(ask[k:k + TILE] @ rows.T >= least, axis=1) for k in range(0, len(ask), TILE)])
                        yield pa.RecordBatch.from_arrays([wanted[size]["node"].combine_chunks(), pa.array(true)], names=["node", "others"])

        true = vectors.select("size", "v").mapInArrow(compare, "node long, others long").groupBy("node").agg((F.sum("others") - 1).alias("others")).where("others > 0")
        linked, share = true.join(counted, "node", "left").agg(
            F.count("*"), F.avg(F.least(F.lit(1.0), (F.coalesce("different", F.lit(1)) - 1) / F.col("others")))).first()
        if asked >= total:
            return share if linked else 1.0
        if linked >= ENOUGH:
            return share
        if asked >= MOST_AUDITED:
            return None
        asked *= 4


def found_again(fresh: DataFrame, members: DataFrame, least: float) -> float:
    """The share of links in ``fresh``, found by other hyperplanes, that lie within known components."""
    links = fresh.where((F.col("near") >= least) & ~F.col("tie")).select("a", "b").distinct()
    ends = links.join(members.toDF("a", "root_a"), "a", "left").join(members.toDF("b", "root_b"), "b", "left")
    share = ends.groupBy("a").agg(F.avg(F.coalesce(F.col("root_a") == F.col("root_b"), F.lit(False)).cast("int")).alias("share")).agg(F.avg("share")).first()[0]
    return 1.0 if share is None else share


def near_duplicates(embeddings: DataFrame, least: float = 0.95, recall: float = 0.98, attempts: int = 4) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``embeddings (vec_id, embedding)``."""
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    sound = F.size("v") > 0
    sound &= F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(F.coalesce(x, F.lit(0.0))))
    sound &= F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("v", F.when(F.coalesce(sound, F.lit(False)), F.col("v")))
    vectors = materialize(rows.where("v is not null").groupBy("v").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
                          .select(F.monotonically_increasing_id().alias("node"), F.size("v").alias("size"), "v", "copies", "least"), "vectors")
    bits = max(1, int(vectors.count() / 200).bit_length())
    lists, ties, turn = None, None, 0
    for attempt in range(attempts):
        fresh = materialize(seeds(vectors, bits, attempt, least), "seeds")
        tied, near = fresh.where("tie").select("a", "b"), fresh.where("not tie").drop("tie")
        ties = tied if ties is None else ties.unionByName(tied)
        lists = materialize(best(near if lists is None else lists.unionByName(near)), "lists")
        before, links = -1, lists.where(F.col("near") >= least).count()
        while links > before:
            lists = materialize(refine(lists, vectors.select("node", "v"), turn, least), "lists")
            before, links, turn = links, lists.where(F.col("near") >= least).count(), turn + 1
        roots = components(lists.where(F.col("near") >= least).select("a", "b").unionByName(ties))
        members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
        members = materialize(members, "members")
        counted = materialize(count_links(members.join(vectors, "node").select("root", "node", "v", "copies"), least), "links")
        share = audit(vectors, counted, least)
        if share is None:
            share = found_again(seeds(vectors, bits, attempts + attempt, least), members, least)
        if share >= recall:
            break
    else:
        raise RuntimeError(f"only {share:.3f} of the links were found after {attempts} attempts; {recall} are wanted")
    found = vectors.join(members, "node", "left").join(counted, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = found.groupBy("root").agg(F.min("least").alias("component_id"))
    found = found.join(named, "root").select("v", (F.coalesce("links", "copies") - 1).alias("n_links"), "component_id")
    return rows.join(found, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
