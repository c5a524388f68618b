"""Exact top-k search by inner product with a dual cover tree.

A cover tree is fitted on a bounded sample: every node has a centre, and its
children cover it with half its radius. All rows, queries and data alike, then
go to their nearest leaf, and each node gets the true radius of what lies below
it. No product of a query and a row from two nodes can exceed

    <q, r> + |q| radius(r) + |r| radius(q) + radius(q) radius(r)

for the centres q and r. Both trees are walked down together, and a pair of
nodes is dropped when that bound stays below the worst k-th score of its
queries, which the sample has shown to be reached already. Queries of
neighbouring leaves form groups, a row goes to every group that still needs its
leaf, and the products there are exact.

The bound drops clusters that point elsewhere. Vectors spread evenly in many
dimensions leave it nothing to drop; every row then meets every group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.llm.tables import materialise, read_table

#: Vectors the tree is fitted on at most. Every vector is searched, whatever the sample holds.
SAMPLE_ROWS = 4096
#: A node that covers no more sample vectors than this is a leaf.
LEAF_ROWS = 64
MAX_LEAVES = 256
#: Queries that are compared in one go, and parts that the data is dealt into for each of these groups.
GROUP_QUERIES = 4096
PARTS = 16
#: Scores that a task holds at a time.
SCORES_AT_ONCE = 1 << 21
_NO_SCORE = np.iinfo(np.int64).min


@dataclass
class CoverTree:
    """Nodes in an order in which parents come first."""

    centres: np.ndarray
    parents: list[int] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    @property
    def leaves(self) -> np.ndarray:
        return np.array([i for i, below in enumerate(self.children) if not below])

    def path(self, leaf: int) -> list[int]:
        """A leaf and all nodes above it."""
        nodes = [leaf]
        while self.parents[nodes[-1]] >= 0:
            nodes.append(self.parents[nodes[-1]])
        return nodes


def fit_tree(sample: np.ndarray) -> CoverTree:
    """Cover tree of sample vectors (rows of a float matrix)."""
    distance = lambda rows, centre: np.sqrt(np.maximum(((rows - centre) ** 2).sum(axis=1), 0))
    centres, parents, children = [sample[0]], [-1], [[]]
    waiting = [(0, np.arange(len(sample)), distance(sample, sample[0]).max())]
    leaves = 1
    while waiting:
        # The widest node is split first.
        waiting.sort(key=lambda x: x[2])
        node, rows, radius = waiting.pop()
        if len(rows) <= LEAF_ROWS or radius == 0 or leaves >= MAX_LEAVES:
            continue
        nearest, owner, chosen = distance(sample[rows], centres[node]), np.zeros(len(rows), int), [centres[node]]
        while nearest.max() > radius / 2 and leaves + len(chosen) - 1 < MAX_LEAVES:
            chosen.append(sample[rows[nearest.argmax()]])
            there = distance(sample[rows], chosen[-1])
            owner[there < nearest] = len(chosen) - 1
            nearest = np.minimum(nearest, there)
        if len(chosen) == 1:  # already covered by half the radius: a smaller ball around the same centre
            waiting.append((node, rows, nearest.max()))
            continue
        leaves += len(chosen) - 1
        for i, centre in enumerate(chosen):
            centres.append(centre)
            parents.append(node)
            children.append([])
            children[node].append(len(centres) - 1)
            own = owner == i
            waiting.append((len(centres) - 1, rows[own], nearest[own].max() if own.any() else 0.0))
    return CoverTree(np.array(centres), parents, children)


def _matrix(vectors: pd.Series | pa.Array) -> np.ndarray:
    return np.array([np.asarray(v) for v in vectors], np.int64)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows; by floating point where that is exact."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2 ** 24:
        return (left.astype(np.float32) @ right.astype(np.float32).T).astype(np.int64)
    if largest < 2 ** 53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def quantised(embedding: Column, scale: int = 64) -> Column:
    """Components as whole numbers, ``floor(scale * x)``; null for vectors with null or non-finite components."""
    whole = F.transform(embedding, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    broken = F.exists(embedding, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    return F.when(~broken, whole)


def _assign(vectors: DataFrame, tree: CoverTree, sample_ids: np.ndarray, sample: np.ndarray, k: int) -> DataFrame:
    """Add ``leaf``, the distances to the leaf and the nodes above it, and, for queries, ``floor``.

    ``floor`` is the k-th best score of a query within the sample, which its
    k-th best score over all rows cannot fall below.
    """
    leaves = tree.leaves
    paths = [tree.path(leaf) for leaf in leaves]
    centres = tree.centres

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            codes = _matrix(batch["codes"])
            rows = codes.astype(np.float64)
            square = (rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1)[None, :]
            away = np.sqrt(np.maximum(square, 0)) + 1e-6
            nearest = away[:, leaves].argmin(axis=1)
            floor = np.full(len(batch), _NO_SCORE)
            queries = np.flatnonzero(batch["is_query"].to_numpy())
            if len(queries) and len(sample) > k:
                scores = _products(codes[queries], sample)
                scores[batch["vec_id"].to_numpy()[queries][:, None] == sample_ids[None, :]] = _NO_SCORE
                floor[queries] = np.partition(scores, -k, axis=1)[:, -k]
            yield batch.assign(leaf=leaves[nearest].astype(np.int32), floor=floor,
                               away=[away[i, paths[leaf]] for i, leaf in enumerate(nearest)])

    return vectors.mapInPandas(assign, "vec_id long, codes array<long>, is_query boolean, leaf int, floor long, away array<double>")


def _pack_groups(tree: CoverTree, counts: np.ndarray) -> dict[int, int]:
    """Group of every leaf with queries; neighbouring leaves share one up to ``GROUP_QUERIES`` queries."""
    group_of, filled, waiting = {}, 0, [0]
    while waiting:
        node = waiting.pop()
        waiting += tree.children[node]
        if tree.children[node] or not counts[node]:
            continue
        new = not group_of or filled + counts[node] > GROUP_QUERIES
        filled = counts[node] + (0 if new else filled)
        group_of[node] = max(group_of.values(), default=-1) + new
    return group_of


def _surviving(tree: CoverTree, data: dict[int, np.ndarray], queries: dict[int, tuple[int, int, np.ndarray]]):
    """Walk both trees down; returns the group of each query leaf, the parts of
    each group, and for every data leaf the groups that need it.

    ``data`` has the distances of each leaf's rows to the nodes above it,
    ``queries`` the same with the number of queries and their worst floor.
    """
    n = len(tree.parents)
    data_radius, query_radius = np.full(n, -1.0), np.full(n, -1.0)
    counts, worst = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    for leaf, away in data.items():
        path = tree.path(leaf)
        data_radius[path] = np.maximum(data_radius[path], away)
    for leaf, (number, floor, away) in queries.items():
        path = tree.path(leaf)
        query_radius[path] = np.maximum(query_radius[path], away)
        counts[path] += number
        worst[path] = np.minimum(worst[path], floor)
    group_of = _pack_groups(tree, counts)
    groups: list[set[int]] = [set() for _ in range(n)]
    sizes: dict[int, int] = {}
    for leaf, group in group_of.items():
        sizes[group] = sizes.get(group, 0) + int(counts[leaf])
        for node in tree.path(leaf):
            groups[node].add(group)
    norms = np.sqrt((tree.centres ** 2).sum(axis=1))
    needed: dict[int, set[int]] = {}
    waiting = [(0, 0)]
    while waiting:
        q, r = waiting.pop()
        if not counts[q] or data_radius[r] < 0:
            continue
        bound = (tree.centres[q] @ tree.centres[r] + norms[q] * data_radius[r] + norms[r] * query_radius[q]
                 + query_radius[q] * data_radius[r])
        if bound < worst[q] or (not tree.children[r] and groups[q] <= needed.get(r, set())):
            continue
        # The node with the wider ball is split, as that tightens the bound most.
        if tree.children[q] and (not tree.children[r] or query_radius[q] > data_radius[r]):
            waiting += [(below, r) for below in tree.children[q]]
        elif tree.children[r]:
            waiting += [(q, below) for below in tree.children[r]]
        else:
            needed.setdefault(r, set()).update(groups[q])
    return group_of, {g: -(-size // GROUP_QUERIES) for g, size in sizes.items()}, needed


class _Block:
    """Queries of one block and the best rows found for them so far.

    Rows come in the order of their ids, so among equal scores the earlier row
    wins, and a query with ``k`` rows takes higher scores only.
    """

    def __init__(self, queries: pd.DataFrame, k: int):
        self.k, self.ids, self.codes = k, queries["vec_id"].to_numpy(), _matrix(queries["codes"])
        floor = queries["floor"].to_numpy()
        self.above = np.where(floor == _NO_SCORE, floor, floor - 1)
        self.found, self.waiting = [np.empty((4, 0), np.int64)], 0

    def add(self, rows: pd.DataFrame) -> None:
        ids, codes = rows["vec_id"].to_numpy(), _matrix(rows["codes"])
        step = max(1, SCORES_AT_ONCE // len(self.ids))
        for start in range(0, len(ids), step):
            scores, there = _products(self.codes, codes[start:start + step]), ids[start:start + step]
            q, r = np.nonzero((scores > self.above[:, None]) & (self.ids[:, None] != there[None, :]))
            self.found.append(np.stack([q, self.ids[q], there[r], scores[q, r]]))
            self.waiting += len(q)
            if self.waiting > SCORES_AT_ONCE // 4:
                self.trim()

    def trim(self) -> np.ndarray:
        """Keep the ``k`` best rows of each query."""
        found = np.concatenate(self.found, axis=1)
        found = found[:, np.lexsort((found[2], -found[3], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        last = found[:, rank == self.k - 1]
        self.above[last[0]] = last[3]
        self.found, self.waiting = [found[:, rank < self.k]], 0
        return self.found[0]


def _best_scores(k: int):
    """Compare the rows of each block: its queries come first, then its share of the data."""
    def best(block: _Block) -> pd.DataFrame:
        return pd.DataFrame(block.trim()[1:].T, columns=["query_id", "vec_id", "score"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, queries, block = None, [], None
        for batch in batches:
            for here, part in batch.groupby("block", sort=False):
                if here != key:
                    if block:
                        yield best(block)
                    key, queries, block = here, [], None
                role = part["is_data"].to_numpy()
                if not role.all():
                    queries.append(part[~role])
                if role.any() and queries:
                    block = block or _Block(pd.concat(queries), k)
                    block.add(part[role])
        if block:
            yield best(block)

    return compare


def search_top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` best rows by inner product for every query, among all other rows.

    ``vectors`` has ``vec_id`` and ``codes``, whole numbers of one length.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``, and a query gets fewer rows where there are fewer.
    Null vectors take no part. Repeated rows count once. Without vectors or
    queries the result is empty.
    """
    vectors = (vectors.where("codes is not null and vec_id is not null")
               .select("vec_id", F.col("codes").cast("array<bigint>").alias("codes"), is_query.alias("is_query"))
               .dropDuplicates(["vec_id"]))
    vectors = materialise(vectors, "search-vectors")
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vec_id", "codes").collect()
    spark = vectors.sparkSession
    if not picked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = _matrix([row.codes for row in picked])
    tree = fit_tree(sample.astype(np.float64))
    placed = materialise(_assign(vectors, tree, np.array([row.vec_id for row in picked]), sample, k), "search-placed")
    # One row per leaf: its size is bounded by MAX_LEAVES, whatever the data.
    depth = max(len(tree.path(leaf)) for leaf in tree.leaves)
    radii = [F.max(F.get("away", F.lit(i))).alias(f"away_{i}") for i in range(depth)]
    measured = placed.groupBy("leaf", "is_query").agg(F.count("*").alias("rows"), F.min("floor").alias("floor"), *radii).collect()
    data: dict[int, np.ndarray] = {}
    queries = {}
    for row in measured:
        away = np.array([row[f"away_{i}"] for i in range(len(tree.path(row.leaf)))])
        data[row.leaf] = np.maximum(data.get(row.leaf, away), away)
        if row.is_query:
            queries[row.leaf] = row.rows, row.floor, away
    if not queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    group_of, chunks, needed = _surviving(tree, data, queries)
    leaf_groups = F.broadcast(spark.createDataFrame(
        [(int(leaf), [(int(g), chunks[g]) for g in sorted(set(groups))]) for leaf, groups in needed.items()],
        "leaf int, groups array<struct<group:int,chunks:int>>"))
    own_group = F.broadcast(spark.createDataFrame(
        [(int(leaf), int(g), chunks[g]) for leaf, g in group_of.items()], "leaf int, group int, chunks int"))
    part = F.pmod(F.xxhash64(F.lit(5), "vec_id"), F.lit(PARTS))
    chunk = F.pmod(F.xxhash64(F.lit(6), "vec_id"), F.col("chunks"))
    asked = (placed.where("is_query").join(own_group, "leaf")
             .select("vec_id", "codes", "floor", F.lit(False).alias("is_data"), "group", chunk.alias("chunk"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part")))
    rows = (placed.join(leaf_groups, "leaf").select("vec_id", "codes", "floor", F.explode("groups").alias("g"))
            .select("vec_id", "codes", "floor", F.lit(True).alias("is_data"), "g.group",
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("g.chunks").cast("long") - 1)).alias("chunk"), part.alias("part")))
    blocks = (asked.unionByName(rows)
              .withColumn("block", (F.col("group").cast("long") * (1 << 32) + F.col("chunk")) * PARTS + F.col("part"))
              .repartition("block").sortWithinPartitions("block", "is_data", "vec_id").select("block", "is_data", "vec_id", "codes", "floor"))
    found = blocks.mapInPandas(_best_scores(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all embeddings."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("codes"))
    return search_top_k(vectors, F.col("vec_id") % 20 == 0)
