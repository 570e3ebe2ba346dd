"""Approximate nearest neighbours by inner product, from a forest of random-projection trees.

A tree halves a sample of the vectors at the median of a random projection, again and
again. All vectors are then sent down each tree to a leaf. A query opens the leaves nearest
to it in all trees together: one priority queue holds the branches not yet taken, by how
far the query lies from the split that leads there. The vectors of these leaves are
compared with the query exactly.

Vectors are lengthened by one component to equal norm first, so that a large inner
product means a small angle, whatever the norms.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The trees are fitted on at most about this many vectors, chosen by a hash of their ids.
# Every vector is put into them. Leaves grow with the table beyond that; a larger sample
# keeps them small.
SAMPLE_VECTORS = 20_000
TREES = 4
LEAF_SHARE = 1 / 64  # of the sample; leaves of a small table hold at least LEAF_VECTORS
LEAF_VECTORS = 64
# A query opens leaves until they hold this share of the sample in each tree, on average.
OPENED_SHARE = 0.36
# Vectors of a leaf that one task compares at a time.
BLOCK_VECTORS = 4096


class Forest(NamedTuple):
    """Trees as arrays: a node's projection and split, and its children, or -1 - leaf."""

    projections: np.ndarray
    splits: np.ndarray
    children: np.ndarray
    roots: list[int]
    sizes: np.ndarray  # sample vectors per leaf
    norm: float
    opened: int  # sample vectors that the leaves of a query should hold

    def lengthened(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        squares = (vectors ** 2).sum(axis=1)
        if query:
            return np.column_stack([vectors / np.sqrt(squares)[:, None], np.zeros(len(vectors))])
        return np.column_stack([vectors, np.sqrt(np.maximum(self.norm ** 2 - squares, 0))]) / self.norm

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.empty((len(vectors), len(self.roots)), dtype=np.int64)
        vectors = self.lengthened(vectors)
        for tree, root in enumerate(self.roots):
            node = np.full(len(vectors), root)
            while (inner := np.flatnonzero(node >= 0)).size:
                at = node[inner]
                right = (vectors[inner] * self.projections[at]).sum(axis=1) > self.splits[at]
                node[inner] = self.children[at, right.astype(np.int64)]
            found[:, tree] = -1 - node
        return found

    def nearest_leaves(self, distances: np.ndarray) -> list[int]:
        """Leaves to open for a query, given its signed distance from the split of each node."""
        queue = [(0.0, root) for root in self.roots]
        opened, held = [], 0
        while queue and held < self.opened:
            away, node = heapq.heappop(queue)
            while node >= 0:
                distance = distances[node]
                near, far = self.children[node, int(distance > 0)], self.children[node, int(distance <= 0)]
                heapq.heappush(queue, (max(away, abs(distance)), int(far)))
                node = int(near)
            opened.append(-1 - node)
            held += self.sizes[-1 - node]
        return opened


def grow_forest(sample: np.ndarray, norm: float, trees: int = TREES, seed: int = 11) -> Forest:
    """Fit the trees; equal projections stay on one side, so copies never part."""
    draw = np.random.default_rng(seed)
    blank = Forest(np.zeros((0, 0)), np.zeros(0), np.zeros((0, 2)), [], np.zeros(0), norm, 0)
    points = blank.lengthened(sample)
    leaf_size = max(LEAF_VECTORS, int(len(sample) * LEAF_SHARE))
    projections, splits, children, sizes, roots = [], [], [], [], []

    def grow(rows: np.ndarray) -> int:
        if len(rows) > leaf_size:
            for _ in range(5):
                one, other = points[draw.choice(rows, 2, replace=False)]
                direction = one - other + draw.normal(0, 1e-6, points.shape[1])
                direction /= np.linalg.norm(direction)
                along = points[rows] @ direction
                split = float(np.median(along))
                right = along > split
                if right.any() and not right.all():
                    node = len(splits)
                    projections.append(direction)
                    splits.append(split)
                    children.append([0, 0])
                    children[node] = [grow(rows[~right]), grow(rows[right])]
                    return node
        sizes.append(len(rows))
        return -len(sizes)

    for _ in range(trees):
        roots.append(grow(np.arange(len(sample))))
    width = points.shape[1]
    return Forest(np.array(projections).reshape(-1, width), np.array(splits), np.array(children, dtype=np.int64).reshape(-1, 2),
                  roots, np.array(sizes), norm, max(LEAF_VECTORS * trees, int(OPENED_SHARE * len(sample) * trees)))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a vector that is not null or zero and has finite components only."""
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
            .where(finite & F.exists("vector", lambda x: x != 0)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, count: int) -> Iterator[tuple]:
    """For each query, the ids and inner products of the nearest vectors and all that tie with them."""
    rough = queries @ vectors.T
    rough[own[:, None] == ids[None, :]] = -np.inf
    for query, scores in zip(queries, rough):
        least = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
        near = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least))) & (scores > -np.inf)
                              if np.isfinite(least) else scores > -np.inf)
        # One order of additions for every pair, so that equal vectors score alike.
        exact = (vectors[near] * query).sum(axis=1)
        order = np.lexsort((ids[near], -exact))[:count]
        yield ids[near][order], exact[order]


def nearest_neighbours(table: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest rows found for each query: query_id, rank, the id and the score.

    Nearness is the inner product in double precision, ties go to the smaller id, and a row
    is no neighbour of its own id. Rows take no part if their id or vector is null, or the
    vector is zero, has null or non-finite components, or a length other than the most
    frequent one. A repeated id counts once per query, with its best score.
    """
    spark = table.sparkSession
    rows = usable_vectors(table, id_col, vector_col)
    asked = usable_vectors(queries, id_col, vector_col)
    stats = rows.groupBy(F.size("vector").alias("width")).agg(
        F.count("*").alias("total"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square"))
    width = stats.orderBy(F.desc("total"), "width").first()
    if width is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    rows, asked = (side.where(F.size("vector") == width["width"]) for side in (rows, asked))
    share = min(1.0, SAMPLE_VECTORS / width["total"])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) <= int(share * 1_000_003)).select("vector").toArrow()
    points = _matrix(sample["vector"].combine_chunks()) if sample.num_rows else np.ones((1, width["width"]))
    forest = grow_forest(points, float(np.sqrt(width["square"])))
    shared = spark.sparkContext.broadcast(forest)
    blocks = max(1, int(width["total"] * LEAF_SHARE // BLOCK_VECTORS))

    # Of equal vectors, only the first few can be among the nearest of any query.
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = rows.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1).drop("copy")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = shared.value.leaves(_matrix(batch.column("vector")))
            at = pa.array(np.repeat(np.arange(batch.num_rows), leaves.shape[1]))
            ids = batch.column("id").take(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaves.reshape(-1)), pa.array(ids.to_numpy() % blocks), ids, batch.column("vector").take(at)],
                names=["leaf", "block", "id", "vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            vectors = trees.lengthened(_matrix(batch.column("vector")), query=True)
            opened = [trees.nearest_leaves(row) for row in vectors @ trees.projections.T - trees.splits]
            at = np.repeat(np.arange(batch.num_rows), [len(leaves) for leaves in opened])
            leaf = np.concatenate(opened).astype(np.int64) if opened else np.zeros(0, np.int64)
            for block in range(blocks):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf), pa.array(np.full(len(at), block)), batch.column("id").take(pa.array(at)),
                     batch.column("vector").take(pa.array(at))], names=["leaf", "block", "id", "vector"])

    def compare(asked_rows: pa.Table, leaf_rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asked_rows.num_rows and leaf_rows.num_rows:
            vectors, ids = _matrix(leaf_rows["vector"].combine_chunks()), leaf_rows["id"].to_numpy()
            for part in asked_rows.to_batches(max_chunksize=256):
                own = part["id"].to_numpy()
                for query, (near, scores) in zip(own, _best(_matrix(part["vector"]), vectors, ids, own, count)):
                    found.append((np.full(len(near), query), near, scores))
        return pa.table([np.concatenate(column) for column in zip(*found)], names=["query_id", "id", "score"])

    layout = "leaf long, block long, id long, vector array<double>"
    pairs = asked.distinct().mapInArrow(search, layout).groupBy("leaf", "block").cogroup(
        distinct.mapInArrow(place, layout).groupBy("leaf", "block")).applyInArrow(
        compare, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
