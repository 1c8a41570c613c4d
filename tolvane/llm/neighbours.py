"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves a sample again and again by the plane between two random
points, and every vector is filed under the leaf it falls into. A query takes
the leaves of all trees in one order, nearest plane first, and the vectors of
the leaves it reaches are ranked by their exact distance. How many leaves that
takes is measured on some queries whose true neighbours are looked up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tolvane.llm.rows import folded, stored

NEIGHBOURS = 10
TREES = 10
#: Vectors that a leaf holds on average.
LEAF = 256
#: Leaves that a query looks into at least, over all trees.
LEAVES = 60
#: Share of the true neighbours that the sampled queries must find, and their number.
RECALL = 0.95
TRIALS = 200
#: Rows of the sample that fixes the planes. Every row is filed, in the sample or not.
SAMPLE = 20_000
SEED = 20


class Forest:
    """Planes of complete trees of one depth, stored level by level."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES, seed: int = SEED) -> None:
        random = np.random.default_rng(seed)
        self.depth = depth
        self.normals = np.zeros((trees, (1 << depth) - 1, sample.shape[1]))
        self.offsets = np.zeros((trees, (1 << depth) - 1))
        for tree in range(trees):
            held = {0: np.arange(len(sample))}
            for node in range((1 << depth) - 1):
                own = held.pop(node)
                normal = random.standard_normal(sample.shape[1])
                if len(own) > 1:
                    a, b = sample[random.choice(own, 2, replace=False)]
                    normal = a - b if np.any(a != b) else normal
                normal /= np.linalg.norm(normal)
                far = sample[own] @ normal
                self.normals[tree, node], self.offsets[tree, node] = normal, np.median(far) if len(own) else 0.0
                right = far > self.offsets[tree, node]
                held[2 * node + 1], held[2 * node + 2] = own[~right], own[right]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree, numbered through all trees."""
        out = np.empty((len(self.normals), len(vectors)), dtype=np.int64)
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            node = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, normals[node]) > offsets[node])
            out[tree] = (tree << self.depth) + node - len(normals)
        return out

    def search(self, query: np.ndarray, leaves: int | None = None) -> np.ndarray:
        """The leaves nearest to a query, all if no number is given: those behind the planes that it is closest to come first."""
        far = np.einsum("tnd,d->tn", self.normals, query) - self.offsets
        gaps = np.zeros((len(far), 1))
        for level in range(self.depth):
            side = far[:, (1 << level) - 1 : (2 << level) - 1]
            gaps = np.maximum(gaps[:, :, None], np.stack([np.maximum(side, 0), np.maximum(-side, 0)], axis=2)).reshape(len(far), -1)
        return np.argsort(gaps, axis=None, kind="stable")[:leaves]


def true_neighbours(rows: DataFrame, ids: np.ndarray, points: np.ndarray, k: int) -> dict[int, np.ndarray]:
    """The ``k`` nearest vectors of each point by comparison with all ``(id, v)``, the point's own id excepted."""
    shared = rows.sparkSession.sparkContext.broadcast((ids, points))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points = shared.value
        for batch in batches:
            if len(batch):
                own, held = batch.column(0).to_numpy(), _matrix(batch)
                far = np.square(points).sum(axis=1)[:, None] - 2 * points @ held.T + np.square(held).sum(axis=1)
                far[ids[:, None] == own] = np.inf
                best = np.argsort(far, axis=1)[:, :k]
                at, place = np.repeat(np.arange(len(ids)), best.shape[1]), best.ravel()
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(far[at, place]), batch.column(1).take(pa.array(place))],
                                                 names=["query", "far", "v"])

    found = rows.select(F.col("id").cast("long"), "v").mapInArrow(nearest, "query long, far double, v array<double>").where("far < double('inf')")
    place = F.row_number().over(Window.partitionBy("query").orderBy("far"))
    near: dict[int, list[list[float]]] = {}
    for r in found.withColumn("place", place).where(F.col("place") <= k).collect():
        near.setdefault(r["query"], []).append(r.v)
    return {query: np.array(v) for query, v in near.items()}


def leaves_needed(forest: Forest, points: np.ndarray, near: dict[int, np.ndarray], recall: float = RECALL) -> int:
    """Leaves that each point must look into so that together they reach this share of their true neighbours."""
    needed = [np.zeros(0, dtype=np.int64)]
    for query, neighbours in near.items():
        order = forest.search(points[query])
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(1, len(order) + 1)
        needed.append(place[forest.leaves(neighbours)].min(axis=0))
    reached = np.sort(np.concatenate(needed))
    return int(reached[math.ceil(recall * len(reached)) - 1]) if len(reached) else 0


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, v)`` of the rows that take part: not NULL, not zero, all parts finite, and of the most common length."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (length.n if length else 0))


def without_surplus_copies(rows: DataFrame, most: int) -> DataFrame:
    """Of equal vectors, the ``most`` with the smallest ids; the others can be nobody's neighbours. Copies are thinned out in cells first."""
    for keys in ([F.xxhash64("v"), F.col("v"), folded(F.col("id"), 64)], [F.xxhash64("v"), F.col("v")]):
        rows = rows.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy("id"))).where(F.col("_n") <= most).drop("_n")
    return rows


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, leaves: int | None = None,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for each query, itself excepted.

    Without a number of ``leaves``, as many are looked into as this table needs.
    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id. Vectors that are NULL, zero, or hold NULL or non-finite parts take
    no part on either side. Repeated rows of one id count once.
    """
    rows = stored(usable_vectors(vectors, key, vector).dropDuplicates(["id"]))
    total = rows.count()
    part = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < math.ceil(min(1.0, SAMPLE / max(total, 1)) * (1 << 20)))
    drawn = part.select(F.col("id").cast("long"), "v").limit(2 * SAMPLE).collect()
    sample = np.array([r.v for r in drawn])
    if not len(sample):
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"),
                           F.lit(0.0).alias("score")).limit(0)
    depth = max(0, min(round(math.log2(max(total, 1) / LEAF)), int(math.log2(max(len(sample) / 8, 1)))))
    forest = Forest(sample, depth)
    held = stored(without_surplus_copies(rows, k + 1))
    if leaves is None:
        tried = np.random.default_rng(SEED).permutation(len(sample))[:TRIALS]
        near = true_neighbours(held, np.array([drawn[i].id for i in tried]), sample[tried], k)
        leaves = max(LEAVES, leaves_needed(forest, sample[tried], near))
    shared = rows.sparkSession.sparkContext.broadcast(forest)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                for leaf in shared.value.leaves(_matrix(batch)):
                    yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], names=["leaf", "id", "v"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = [shared.value.search(q, leaves) for q in _matrix(batch)]
                at = np.repeat(np.arange(len(batch)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), *(c.take(pa.array(at)) for c in batch.columns)],
                                                 names=["leaf", "id", "v"])

    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(held):
            ids = held["id"].to_numpy()
            points = held["v"].combine_chunks().flatten().to_numpy().reshape(len(held), -1)
            wanted = asked["v"].combine_chunks().flatten().to_numpy().reshape(len(asked), -1)
            for query, at in zip(asked["id"].to_pylist(), wanted):
                far = np.sqrt(np.square(points - at).sum(axis=1))
                best = np.lexsort((ids, far))[: k + 1]
                best = best[ids[best] != query][:k]
                out["query_id"] += [query] * len(best)
                out["vec_id"] += ids[best].tolist()
                out["score"] += far[best].tolist()
        return pa.table({n: pa.array(x, pa.float64() if n == "score" else pa.int64()) for n, x in out.items()})

    schema = "leaf long, id long, v array<double>"
    wide = lambda df: df.select(F.col("id").cast("long"), "v")
    filed = wide(held).mapInArrow(file, schema)
    asked = wide(rows.join(queries.select(F.col(key).alias("id")).distinct(), "id", "left_semi")).mapInArrow(walk, schema)
    near = asked.groupBy("leaf").cogroup(filed.groupBy("leaf")).applyInArrow(rank, "query_id long, vec_id long, score double")
    near = near.distinct()
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all of them."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
