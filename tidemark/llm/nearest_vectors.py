"""Approximate nearest neighbours through low-dimensional stable projections.

Every vector is projected onto eight random directions with normally
distributed weights. The squared distance of two projections, divided by that of
the vectors, then follows a chi-square distribution with eight degrees of
freedom, whatever the vectors. A kd-tree over the projections, whose splits are
fitted to a bounded sample, orders the search: near leaves first, near
projections first within a leaf, each verified on the original vectors. The
search stops when the next projection is so far away that a vector nearer than
the best ones found would lie there with a probability below ``MISS``.

On Spark that takes two joins of blocks of queries with blocks of rows. The
first searches each query's own leaf and so bounds its distances. The second
visits the leaves that the stopping test still admits. Leaves are cut into blocks
of bounded size, so vectors that share a leaf in any number never meet in one
task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import arrow_function
from tidemark.operators.ids import stable
from tidemark.sources.tables import read_table

DIRECTIONS = 8
MISS = 0.01
SAMPLE = 20_000  # rows that the splits of the tree are fitted to, about
MOST_LEAVES = 4096  # bounds the tree that every task holds
BLOCK = 8192  # rows, about
QUERY_BLOCK = 512
SEED = 7

FOUND = "array<struct<vec_id:long,score:double>>"


def chi_square_limit(freedom: int, above: float) -> float:
    """Value that a chi-square variable of even freedom exceeds with this probability."""
    def exceeds(x: float) -> float:
        return math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))

    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if exceeds(middle) > above else (low, middle)
    return high


LIMIT = chi_square_limit(DIRECTIONS, MISS)


class Leaves:
    """Boxes of a kd-tree over projected vectors."""

    def __init__(self, points: np.ndarray, leaves: int):
        everywhere = np.full(DIRECTIONS, np.inf)
        self.splits: list[tuple[int, float, int, int]] = []  # axis, value, child below, child from it on; ~leaf
        boxes: list[tuple[np.ndarray, np.ndarray]] = []

        def grow(own: np.ndarray, count: int, low: np.ndarray, high: np.ndarray) -> int:
            axis = int(np.ptp(own, axis=0).argmax()) if len(own) > 1 else 0
            value = float(np.median(own[:, axis])) if len(own) > 1 else 0.0
            below = own[:, axis] < value
            if count < 2 or not below.any():
                boxes.append((low, high))
                return ~(len(boxes) - 1)
            at = len(self.splits)
            self.splits.append((axis, value, 0, 0))
            left_high, right_low = high.copy(), low.copy()
            left_high[axis] = right_low[axis] = value
            left = grow(own[below], count // 2, low, left_high)
            right = grow(own[~below], count - count // 2, right_low, high)
            self.splits[at] = (axis, value, left, right)
            return at

        self.root = grow(points, leaves, -everywhere, everywhere)
        self.low, self.high = (np.stack(side) for side in zip(*boxes))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(points), dtype=np.int64)
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                leaf[rows] = ~node
                continue
            axis, value, left, right = self.splits[node]
            below = points[rows, axis] < value
            todo += [(left, rows[below]), (right, rows[~below])]
        return leaf

    def within(self, point: np.ndarray, squared: float) -> np.ndarray:
        """Leaves whose box comes within the squared distance of the point."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0.0)
        return np.flatnonzero((gap ** 2).sum(axis=1) <= squared)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def directions(size: int) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((size, DIRECTIONS))


def search_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray,
                 k: int) -> list[list[tuple[int, float]]]:
    """For each query, up to k nearest (id, distance) of a block that its bound admits."""
    weights = directions(rows.shape[1])
    here, there = rows @ weights, queries @ weights
    results = []
    for q, point, bound, name in zip(queries, there, bounds, query_ids):
        apart = ((here - point) ** 2).sum(axis=1)
        order = np.argsort(apart, kind="stable")
        order = order[ids[order] != name]
        best = np.empty(0), np.empty(0, dtype=np.int64)
        at, step = 0, 4 * k
        while at < len(order) and apart[order[at]] <= LIMIT * bound * bound:
            some = order[at:at + step]
            distance = np.sqrt(((rows[some] - q) ** 2).sum(axis=1))
            distance, found = np.concatenate([best[0], distance]), np.concatenate([best[1], ids[some]])
            first = np.lexsort((found, distance))[:k]
            best = distance[first], found[first]
            if len(first) == k:
                bound = min(bound, best[0][-1])
            at, step = at + step, step * 2
        results.append([(int(i), float(d)) for d, i in zip(*best)])
    return results


def nearest(df: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows of ``df`` for each query.

    Both frames need ``key`` (integer) and ``vector`` (array of numbers). The
    score is the Euclidean distance in double precision; equal distances rank by
    id; a row is not its own neighbour. Vectors that are null, empty or zero, or
    that hold null or non-finite numbers, take no part. Vectors of different lengths
    are never near; each length is searched by itself. Queries get fewer than k rows
    only if there are fewer candidates. Other columns are not read.
    """
    spark = df.sparkSession

    def valid(frame: DataFrame) -> DataFrame:
        rows = frame.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & usable & F.exists("vector", lambda x: x != 0))

    every, asked = valid(df), valid(queries)
    results = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for size, total in sorted(every.groupBy(F.size("vector")).count().collect()):
        of_size = F.size("vector") == size
        results = results.unionByName(_nearest(every.where(of_size), asked.where(of_size), size, total, k))
    return results


def _nearest(every: DataFrame, asked: DataFrame, size: int, total: int, k: int) -> DataFrame:
    """``nearest`` among ``total`` valid vectors of one size, with columns id and vector."""
    spark = every.sparkSession
    share = min(1.0, 2 * SAMPLE / total)
    sample = [r["vector"] for r in every.where(
        F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").limit(2 * SAMPLE).collect()]
    weights = directions(size)
    tree = spark.sparkContext.broadcast(Leaves(
        np.array(sample or [[0.0] * size]) @ weights, min(MOST_LEAVES, -(-total // BLOCK))))
    leaf = arrow_function(lambda v: pa.array(tree.value.leaf_of(_matrix(v, size) @ weights)), "long")

    placed = stable(every.withColumn("leaf", leaf("vector")))
    sizes = placed.groupBy("leaf").agg(F.count(F.lit(1)).alias("held"))
    blocks = stable(
        placed.join(sizes, "leaf")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.ceil(F.col("held") / BLOCK)))
        .groupBy("leaf", "part").agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
        .select("leaf", F.col("rows.id").alias("ids"), F.flatten("rows.vector").alias("vectors")))
    query_parts = max(1, asked.count() // QUERY_BLOCK)

    def search(visits: DataFrame) -> DataFrame:
        """Search the leaves that (id, vector, bound, leaf) names; (query_id, found)."""
        groups = (visits.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(query_parts))).groupBy("leaf", "part")
                  .agg(F.collect_list(F.struct("id", "vector", "bound")).alias("asked"))
                  .select("leaf", F.col("asked.id").alias("query_ids"), F.flatten("asked.vector").alias("queries"),
                          F.col("asked.bound").alias("bounds")))

        def run(ids: pa.Array, rows: pa.Array, names: pa.Array, wanted: pa.Array, bounds: pa.Array) -> pa.Array:
            results = []
            for own in zip(ids, rows, names, wanted, bounds):
                i, r, n, w, b = (x.values.to_numpy(zero_copy_only=False) for x in own)
                found = search_block(i, r.reshape(-1, size), n, w.reshape(-1, size), b, k)
                results.append([{"query_id": int(q), "found": [{"vec_id": v, "score": d} for v, d in near]}
                                for q, near in zip(n, found)])
            near = pa.list_(pa.struct([("vec_id", pa.int64()), ("score", pa.float64())]))
            return pa.array(results, pa.list_(pa.struct([("query_id", pa.int64()), ("found", near)])))

        near = arrow_function(run, f"array<struct<query_id:long,found:{FOUND}>>")
        return (groups.join(blocks, "leaf").select(near("ids", "vectors", "query_ids", "queries", "bounds").alias("n"))
                .select(F.explode("n").alias("n")).select("n.query_id", F.explode("n.found").alias("n"))
                .select("query_id", "n.vec_id", "n.score"))

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    at_home = asked.withColumn("leaf", leaf("vector")).withColumn("bound", F.lit(float("inf")))
    first = stable(ranked(search(at_home)))
    bounds = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))

    def admitted(vectors: pa.Array, limits: pa.Array) -> pa.Array:
        points = _matrix(vectors, size) @ weights
        return pa.array([tree.value.within(p, LIMIT * b * b) for p, b in zip(points, limits.to_numpy())],
                        pa.list_(pa.int64()))

    away = (at_home.withColumnRenamed("leaf", "home").drop("bound").join(bounds, "id", "left")
            .withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
            .withColumn("leaf", F.explode(arrow_function(admitted, "array<long>")("vector", "bound")))
            .where("leaf <> home"))
    return ranked(first.select("query_id", "vec_id", "score").unionByName(search(away))).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one. Columns: query_id, rank, vec_id, score."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
