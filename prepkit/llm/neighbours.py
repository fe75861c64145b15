"""Approximate nearest neighbours through low-dimensional stable projections.

For a Gaussian projection to m dimensions, squared projected distance over squared
distance follows a chi-square law with m degrees of freedom.  Neighbours are taken in
order of projected distance from a kd-tree and verified on the original vectors, until
the test says that a nearer one would by now have been met with the wanted confidence.
The upper part of the kd-tree deals vectors to tasks; the rest is built in each task.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, exp, factorial, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.llm.storage import stored

PROJECTED = 8
SEED = 9
# Chance that a true neighbour has been met when the search stops.
CONFIDENCE = 0.99
# Vectors that place the upper splits, at least, and for each cell; every vector is indexed.
SPLIT_SAMPLE, CELL_SAMPLE = 100_000, 32
# Vectors for each cell of the upper tree, vectors for each leaf in a cell, queries for each task.
CELL_VECTORS, LEAF_VECTORS, TASK_QUERIES = 16_384, 128, 4_096


def chi_square_quantile(share: float, degrees: int) -> float:
    """Value that a chi-square variable with an even number of degrees stays below with chance ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        below = 1 - exp(-x / 2) * sum((x / 2) ** i / factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if below < share else (low, x)
    return high


def split(points: np.ndarray, leaves: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """kd-tree splits as flat arrays: (dimension, value) of inner node i with children 2i+1, 2i+2; and each point's leaf.

    ``leaves`` is a power of two; every node splits its widest dimension at the median.
    """
    node = np.zeros(len(points), np.int64)
    dimensions, values = np.zeros(leaves - 1, np.int64), np.zeros(leaves - 1)
    for i in range(leaves - 1):
        inside = np.flatnonzero(node == i)
        if len(inside):
            own = points[inside]
            dimensions[i] = np.ptp(own, axis=0).argmax()
            values[i] = np.median(own[:, dimensions[i]])
            node[inside] = 2 * i + 1 + (own[:, dimensions[i]] > values[i])
    return dimensions, values, node - (leaves - 1)


def route(points: np.ndarray, dimensions: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Leaf of each point."""
    node = np.zeros(len(points), np.int64)
    while len(values) and node[0] < len(values):
        node = 2 * node + 1 + (points[np.arange(len(points)), dimensions[node]] > values[node])
    return node - len(values)


def leaves_in_reach(points: np.ndarray, reach: np.ndarray, dimensions: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(point, leaf) of every leaf region within a squared distance of ``reach`` from a point; goes down the tree and leaves out whole branches."""
    point, node, first = np.arange(len(points)), np.zeros(len(points), np.int64), 0
    low, high = np.full((1, PROJECTED), -np.inf), np.full((1, PROJECTED), np.inf)
    while first < len(values):
        level = np.arange(first, 2 * first + 1)
        low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
        left = np.arange(0, len(low), 2)
        high[left, dimensions[level]] = np.minimum(high[left, dimensions[level]], values[level])
        low[left + 1, dimensions[level]] = np.maximum(low[left + 1, dimensions[level]], values[level])
        point, node = np.repeat(point, 2), np.stack([2 * node, 2 * node + 1], axis=1).ravel()
        kept = _gaps(points[point], low[node], high[node]) <= reach[point]
        point, node, first = point[kept], node[kept], 2 * first + 1
    return point, node


def _gaps(query: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a projected query to each box."""
    return (np.maximum(0, np.maximum(low - query, query - high)) ** 2).sum(axis=1)


def _power_of_two(items: int, each: int) -> int:
    return 1 << max(0, ceil(log2(max(1, items) / each)))


def _matrix(column) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)


def _search(projection: np.ndarray, k: int, limit: float):
    """Function of a cell's vectors and its queries: the nearest k vectors of every query that pass the test."""

    def searched(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query": [], "ids": [], "distance": []}
        if len(vectors) and len(queries):
            points = _matrix(vectors.column("vector"))
            projected = points @ projection
            leaves = _power_of_two(len(points), LEAF_VECTORS)
            leaf = split(projected, leaves)[2]
            order = np.argsort(leaf, kind="stable")
            members = [m for m in np.split(order, np.searchsorted(leaf[order], np.arange(1, leaves))) if len(m)]
            low, high = (np.array([f(projected[m], axis=0) for m in members]) for f in (np.min, np.max))
            ids = vectors.column("ids").to_pylist()
            for key, vector, bound in zip(queries.column("query").to_pylist(), _matrix(queries.column("vector")), queries.column("bound").to_pylist()):
                place = vector @ projection
                gaps = _gaps(place, low, high)
                best, nearest = np.empty(0, np.int64), np.empty(0)
                for i in np.argsort(gaps):
                    if gaps[i] > limit * bound ** 2:
                        break
                    near = members[i][((projected[members[i]] - place) ** 2).sum(axis=1) <= limit * bound ** 2]
                    distance = np.sqrt(((points[near] - vector) ** 2).sum(axis=1))
                    best, nearest = np.concatenate([best, near]), np.concatenate([nearest, distance])
                    kept = np.argsort(nearest, kind="stable")[:k]
                    best, nearest = best[kept], nearest[kept]
                    if len(best) == k:
                        bound = min(bound, nearest[-1])
                found["query"] += [key] * len(best)
                found["ids"] += [ids[i] for i in best]
                found["distance"] += nearest.tolist()
        return pa.table(found, pa.schema([("query", pa.int64()), ("ids", pa.list_(pa.int64())), ("distance", pa.float64())]))

    return searched


def _visit(cells: DataFrame, visits: DataFrame, search) -> DataFrame:
    """Search every (cell, query) of ``visits``; a cell with many queries is copied to several tasks."""
    tasks = visits.groupBy("cell").agg(F.ceil(F.count("*") / TASK_QUERIES).cast("int").alias("tasks"))
    copies = cells.join(tasks, "cell").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    dealt = visits.join(tasks, "cell").withColumn("task", F.pmod(F.xxhash64("query"), F.col("tasks")).cast("int"))
    return (copies.select("cell", "task", "vector", "ids").groupBy("cell", "task")
            .cogroup(dealt.select("cell", "task", "query", "vector", "bound").groupBy("cell", "task"))
            .applyInArrow(search, "query bigint, ids array<bigint>, distance double"))


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of rows whose vector is neither null, zero nor holds a null, NaN or infinite value."""
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    infinite = "isnan(v) OR abs(v) = double('infinity')"
    return rows.filter(f"vec_id IS NOT NULL AND NOT exists(vector, v -> v IS NULL OR {infinite}) AND exists(vector, v -> v != 0)")


def nearest(vectors: DataFrame, is_query, k: int = 10, confidence: float = CONFIDENCE) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other rows of each query row, by Euclidean distance.

    ``vectors`` has vec_id and embedding, ``is_query`` is a condition on vec_id.  Equal
    distances rank by vec_id; fewer rows than k give all of them; see ``usable`` for rows
    that take no part.  Repeated rows count once.  Only vectors of one length can be
    compared, so each length is searched by itself.
    """
    rows = usable(vectors)
    lengths = [r[0] for r in rows.select(F.size("vector")).distinct().collect()]
    found = [_nearest(rows.filter(F.size("vector") == length), length, is_query, k, confidence) for length in sorted(lengths)]
    return reduce(DataFrame.unionByName, found) if found else rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")


def _nearest(rows: DataFrame, length: int, is_query, k: int, confidence: float) -> DataFrame:
    """``nearest`` among vectors of one length.

    Equal vectors are searched once: of their ids the smallest k + 1 are kept, as no
    others can be among the k nearest of anything.
    """
    wanted = k + 1
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = stored(rows.withColumn("place", F.dense_rank().over(same)).filter(F.col("place") <= wanted)
                      .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "distinct-vectors")
    projection = np.random.default_rng(SEED).normal(size=(length, PROJECTED))
    total = distinct.count()
    cells = _power_of_two(total, CELL_VECTORS)
    sample = distinct.select("vector").sample(min(1.0, max(SPLIT_SAMPLE, CELL_SAMPLE * cells) / total), SEED).toArrow()
    dimensions, values, _ = split(_matrix(sample.column("vector")) @ projection, cells)
    limit = chi_square_quantile(confidence, PROJECTED)

    @F.arrow_udf("bigint")
    def cell_of(column: pa.Array) -> pa.Array:
        return pa.array(route(_matrix(column) @ projection, dimensions, values) if len(column) else [], pa.int64())

    cells = stored(distinct.withColumn("cell", cell_of("vector")), "vector-cells")
    asked = rows.filter(is_query).select(F.col("vec_id").alias("query_id"), "vector").distinct().join(cells.select("vector", F.col("ids")[0].alias("query")), "vector")
    asked = stored(asked.select("query_id", "query"), "vector-queries")
    queries = stored(cells.withColumn("query", F.col("ids")[0]).join(asked.select("query").distinct(), "query")
                     .select("query", "vector", "cell"), "query-vectors")
    search = _search(projection, wanted, limit)
    home = stored(_visit(cells, queries.withColumn("bound", F.lit(float("inf"))), search), "home-neighbours")
    bounds = home.groupBy("query").agg(F.when(F.count("*") == wanted, F.max("distance")).otherwise(float("inf")).alias("bound"))

    @F.arrow_udf("array<bigint>")
    def cells_in_reach(column: pa.Array, bound: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.list_(pa.int64()))
        query, cell = leaves_in_reach(_matrix(column) @ projection, limit * bound.to_numpy(zero_copy_only=False) ** 2, dimensions, values)
        order = np.argsort(query, kind="stable")
        return pa.array(np.split(cell[order], np.searchsorted(query[order], np.arange(1, len(column)))), pa.list_(pa.int64()))

    others = (queries.withColumnRenamed("cell", "home").join(bounds, "query")
              .withColumn("cell", F.explode(cells_in_reach("vector", "bound"))).filter("cell != home"))
    found = home.unionByName(_visit(cells, others.select("cell", "query", "vector", "bound"), search))
    closest = Window.partitionBy("query").orderBy("distance", F.col("ids")[0])
    found = found.withColumn("place", F.row_number().over(closest)).filter(F.col("place") <= wanted)
    pairs = (asked.join(found.select("query", "distance", F.explode("ids").alias("vec_id")), "query").filter("vec_id != query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("distance").alias("score"))
