"""Approximate nearest neighbours by largest inner product, on stable random projections.

Vectors get one more component that makes them equally long, so the largest inner product is the
smallest distance. A few Gaussian projections take them to a space of low dimension, where a kd-tree
yields candidates by growing projected distance. The squared ratio of projected to true distance
follows a chi-square distribution, which tells how unlikely it is that a nearer vector is still to come;
when that is unlikely enough the search stops. Each candidate is measured on the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.storage import save

#: Dimensions of the projected space; an even number has a closed chi-square distribution.
PROJECTED = 8
#: Vectors in one tree, and in one leaf of it.
TREE_ROWS = 16_384
LEAF_ROWS = 128
#: Queries that are sent to every task at once.
QUERY_ROWS = 8_192


def chi_square(value: np.ndarray) -> np.ndarray:
    """Chance that a chi-square variable of ``PROJECTED`` degrees is at most ``value``."""
    half = np.asarray(value, float) / 2
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(PROJECTED // 2))


@dataclass
class ProjectionTree:
    """A kd-tree over projected vectors: the rows of each leaf and the box around them."""

    leaves: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> ProjectionTree:
        leaves, open_nodes = [], [np.arange(len(points))]
        while open_nodes:
            rows = open_nodes.pop()
            if len(rows) <= LEAF_ROWS:
                leaves.append(rows)
                continue
            axis = int(np.argmax(np.ptp(points[rows], axis=0)))
            order = np.argpartition(points[rows, axis], len(rows) // 2)
            open_nodes += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
        return cls(leaves, np.stack([points[r].min(axis=0) for r in leaves]), np.stack([points[r].max(axis=0) for r in leaves]))

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """Least squared distance of each query (row) to the box of each leaf (column)."""
        total = np.zeros((len(queries), len(self.leaves)))
        for axis in range(queries.shape[1]):
            at = queries[:, axis, None]
            total += np.maximum(np.maximum(self.low[:, axis] - at, at - self.high[:, axis]), 0) ** 2
        return total


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, longest: float, k: int, certainty: float):
    """Best ``k`` of ``vectors`` for each query: arrays of query id, vector id and inner product.

    All queries go forward together: in each round every query that is still open takes its next leaf.
    """
    directions = np.random.default_rng(17).standard_normal((vectors.shape[1] + 1, PROJECTED))
    last = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    tree = ProjectionTree.build(vectors @ directions[:-1] + last[:, None] * directions[-1])
    distance = tree.distances(queries @ directions[:-1])
    order = np.argsort(distance, axis=1)
    square = np.einsum("ij,ij->i", queries, queries) + longest**2
    best, rows = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
    active = np.arange(len(queries))
    for turn in range(len(tree.leaves)):
        radius = np.maximum(square[active] - 2 * best[active].min(axis=1), 1e-12)
        active = active[chi_square(distance[active, order[active, turn]] / radius) < certainty]
        wanted = order[active, turn]
        for leaf in np.unique(wanted):
            asking, own = active[wanted == leaf], tree.leaves[leaf]
            scores = queries[asking] @ vectors[own].T
            scores[query_ids[asking, None] == ids[own]] = -np.inf
            nearer = (scores >= best[asking].min(axis=1)[:, None]).any(axis=1)
            asking, scores = asking[nearer], np.hstack([best[asking], scores])[nearer]
            places = np.hstack([rows[asking], np.broadcast_to(own, (len(asking), len(own)))])
            number = np.where(places >= 0, ids[places], np.iinfo(np.int64).max)
            top = np.lexsort((number, -scores), axis=1)[:, :k]
            best[asking] = np.take_along_axis(scores, top, axis=1)
            rows[asking] = np.take_along_axis(places, top, axis=1)
    query, place = np.nonzero(best > -np.inf)
    return query_ids[query], ids[rows[query, place]], np.einsum("ij,ij->i", queries[query], vectors[rows[query, place]])


def usable_vectors(table: DataFrame, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows whose vector is neither null nor zero and has only finite numbers."""
    number = F.col(vector).cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col(vector_id).isNotNull() & F.col(vector).isNotNull())
    return rows.where(finite & F.exists(number, lambda x: x != 0)).select(F.col(vector_id).cast("long").alias("id"), number.alias("vector"))


def _tree_search(shared, width: int, longest: float, k: int, certainty: float):
    """The function that searches the vectors of one tree for all shared queries."""

    def look(group):
        ids, first = np.unique(group.column("id").to_numpy(), return_index=True)
        vectors = group.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width)[first]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), search(ids, vectors, *shared.value, longest, k, certainty))))

    return look


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 20, certainty: float = 0.6, vector_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row.

    ``is_query`` is a condition on the vector id, named ``id``. Every other row is a candidate. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; on a tie the smaller id comes first. Rows that
    repeat an id count once. Vectors of another length than most don't take part. ``certainty`` is the
    chance that the search of a tree, when it stops, has missed no nearer vector that it looked for.
    """
    rows = save(usable_vectors(table, vector_id, vector), "vectors")
    shape = rows.groupBy(F.size("vector").alias("width")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).alias("longest")
    )
    usual = shape.orderBy(F.desc("rows"), "width").first()
    schema = "query_id long, vec_id long, score double"
    if usual is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == usual.width)
    trees, longest, width = -(-usual.rows // TREE_ROWS), float(np.sqrt(usual.longest)), usual.width
    queries = save(rows.where(is_query).dropDuplicates(["id"]), "queries")
    parts = -(-queries.count() // QUERY_ROWS)
    dealt = rows.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees)))
    found = table.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        some = queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        shared = table.sparkSession.sparkContext.broadcast(
            (some.column("id").to_numpy(), some.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width))
        )

        look = _tree_search(shared, width, longest, k, certainty)
        found = found.union(dealt.groupBy("tree").applyInArrow(look, schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
