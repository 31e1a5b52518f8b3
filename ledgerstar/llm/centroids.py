"""Exact k-means over vectors of 64 whole numbers, on packed bit planes.

Bit ``p`` of all 64 components fits one 64-bit number, the vector's plane ``p``. The inner product of two
vectors is then a sum over pairs of planes: how many bits they share, weighted by the two planes' place
values. Distances are exact whole numbers, so the result depends neither on the order of rows nor on how
they are split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.storage import save

#: Components of a vector: the bits of one plane.
WIDTH = 64
#: Bits of a component at most, the sign included; squared distances of such vectors fit 64 bits.
MOST_PLANES = 28


def place_values(planes: int) -> np.ndarray:
    """What a bit of each plane is worth in two's complement: the last plane is negative."""
    values = np.int64(1) << np.arange(planes, dtype=np.int64)
    values[-1] = -values[-1]
    return values


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes (n x ``planes``) of whole numbers (n x 64)."""
    packed = [np.packbits((values >> p & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64) for p in range(planes)]
    return np.concatenate(packed, axis=1)


def component_sums(planes: np.ndarray) -> np.ndarray:
    """Sum of each of the 64 components over all vectors: set bits of each plane, times its place value."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return place_values(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers (n x 64) that ``to_planes`` packed."""
    return np.array([component_sums(row[None]) for row in planes], np.int64).reshape(-1, WIDTH)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of vectors, row by row, from their planes; one row of ``right`` may serve all of ``left``."""
    values, total = place_values(left.shape[1]), np.zeros(len(left), np.int64)
    for i, own in enumerate(values):
        for j, other in enumerate(values):
            total += own * other * np.bitwise_count(left[:, i] & right[:, j]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, squares: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (the first on a tie) and the squared distance to it."""
    own = inner_products(centroids, centroids)
    distance = np.stack([squares - 2 * inner_products(planes, c[None]) + s for c, s in zip(centroids, own)], axis=1)
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(planes)), cluster]


def whole_vectors(table: DataFrame, scale: int = 1024, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: the 64 components times ``scale``, rounded down.

    Left out are vectors that are null, have another length, or hold a component that is null, not finite or so
    large that its scaled value needs more than 28 bits.
    """
    number = F.col(vector).cast("array<double>")
    limit = float(2 ** (MOST_PLANES - 1)) / scale
    fits = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (x >= -limit) & (x < limit))
    kept = table.where(F.col(vector).isNotNull()).where((F.size(vector) == WIDTH) & fits)
    return kept.select(F.col(vector_id).cast("long").alias("vec_id"), F.transform(number, lambda x: F.floor(x * float(scale))).alias("vector"))


def _planes_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _pack(planes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = to_planes(_planes_of(batch.column("vector"), WIDTH), planes)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(packed.view(np.int64).ravel()), planes).cast(pa.list_(pa.int64()))
            square = inner_products(packed, packed)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists, pa.array(square)], ["vec_id", "planes", "square"])

    return pack


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    planes = _planes_of(batch.column("planes"), centroids.shape[1]).view(np.uint64)
    return planes, *nearest(planes, batch.column("square").to_numpy(), centroids)


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; each task sends one sum for each centroid and component."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes, cluster, _ = _assigned(batch, centroids)
            for number in np.unique(cluster):
                own = planes[cluster == number]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int32()), pa.array([len(own)]), pa.array([component_sums(own).tolist()])],
                    ["cluster", "rows", "sums"],
                )

    sums = packed.mapInArrow(add, "cluster int, rows long, sums array<long>").select("cluster", "rows", F.posexplode("sums"))
    total = sums.groupBy("cluster", "pos").agg(F.sum("rows").alias("rows"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    values = from_planes(centroids)
    for row in total.collect():  # 64 rows for each centroid
        values[row.cluster, row.pos] = int(row.total) // row.rows
    return to_planes(values, centroids.shape[1])


def cluster_vectors(
    table: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024,
    vector_id: str = "vec_id", vector: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """Assign every vector of 64 components to the nearest of ``clusters`` centroids.

    Centroids start as the vectors whose ids have the smallest SHA-256 with ``seed``; each of ``rounds`` rounds
    moves them to the rounded-down mean of their vectors, where a centroid without vectors stays. Returns the
    vectors (``vec_id``, ``cluster``, ``distance``: the squared distance) and the centroids (``cluster``, ``centroid``).
    See ``whole_vectors`` for what takes no part. Rows that repeat an id count one by one; rows without an id
    take part but start no centroid while others can. Fewer vectors than clusters make fewer clusters, and an
    empty table none. Only centroids, never vectors, pass through the driver.
    """
    spark = table.sparkSession
    whole = whole_vectors(table, scale, vector_id, vector)
    largest = whole.agg(F.max(F.array_max(F.transform("vector", lambda x: F.greatest(x, -x - 1))))).first()[0]
    planes = int(largest or 0).bit_length() + 1
    packed = save(whole.mapInArrow(_pack(planes), "vec_id long, planes array<long>, square long"), "planes")
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(start.asc_nulls_last(), "planes").limit(clusters).collect()
    centroids = np.array([row.planes for row in first], np.int64).reshape(-1, planes).view(np.uint64)
    for _ in range(rounds if first else 0):
        centroids = _moved(packed, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = _assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = spark.createDataFrame(list(enumerate(from_planes(centroids).tolist())), "cluster int, centroid array<long>")
    return packed.mapInArrow(assign, "vec_id long, cluster int, distance long"), found


def inertia(assigned: DataFrame) -> DataFrame:
    """``cluster``, ``cluster_inertia`` (the summed squared distances of its vectors) and ``inertia`` (those of all clusters)."""
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    return sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
