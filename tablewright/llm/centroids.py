"""Exact k-means on integer vectors with an incremental distance matrix.

Each vector keeps its dot products with all centroids.  When a centroid moves,
only its components that changed are multiplied again, and the nearest
centroid follows from the updated products.  All arithmetic is on integers, so
the result doesn't depend on how the rows are spread or summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewright.llm.storage import written
from tablewright.llm.vectors import LARGEST, integer_blocks, matrix, scaled
from tablewright.sources.tables import read_table

EXACT = 1 << 53  # doubles hold every integer up to here, so fast float products are exact below


@dataclass
class Clustering:
    """``members`` has one row per vector: id, ``cluster`` and squared
    ``distance``.  ``inertia`` is the sum of distances for each centroid."""
    members: DataFrame
    centroids: np.ndarray
    inertia: list[int]


def first_centroids(vectors: DataFrame, k: int, id_col: str, vec_col: str, dims: int, scale: int, seed: int) -> np.ndarray:
    """The ``k`` usable vectors whose salted id has the smallest SHA-256.
    NULL ids come last and equal ids in order of their vectors."""
    # NaN is the largest double here
    usable = F.forall(vec_col, lambda c: F.coalesce((c.cast("double") * scale).between(1 - LARGEST, LARGEST - 1e-6), F.lit(False)))
    drawn = vectors.where((F.size(vec_col) == dims) & usable).select(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256).alias("draw"), F.col(vec_col).alias("vec"))
    rows = drawn.orderBy(F.asc_nulls_last("draw"), "vec").limit(k).collect()
    return scaled(np.array([r["vec"] for r in rows]), scale).astype(np.int64).reshape(-1, dims)


def product(x: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Exact integer product of a matrix and a vector."""
    if float(np.abs(x).max(initial=0)) * float(np.abs(change).sum()) < EXACT:
        return (x.astype(np.float64) @ change.astype(np.float64)).astype(np.int64)
    return x.astype(np.int64) @ change


def assigned(state: DataFrame, centroids: np.ndarray, change: np.ndarray) -> DataFrame:
    """``state`` with dot products moved by ``change``, the centroids' last
    step, and per block the ``totals`` of each centroid: members, summed
    distances and summed components."""
    k, dims = centroids.shape
    norms = (centroids * centroids).sum(axis=1)
    moved = [np.flatnonzero(step) for step in change]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = matrix(batch.column("x"), row, "<i4", dims)
                known = batch.column("dots")[row]
                dots = matrix(batch.column("dots"), row, "<i8", k).copy() if known.is_valid else np.zeros((len(x), k), np.int64)
                for j, where in enumerate(moved):
                    if len(where):
                        dots[:, j] += product(x[:, where], change[j, where])
                gap = norms - 2 * dots  # squared distance without the vector's own square
                near = gap.argmin(axis=1)  # the smaller number on a tie
                far = gap[np.arange(len(x)), near] + np.einsum("ij,ij->i", x, x, dtype=np.int64)
                totals = [[int((near == j).sum()), int(far[near == j].sum()), *x[near == j].sum(axis=0, dtype=np.int64).tolist()]
                          for j in range(k)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids").slice(row, 1), batch.column("x").slice(row, 1), pa.array([dots.tobytes()], pa.binary()),
                     pa.array([near.astype("<i4").tobytes()], pa.binary()), pa.array([far.astype("<i8").tobytes()], pa.binary()),
                     pa.array([sum(totals, [])], pa.list_(pa.int64()))],
                    ["ids", "x", "dots", "near", "far", "totals"])

    kind = state.schema["ids"].dataType.simpleString()
    return state.mapInArrow(assign, f"ids {kind}, x binary, dots binary, near binary, far binary, totals array<bigint>")


def gathered(state: DataFrame, k: int, dims: int) -> np.ndarray:
    """``totals`` over all blocks as Python integers, one row per centroid."""
    sums = state.select(F.posexplode("totals").alias("place", "value")).groupBy("place").agg(
        F.sum(F.col("value").cast("decimal(38, 0)")).alias("value")).collect()
    out = np.zeros(k * (dims + 2), dtype=object)
    for row in sums:
        out[row["place"]] = int(row["value"])
    return out.reshape(k, dims + 2)


def members_of(state: DataFrame) -> DataFrame:
    """One row per vector from the blocks."""
    kind = state.schema["ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[row].values, pa.array(matrix(batch.column("near"), row, "<i4", 1)[:, 0]),
                     pa.array(matrix(batch.column("far"), row, "<i8", 1)[:, 0])], ["id", "cluster", "distance"])

    return state.select("ids", "near", "far").mapInArrow(unpack, f"id {kind}, cluster int, distance bigint")


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3,
                    id_col: str = "vec_id", vec_col: str = "embedding") -> Clustering:
    """``rounds`` of Lloyd's algorithm on ``floor(scale * component)``.

    Only centroids and their totals, ``k * dims`` numbers, pass through the
    driver.  Vectors that ``integer_blocks`` leaves out have no row; repeated
    rows count each time; with fewer than ``k`` vectors there are fewer
    centroids.  A centroid without members stays where it is.
    """
    centroids = first_centroids(vectors, k, id_col, vec_col, dims, scale, seed)
    change, last = centroids, None
    state = integer_blocks(vectors, id_col, vec_col, dims, scale).withColumn("dots", F.lit(None).cast("binary"))
    if not len(centroids):
        empty = vectors.select(F.col(id_col).alias("id"), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0)
        return Clustering(empty, centroids, [])
    for step in range(rounds + 1):
        state = assigned(state, centroids, change).persist(StorageLevel.MEMORY_AND_DISK)
        totals = gathered(state, len(centroids), dims)
        if last is not None:
            last.unpersist()
        last = state
        if step < rounds:
            moved = np.array([[s // t[0] for s in t[2:]] if t[0] else c for t, c in zip(totals, centroids.tolist(), strict=True)], dtype=np.int64)
            centroids, change = moved, moved - centroids
    members = written(members_of(state), "clusters")
    state.unpersist()
    return Clustering(members, centroids, [int(t[1]) for t in totals])


def cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, distance and the clusters' inertia for every embedding."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return found.members.select(
        F.col("id").alias("vec_id"), "cluster", "distance", of_cluster(found.inertia, "bigint").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
