"""Embedding whitening by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance come from a small block of
directions.  Each pass over the centred vectors multiplies the block by the
covariance, which is never built itself; a Chebyshev recurrence over such
passes damps the directions outside the wanted subspace.  QR and Rayleigh-Ritz
then give the components, until their residuals certify them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewright.llm.storage import written
from tablewright.llm.vectors import integer_blocks, matrix
from tablewright.sources.tables import read_table

SPARE = 16  # directions besides the wanted ones; more of them take fewer passes
MOST_DEGREE = 12
MOST_CYCLES = 200
EXACT, CERTIFIED = 1e-14, 1e-11  # residuals relative to the largest eigenvalue


@dataclass
class Whitening:
    """``rows`` has id, ``deviation`` and the array ``whitened`` per vector.
    ``values`` are the eigenvalues, ``explained`` their shares of the trace."""
    rows: DataFrame
    n: int
    values: np.ndarray
    explained: np.ndarray
    identity_error: float


def summed(blocks: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray], height: int, width: int) -> np.ndarray:
    """Sum of the ``height x width`` matrices that ``part`` gives for each block."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, width))
        for batch in batches:
            for row in range(batch.num_rows):
                total += part(matrix(batch.column(0), row, "<i4", dims))
        yield pa.RecordBatch.from_arrays([pa.array(range(height), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["line", "part"])

    parts = blocks.select("x").mapInArrow(partial, "line int, part array<double>")
    rows = parts.groupBy("line").agg(F.array(*(F.sum(F.get("part", F.lit(j))) for j in range(width))).alias("total")).collect()
    out = np.zeros((height, width))
    for row in rows:
        out[row["line"]] = row["total"]
    return out


def filtered(times: Callable[[np.ndarray], np.ndarray], basis: np.ndarray, image: np.ndarray, values: np.ndarray, wanted: int,
             error: float) -> np.ndarray:
    """The block under a Chebyshev polynomial of the covariance, small on
    eigenvalues from 0 to the block's least and steep above.  The degree is
    what ``error`` still needs, but stays below the point where the first
    directions would drown the last wanted one."""
    half = max(values[-1], 1e-6 * values[0]) / 2
    growth = lambda value: math.acosh(max(value / half - 1, 1 + 1e-9))
    spread = growth(values[0]) - growth(values[wanted - 1])
    needed = math.log(error / EXACT) / growth(values[wanted - 1]) + 1
    degree = int(max(1, min(MOST_DEGREE, needed, math.log(1e8) / max(spread, 1e-9))))
    before, now = basis, image / half - basis
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) / half - now) - before
    return now


def leading_components(times: Callable[[np.ndarray], np.ndarray], dims: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of the matrix behind ``times``,
    at most ``components`` and only those above rounding error."""
    width = min(dims, components + SPARE)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, width)))[0]
    best = math.inf
    for _ in range(MOST_CYCLES):
        image = times(basis)
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = np.maximum(values[::-1], 0), turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        if values[0] == 0:
            return values[:0], basis[:, :0]
        wanted = min(components, max(1, int((values > 1e-12 * values[0]).sum())))
        error = np.linalg.norm(image - basis * values, axis=0)[:wanted].max() / values[0]
        # certified, and another cycle would only stir the rounding errors
        if error <= EXACT or (error <= CERTIFIED and error > best / 4):
            return values[:wanted], basis[:, :wanted]
        best = min(best, error)
        basis = np.linalg.qr(filtered(times, basis, image, values, wanted, error))[0]
    raise RuntimeError(f"components not certified: residual {error:.1e} after {MOST_CYCLES} cycles")


def whiten_vectors(vectors: DataFrame, components: int = 32, scale: int = 64, id_col: str = "vec_id", vec_col: str = "embedding") -> Whitening:
    """Projects ``floor(scale * component)`` on the leading unit eigenvectors
    of its covariance (divisor n), each scaled to variance 1.

    Vectors must share the commonest length (the smaller on a tie);
    ``integer_blocks`` tells which others are left out.  Repeated rows count
    each time.  Directions without variance give no component, so equal
    vectors have an empty ``whitened`` and an empty table gives no rows.
    ``deviation`` is the exact squared length of ``n * x - sum(x)``.
    """
    length = vectors.where(F.size(vec_col) > 0).groupBy(F.size(vec_col).alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = length["dims"] if length else 1
    blocks = written(integer_blocks(vectors, id_col, vec_col, dims, scale), "vectors")
    # whole numbers, exact in doubles: a block's sums stay below 2^47
    totals = summed(blocks, dims, lambda x: np.vstack([np.full(dims, len(x)), x.sum(axis=0, dtype=np.int64)]), 2, dims)
    n, sums = int(totals[0, 0]), totals[1].astype(np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x.astype(np.int64) - sums) / n

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ block)
        return summed(blocks, dims, part, dims, block.shape[1]) / n

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    if not n:
        nothing = blocks.selectExpr("ids[0] as id", "cast(0 as decimal(38, 0)) as deviation", "array(0D) as whitened").limit(0)
        return Whitening(nothing, 0, np.zeros(0), np.zeros(0), 0.0)
    trace = summed(blocks, dims, lambda x: (centred(x) ** 2).sum(axis=0)[None], 1, dims).sum() / n
    values, basis = leading_components(covariance_times, dims, components)
    weights = basis / np.sqrt(values)
    width = len(values)
    error = 0.0
    if width:
        def moments(x: np.ndarray) -> np.ndarray:
            w = centred(x) @ weights
            return np.vstack([w.T @ w, w.sum(axis=0)])
        seen = summed(blocks, dims, moments, width + 1, width) / n
        error = float(np.abs(seen[:-1] - np.outer(seen[-1], seen[-1]) - np.eye(width)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                gap = n * matrix(batch.column("x"), row, "<i4", dims).astype(np.int64) - sums
                if float(np.abs(gap).max()) ** 2 * dims < 2 ** 62:
                    deviation = pa.array((gap * gap).sum(axis=1)).cast(pa.decimal128(38, 0))
                else:
                    deviation = pa.array([Decimal(sum(g * g for g in line)) for line in gap.tolist()], pa.decimal128(38, 0))
                white = (gap / n) @ weights
                ends = pa.array(np.arange(len(gap) + 1) * width, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[row].values, deviation, pa.ListArray.from_arrays(ends, pa.array(white.ravel()))],
                    ["id", "deviation", "whitened"])

    rows = blocks.mapInArrow(project, f"id {kind}, deviation decimal(38, 0), whitened array<double>")
    return Whitening(rows, n, values, values / trace if width else values, error)


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per embedding and component.  ``deviation`` is NULL where it
    exceeds a long, as it may with many millions of embeddings."""
    white = whiten_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
    shares = F.array(*map(F.lit, white.explained.tolist())).cast("array<double>")
    return white.rows.select(
        F.col("id").alias("vec_id"), F.col("deviation").try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(white.n).cast("long").alias("n"), "deviation", F.col("value").alias("whitened"),
        F.get(shares, F.col("place")).alias("explained"), F.lit(white.identity_error).alias("identity_error"))
