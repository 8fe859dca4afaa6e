"""Vectors as blocks of integer matrices, which numpy handles at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

BLOCK_VALUES = 1 << 20  # most components in a block, which bounds a task's memory
LARGEST = 1 << 27  # scaled components from here on are no embedding: their squares may leave 64 bits


def scaled(values: np.ndarray, scale: int) -> np.ndarray:
    """Floor of ``scale`` times each component, taken as double."""
    return np.floor(values.astype(np.float64) * scale)


def integer_blocks(vectors: DataFrame, id_col: str, vec_col: str, dims: int, scale: int) -> DataFrame:
    """Blocks of ``ids`` and ``x``, the 32-bit integers of ``scaled`` row by row.

    Vectors that are NULL, have another length than ``dims``, or hold a NULL,
    non-finite or absurdly large component (``LARGEST``) are left out.  NULL
    ids and repeated rows stay; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec")).where(F.size("vec") == dims)
    schema = StructType([StructField("ids", ArrayType(rows.schema["id"].dataType)), StructField("x", BinaryType())])
    height = max(1, BLOCK_VALUES // dims)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            x = scaled(values, scale).reshape(-1, dims)
            usable = (np.abs(x) < LARGEST).all(axis=1)  # false for NaN, and so for NULL
            ids, x = batch.column(0).filter(pa.array(usable)), x[usable].astype("<i4")
            for start in range(0, len(x), height):
                part = ids.slice(start, height)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part),
                     pa.array([x[start:start + height].tobytes()], pa.binary())], ["ids", "x"])

    return rows.mapInArrow(pack, schema)


def matrix(column: pa.Array, row: int, kind: str, width: int) -> np.ndarray:
    """The matrix in one cell of a binary column."""
    return np.frombuffer(column[row].as_buffer(), kind).reshape(-1, width)
