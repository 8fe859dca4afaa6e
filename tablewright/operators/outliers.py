"""Sequential outlier filters: each column's bounds come from the rows that
survived the earlier columns."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F


def zscore_filter_sequential(df: DataFrame, cols: list[str], k: float = 3.0,
                             tol: float = 0.01) -> DataFrame:
    """Keep rows with |x - mean| / sd - k < tol, column after column, with
    the sample deviation of the surviving rows; a column whose deviation is
    0 or undefined is skipped.  Each step aggregates one row of statistics
    over the persisted input and filters with literals."""
    current = df.persist(StorageLevel.MEMORY_AND_DISK)
    for c in cols:
        row = current.agg(F.avg(c).alias("m"), F.stddev_samp(c).alias("sd")).first()
        mean, sd = row["m"], row["sd"]
        if sd is None or sd == 0 or mean is None:
            continue
        z = F.abs(F.col(c) - F.lit(float(mean))) / F.lit(float(sd))
        current = current.where(z - F.lit(k) < F.lit(tol))
    return current
