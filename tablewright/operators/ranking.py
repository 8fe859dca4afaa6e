"""Running totals over any number of rows, none of which sees them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window, functions as F


def running_sums(df: DataFrame, order_cols: Sequence[str], sum_cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over the rows of the same group
    with smaller ``order_cols``, which must be unique within a group.

    The rows are sorted into ranges, as many as the session's shuffles have
    partitions; each range is summed on its own and starts at the total of the
    earlier ones.  The sorted rows stay persisted for as long as the result is
    used, so that both steps see the same ranges.
    """
    g = list(group_cols)
    ranges = df.repartitionByRange(*g, *order_cols).withColumn("_range", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    earlier = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(*g, "_range").agg(*(F.sum(c).alias(c) for c in sum_cols)).select(
        *(F.col(c).alias(f"_start_{c}") for c in g), F.col("_range").alias("_start_range"),
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_start_of_{c}") for c in sum_cols))
    within = Window.partitionBy(*g, "_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranges.select("*", *(F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_inside_{c}") for c in sum_cols))
    same = F.col("_range") == F.col("_start_range")
    for c in g:
        same &= F.col(c).eqNullSafe(F.col(f"_start_{c}"))
    return inside.join(starts, same).select(
        *df.columns, *((F.col(f"_start_of_{c}") + F.col(f"_inside_{c}")).alias(f"{c}_before") for c in sum_cols))
