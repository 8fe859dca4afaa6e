"""Connected components of an undirected graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tablewright.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected with, for all
    ids in the long columns ``a`` and ``b``.

    Every round hangs each id's neighbours below its smallest neighbour, which
    turns the graph into stars in few rounds.  Each round is written to shared
    storage, so nothing is computed twice; only counts reach the driver.
    """
    both = lambda e: e.union(e.select("b", "a"))
    now = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    mark = None
    while True:
        # large star: neighbours above an id move below its smallest neighbour
        near = both(now)
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # small star: an id and its smaller neighbours move below the smallest of them
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(low, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = written(small.union(low.select("a", F.col("least").alias("b"))).distinct(), "edges")
        # done when no id is both above one and below another, which makes all of them stars
        state = now.agg(F.count(F.lit(1)), F.countDistinct("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if state == mark:
            break
        mark = state
    roots = now.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("component"))
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
