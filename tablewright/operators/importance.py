"""How much a fitted model relies on each of its input columns."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, functions as F

from tablewright.functions.hashing import key_hash
from tablewright.operators.metrics import roc_auc
from tablewright.operators.models import positive_probability
from tablewright.operators.ranking import running_sums


def shuffled_copies(rows: DataFrame, columns: list[str], key: str, seed: int) -> DataFrame:
    """``rows`` once for every column, named in ``shuffled``, whose values are
    put in a random order among them, and once unchanged (``shuffled`` NULL).

    ``key`` is unique.  Each row has a place in the order of the keys and, for
    each column, in the order of a hash; it takes the value of the row that
    has its place in the other order.
    """
    orders = F.array(F.lit(None).cast("string"), *(F.lit(c) for c in columns))
    copies = rows.select(F.col(key).alias("_id"), F.explode(orders).alias("shuffled"), F.lit(1).alias("_at"))
    draw = F.when(F.col("shuffled").isNotNull(), key_hash(seed, "shuffled", "_id")).otherwise(0)
    placed = running_sums(copies.withColumn("_draw", draw), ["_draw", "_id"], ["_at"], ["shuffled"])
    takers = placed.where("shuffled is null").select("_at_before", F.col("_id").alias("_taker"))
    pairs = placed.join(takers, "_at_before").select("shuffled", "_taker", F.col("_id").alias("_giver"))
    given = rows.select(F.col(key).alias("_giver"), F.struct(*columns).alias("_given"))
    joined = rows.join(pairs, F.col(key) == F.col("_taker")).join(given, "_giver")
    return joined.select("shuffled", *(
        F.when(F.col("shuffled") == c, F.col(f"_given.`{c}`")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in rows.columns))


def permutation_importance(model: PipelineModel, rows: DataFrame, columns: list[str], key: str, label: str, seed: int = 42) -> DataFrame:
    """One row per column: ``test_auc``, the exact ROC AUC of the model on
    ``rows``, ``shuffled_auc``, that with the column's values shuffled, and
    ``importance``, the difference.  All are NULL if ``rows`` lack a class."""
    scored = model.transform(shuffled_copies(rows, columns, key, seed))
    found = {r["shuffled"]: r["auc"] for r in roc_auc(
        scored.select("shuffled", label, positive_probability(scored).alias("score")), label, "score", ["shuffled"]).collect()}
    whole = found.get(None)
    return rows.sparkSession.createDataFrame(
        [(c, whole, found.get(c), None if whole is None else whole - found[c]) for c in columns],
        "feature string, test_auc double, shuffled_auc double, importance double")
