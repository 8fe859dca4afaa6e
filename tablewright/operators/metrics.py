"""Evaluation metrics over tables of labels and predictions, and model
selection over tables of results.  All are aggregates; nothing is collected
except the final handful of numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tablewright.operators.ranking import running_sums


def accuracy(df: DataFrame, label: str, pred: str) -> DataFrame:
    """n, correct and accuracy (NULL when n is 0)."""
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col(label) == F.col(pred)).alias("correct")).select(
        "n", "correct", F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"))


def confusion_matrix(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Counts by true and predicted class, zero cells included; classes are
    the values seen as label or prediction."""
    classes = df.select(F.col(label).alias("c")).union(df.select(F.col(pred).alias("c"))).distinct()
    grid = classes.select(F.col("c").alias("label")).crossJoin(classes.select(F.col("c").alias("prediction")))
    counts = df.groupBy(F.col(label).alias("label"), F.col(pred).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count"))
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, then 'accuracy',
    'macro avg' and 'weighted avg' rows; 0/0 gives 0."""
    cm = confusion_matrix(df, label, pred)
    per = cm.groupBy("label").agg(F.sum("count").alias("support"),
                                  F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count"))).alias("tp")) \
        .withColumnRenamed("label", "c")
    predicted = cm.groupBy("prediction").agg(F.sum("count").alias("pp")).withColumnRenamed("prediction", "c")
    per = per.join(predicted, "c")
    per = per.select(
        "c", "support",
        F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).otherwise(F.lit(0.0)).alias("precision"),
        F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0)).alias("recall"),
        "tp")
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall")
                                      / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0)))
    classes = per.select(F.col("c").cast("string").alias("class"), "precision", "recall", "f1",
                         F.col("support").cast("long").alias("support"))
    summary = per.agg(F.sum("support").alias("n"), F.sum("tp").alias("tp"),
                      F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                      F.sum(F.col("precision") * F.col("support")).alias("wp"),
                      F.sum(F.col("recall") * F.col("support")).alias("wr"),
                      F.sum(F.col("f1") * F.col("support")).alias("wf"))
    n = F.col("n")
    acc = summary.select(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"),
                         F.when(n > 0, F.col("tp") / n).alias("f1"), n.cast("long").alias("support"))
    macro = summary.select(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"),
                           F.col("mr").alias("recall"), F.col("mf").alias("f1"), n.cast("long").alias("support"))
    weighted = summary.select(F.lit("weighted avg").alias("class"),
                              F.when(n > 0, F.col("wp") / n).alias("precision"),
                              F.when(n > 0, F.col("wr") / n).alias("recall"),
                              F.when(n > 0, F.col("wf") / n).alias("f1"), n.cast("long").alias("support"))
    return classes.unionByName(acc).unionByName(macro).unionByName(weighted)


def roc_auc(df: DataFrame, label: str, score: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC: P(score of a random positive > a random negative),
    ties counting one half.  n_pos, n_neg, auc (NULL if a class is empty),
    one row per group, or a single one without ``group_cols``.

    Works on class counts per score with running sums over ranges of them."""
    counts = df.groupBy(*group_cols, F.col(score).cast("double").alias("_score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    agg = running_sums(counts, ["_score"], ["neg"], group_cols).groupBy(*group_cols).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("_num"))
    return agg.select(
        *group_cols, F.col("n_pos").cast("long").alias("n_pos"), F.col("n_neg").cast("long").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))


def roc_auc_value(df: DataFrame, label: str, score: str) -> float | None:
    return roc_auc(df, label, score).first()["auc"]


def ordered_priority(col: str, order: list[str]):
    """Rank of a value in a preferred order; others after, ascending."""
    expr = F.lit(len(order))
    for i, v in reversed(list(enumerate(order))):
        expr = F.when(F.col(col) == F.lit(v), F.lit(i)).otherwise(expr)
    return expr


def select_best(results: DataFrame, group_cols: list[str], order: list) -> DataFrame:
    """The first row per group by ``order`` (columns compared ascending; negate
    a score to prefer high ones).  A ``min_by`` over a struct, so partial
    aggregation applies and no group is gathered whole."""
    key = F.struct(*[e.alias(f"_o{i}") for i, e in enumerate(order)])
    others = [c for c in results.columns if c not in group_cols]
    best = results.groupBy(*group_cols).agg(F.min_by(F.struct(*others), key).alias("_best"))
    return best.select(*group_cols, *[F.col(f"_best.{c}").alias(c) for c in others])


def champion_challenger(results: DataFrame, tol: float = 0.01, group_col: str = "experiment",
                        set_col: str = "feature_set", score_col: str = "score") -> DataFrame:
    """Per experiment: best base/max/product scores and the decision rule
    ('do_nothing' when the best challenger trails base by more than tol;
    else 'max' if max strictly beats product, else 'product')."""
    agg = results.groupBy(group_col).agg(
        F.max(F.when(F.col(set_col) == "base", F.col(score_col))).alias("base_score"),
        F.max(F.when(F.col(set_col) == "max", F.col(score_col))).alias("max_score"),
        F.max(F.when(F.col(set_col) == "product", F.col(score_col))).alias("product_score"))
    agg = agg.where(F.col("base_score").isNotNull() & F.col("max_score").isNotNull()
                    & F.col("product_score").isNotNull())
    best = F.greatest("max_score", "product_score")
    decision = (F.when(best - F.col("base_score") < F.lit(-tol), F.lit("do_nothing"))
                 .when(F.col("max_score") > F.col("product_score"), F.lit("max"))
                 .otherwise(F.lit("product")))
    return agg.select(group_col, "base_score", "max_score", "product_score", decision.alias("decision"))
