"""Metrics, selection rules, joins and sequential filters against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablewright.operators.metrics import (champion_challenger, classification_report, confusion_matrix,
                                           ordered_priority, roc_auc, select_best)
from tablewright.operators.outliers import zscore_filter_sequential
from tablewright.plans.heart_exams import iqr_filter_sequential


def test_roc_auc_matches_pairs(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 40)) / 4) for _ in range(3000)]
    got = roc_auc(spark.createDataFrame(rows, "label int, score double"), "label", "score").first()
    pos = np.array([s for l, s in rows if l == 1])
    neg = np.array([s for l, s in rows if l == 0])
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert (got.n_pos, got.n_neg) == (len(pos), len(neg))
    assert got.auc == pytest.approx(want, rel=1e-12)


def test_roc_auc_single_class_is_null(spark):
    got = roc_auc(spark.createDataFrame([(1, 0.3), (1, 0.5)], "label int, score double"), "label", "score").first()
    assert got.auc is None and got.n_neg == 0


def test_confusion_and_report(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1), (2, 0)], "label int, prediction int")
    cm = {(r.label, r.prediction): r["count"] for r in confusion_matrix(df, "label", "prediction").collect()}
    assert len(cm) == 9 and cm[(2, 2)] == 0 and cm[(1, 1)] == 2
    rep = {r["class"]: r for r in classification_report(df, "label", "prediction").collect()}
    assert rep["2"].precision == 0.0 and rep["2"].recall == 0.0 and rep["2"].f1 == 0.0
    assert rep["1"].precision == pytest.approx(2 / 3) and rep["1"].recall == 1.0
    assert rep["accuracy"].f1 == pytest.approx(3 / 5) and rep["accuracy"].precision is None
    assert rep["macro avg"].recall == pytest.approx((0.5 + 1 + 0) / 3)
    assert rep["weighted avg"].support == 5


def test_select_best_tie_breaks(spark):
    runs = spark.createDataFrame([
        (1, "e", "random_forest", "max", 0.9), (2, "e", "logistic_regression", "max", 0.9),
        (3, "e", "svm", "base", 0.9), (4, "e", "svm", "base", 0.8), (5, "f", "zeta", "other", 0.7),
        (6, "f", "alpha", "other", 0.7)], "run_id long, experiment string, model string, feature_set string, score double")
    order = [-F.col("score"), ordered_priority("feature_set", ["base", "max"]), F.col("feature_set"),
             ordered_priority("model", ["logistic_regression", "random_forest", "svm"]), F.col("model"), F.col("run_id")]
    best = {r.experiment: r.run_id for r in select_best(runs, ["experiment"], order).collect()}
    assert best == {"e": 3, "f": 6}


def test_champion_challenger_rule(spark):
    rows = [("a", "base", 0.90), ("a", "max", 0.895), ("a", "product", 0.88),
            ("e", "base", 0.90), ("e", "max", 0.89), ("e", "product", 0.80),
            ("b", "base", 0.90), ("b", "max", 0.85), ("b", "product", 0.87),
            ("c", "base", 0.5), ("c", "max", 0.6), ("c", "product", 0.6), ("d", "base", 0.5)]
    df = spark.createDataFrame(rows, "experiment string, feature_set string, score double")
    got = {r.experiment: r.decision for r in champion_challenger(df).collect()}
    # 0.89 - 0.90 is just below -0.01 in double precision
    assert got == {"a": "max", "b": "do_nothing", "c": "product", "e": "do_nothing"}


def test_sequential_filters_match_brute_force(spark):
    rnd = np.random.default_rng(5)
    a = rnd.normal(0, 1, 400)
    b = rnd.standard_t(2, 400)
    pdf_rows = [(i, float(x), float(y), 1.0) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(pdf_rows, "id long, a double, b double, const double")
    keep = np.ones(400, bool)
    for col in (a, b):
        q1, q3 = np.quantile(col[keep], [0.25, 0.75])
        keep &= (col >= q1 - 1.5 * (q3 - q1)) & (col <= q3 + 1.5 * (q3 - q1))
    got = sorted(r.id for r in iqr_filter_sequential(df, ["a", "b"]).collect())
    assert got == list(np.nonzero(keep)[0])
    keep = np.ones(400, bool)
    for col in (a, b):
        m, sd = col[keep].mean(), col[keep].std(ddof=1)
        keep &= np.abs(col - m) / sd - 3 < 0.01
    got = sorted(r.id for r in zscore_filter_sequential(df, ["a", "const", "b"]).collect())
    assert got == list(np.nonzero(keep)[0])
