"""Exact quantiles, samples and splits against brute force, with a
dominant group and under repartitioning."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions.hashing import key_hash
from tablewright.operators import sampling
from tablewright.operators.profile import box_stats_long
from tablewright.operators.sampling import (bernoulli_sample, exact_sample, exact_split, flag_smallest, largest_remainder_quotas,
                                            part_by_draw, stratified_folds, stratified_split)

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", "single"])
        v = round(rnd.lognormvariate(2, 1), rnd.choice([0, 1, 3])) if rnd.random() > 0.05 else None
        rows.append((i, g, v))
    rows.append((6001, "only_null", None))
    rows.append((6002, "one", 5.0))
    return spark.createDataFrame(rows, "id long, g string, v double")


def test_box_stats_match_brute_force(spark, skewed):
    out = {r.g: r for r in box_stats_long(skewed.where(F.col("v").isNotNull()), ["g"], "v").collect()}
    pdf = skewed.toPandas().dropna()
    for g, part in pdf.groupby("g"):
        vals = np.sort(part["v"].to_numpy())
        q1, q3 = np.quantile(vals, 0.25), np.quantile(vals, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = out[g]
        assert r.n == len(vals)
        assert r.lower_whisker == vals[vals >= lo].min()
        assert r.upper_whisker == vals[vals <= hi].max()
        assert r.n_outliers == int(((vals < lo) | (vals > hi)).sum())


def test_flag_smallest_exact_and_partition_independent(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = flag_smallest(df.repartition(1), 42, ["k"], 777, flag="s").where("s").select("k")
    b = flag_smallest(df.repartition(7), 42, ["k"], 777, flag="s").where("s").select("k")
    ka, kb = sorted(r.k for r in a.collect()), sorted(r.k for r in b.collect())
    assert len(ka) == 777 and ka == kb


def test_flag_smallest_more_than_rows(spark):
    df = spark.range(0, 10).withColumnRenamed("id", "k")
    assert flag_smallest(df, 1, ["k"], 100, flag="s").where("s").count() == 10


def test_exact_split_counts(spark):
    df = spark.range(0, 1001).withColumnRenamed("id", "k")
    out = exact_split(df, 0.2, 42, ["k"])
    assert out.where(F.col("split") == "test").count() == math.ceil(0.2 * 1001)
    assert out.count() == 1001 and out.select("k").distinct().count() == 1001


def test_largest_remainder_tie_rules():
    assert largest_remainder_quotas({0: 5, 1: 5}, 3) == {0: 2, 1: 1}
    assert largest_remainder_quotas({0: 3, 1: 7}, 2) == {0: 1, 1: 1}
    q = largest_remainder_quotas({0: 550, 1: 447}, 100)
    assert sum(q.values()) == 100 and q == {0: 55, 1: 45}


def test_stratified_split_and_folds(spark):
    rows = [(i, 1 if i % 7 < 3 else 0) for i in range(997)]
    df = spark.createDataFrame(rows, "k long, label int")
    out = stratified_split(df, "label", 0.1, 42, ["k"]).toPandas()
    n = len(rows)
    total = math.ceil(0.1 * n)
    counts = {c: int((df.toPandas().label == c).sum()) for c in (0, 1)}
    quotas = largest_remainder_quotas(counts, total)
    for c in (0, 1):
        assert int(((out.label == c) & (out.split == "test")).sum()) == quotas[c]
    folds = stratified_folds(df.repartition(5), "label", 5, 42, ["k"]).toPandas()
    for c in (0, 1):
        sizes = folds[folds.label == c].fold.value_counts()
        assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1
    again = stratified_folds(df.repartition(2), "label", 5, 42, ["k"]).toPandas()
    assert folds.sort_values("k").fold.tolist() == again.sort_values("k").fold.tolist()


def test_bernoulli_sample_rate_and_reproducible(spark):
    df = spark.range(0, 200000).withColumnRenamed("id", "k")
    a = bernoulli_sample(df.repartition(3), 0.01, 42, ["k"])
    b = bernoulli_sample(df.repartition(11), 0.01, 42, ["k"])
    n = a.count()
    assert abs(n - 2000) <= 4 * math.sqrt(200000 * 0.01 * 0.99)
    assert sorted(r.k for r in a.collect()) == sorted(r.k for r in b.collect())


def test_parts_by_draw_match_a_sort(spark, monkeypatch):
    monkeypatch.setattr(sampling, "FEW_DRAWS", 3)  # narrow to the last digit
    df = spark.range(3000).select((F.col("id") % 700).alias("k"), F.when(F.col("id") % 5 > 0, F.col("id") % 2).alias("g"))
    ranks = lambda sizes: {group: [0, n // 3, n // 3 + 1, n - 1, n, n + 5] for group, n in sizes.items()}
    out = part_by_draw(df, 8, ["k"], ranks, ["g"]).withColumn("draw", F.shiftrightunsigned(key_hash(8, "k"), 1)).collect()
    assert len(out) == 3000
    for group in (None, 0, 1):
        parts = [r.part for r in sorted((r for r in out if r.g == group), key=lambda r: (r.draw, r.part))]
        n = len(parts)
        assert parts == [1] * (n // 3) + [2] + [3] * (n - 2 - n // 3) + [4]


def test_exact_sample_needs_no_join_or_window(spark, capsys):
    df = spark.range(100_000).withColumnRenamed("id", "k")
    sample = exact_sample(df, 1234, 5, ["k"])
    sample.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Window" not in plan and "Exchange" not in plan
    assert sample.count() == 1234 == sample.distinct().count()
    assert exact_sample(df, 0, 5, ["k"]).count() == 0 and exact_sample(df.limit(7), 9, 5, ["k"]).count() == 7
