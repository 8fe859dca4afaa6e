"""Small cleaning operators and rule presets on hand-made rows."""

from pyspark.sql import functions as F

from tablewright.operators.clean import (binarize_label, dedupe_keep_first, drop_missing, filter_compare,
                                         filter_domain, filter_range, replace_where, union_by_name)
from tablewright.operators.profile import missing_profile, table_shape, value_frequencies, word_count
from tablewright.operators.sampling import exact_sample, head_rows


def test_filters_and_replace(spark):
    df = spark.createDataFrame([(1, 30.0), (2, 50.0), (3, None), (4, 99.0), (5, 0.0)], "id int, x double")
    assert [r.id for r in filter_range(df, "x", 30, 50).collect()] == [1, 2]
    assert [r.id for r in filter_range(df, "x", 0, 50, inclusive=False).collect()] == [1]
    assert [r.id for r in filter_compare(df, "x", ">=", 50).collect()] == [2, 4]
    assert [r.id for r in filter_domain(df, "x", [0.0, 99.0]).collect()] == [4, 5]
    assert [r.x for r in replace_where(df, "x", F.col("x") < 40, 0).collect()] == [0.0, 50.0, None, 99.0, 0.0]
    b = binarize_label(df, "x")
    assert [r.x for r in b.collect()] == [1, 1, None, 1, 0]
    assert [r.x for r in binarize_label(df, "x", False, null_as=1).collect()] == [0, 0, 1, 0, 1]


def test_dedupe_keep_first_and_union(spark):
    a = spark.createDataFrame([("m", 2, "late"), ("m", 1, "early"), (None, 5, "n1"), (None, 3, "n0")],
                              "k string, o int, v string")
    got = {r.k: r.v for r in dedupe_keep_first(a, ["k"], ["o"]).collect()}
    assert got == {None: "n0", "m": "early"}
    u = union_by_name(a.select("k"), a.select("v"))
    assert u.columns == ["k", "v"] and u.count() == 8


def test_profiles_count_missing_and_shares(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "a"), (2.0, "?")], "x double, s string")
    prof = {r.column_name: r.missing_count for r in missing_profile(df).collect()}
    assert prof == {"__rows__": 4, "x": 2, "s": 1}
    shape = table_shape(df).first()
    assert (shape.rows, shape.columns) == (4, 2)
    freq = {(r.column_name, r.value): (r["count"], r.share) for r in value_frequencies(df, ["x"]).collect()}
    assert freq == {("x", 1.0): (1, 0.25), ("x", 2.0): (1, 0.25)}
    assert drop_missing(df).count() == 2


def test_word_count_keeps_empty_and_case(spark):
    # made-up lines: blank line, double space, trailing space, case and punctuation variants
    lines = spark.createDataFrame([("Doe doe Doe.",), ("",), ("a  b ",), ("Doe",), ("Doe",), ("",)], "value string")
    got = {r.word: r["count"] for r in word_count(lines, "value", 3).collect()}
    assert got == {"Doe": 3, "": 4}


def test_head_and_exact_sample(spark):
    df = spark.range(0, 100).withColumnRenamed("id", "k")
    assert [r.k for r in head_rows(df, 5, [F.col("k").desc()]).collect()] == [99, 98, 97, 96, 95]
    assert exact_sample(df, 10, 3, ["k"]).count() == 10


def test_frequency_codes_of_many_values(spark):
    from tablewright.operators import features as fe
    # made-up category column: 300 distinct values, ties and NULLs
    rows = [(i, f"t{i % 300:03d}" if i % 7 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, t string")
    coded, ks = fe.frequency_index(df, ["t"])
    assert ks["t"] == 300
    assert fe.most_frequent_code(coded, "tIndex", ks["t"]) == fe.mode_of_frequency_codes(ks["t"]) == 0
    assert coded.where("t IS NULL").select("tIndex").distinct().first()[0] == 300
    counts = {r.t: r["count"] for r in df.groupBy("t").count().collect() if r.t is not None}
    best = sorted(counts, key=lambda v: (-counts[v], v))
    got = {r.t: r.tIndex for r in coded.where("t IS NOT NULL").select("t", "tIndex").distinct().collect()}
    assert got == {v: i for i, v in enumerate(best)}


def test_projection_rescale_and_fitted_scalers(spark):
    from tablewright.functions.numeric import rescale
    from tablewright.operators import features as fe
    from tablewright.operators.clean import project_columns
    df = spark.createDataFrame([(1, 60.0, 5.0), (2, 90.0, 5.0), (3, None, 5.0)], "id int, m double, c double")
    p = project_columns(df, drop=["c"], rename={"m": "minutes"}, copy={"id": "key"})
    assert p.columns == ["id", "minutes", "key"]
    assert [r[0] for r in df.select(rescale("m", 60)).collect()] == [1.0, 1.5, None]
    std = fe.apply_standard(df, fe.fit_standard(df, ["m", "c"])).orderBy("id").collect()
    assert [r.m for r in std] == [-1.0, 1.0, None] and [r.c for r in std] == [0.0, 0.0, 0.0]
    mm = fe.apply_minmax(df, fe.fit_minmax(df, ["m", "c"])).orderBy("id").collect()
    assert [r.m for r in mm] == [0.0, 1.0, None] and [r.c for r in mm] == [0.0, 0.0, 0.0]
