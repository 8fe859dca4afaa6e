"""Column expressions on small hand-made frames, including odd values."""

import numpy as np
from pyspark.sql import functions as F

from tablewright.functions.numeric import clip, parse_number, round_half_even, truncate_to_int


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_number_accepts_plain_decimals_only(spark):
    values = [" 63", "63.0", "-9", "-9.0", "+4", "?", "", "NaN", "0.5.0", "1e3", "abc", None]
    got = [r[0] for r in one_col(spark, values).select(parse_number("v")).collect()]
    assert got == [63.0, 63.0, -9.0, -9.0, 4.0, None, None, None, None, None, None, None]


def test_round_half_even_scales_then_rints(spark):
    values = [0.125, 1.015, 2.675, 0.135, 10580.0109, -3.005, None]
    got = [r[0] for r in one_col(spark, values, "double").select(round_half_even("v", 2)).collect()]
    want = [None if v is None else float(np.rint(v * 100) / 100) for v in values]
    assert got == want


def test_truncate_to_int_toward_zero_and_nan(spark):
    df = one_col(spark, [3.7, -3.7, float("nan"), None, 1.49e6], "float")
    assert [r[0] for r in df.select(truncate_to_int("v")).collect()] == [3, -3, None, None, 1490000]


def test_clip_keeps_null(spark):
    df = one_col(spark, [-9.0, -0.5, 2.0, 4.5, None], "double")
    assert [r[0] for r in df.select(clip("v", 0, 4)).collect()] == [0.0, 0.0, 2.0, 4.0, None]


def test_null_column_helpers_do_not_raise_under_ansi(spark):
    df = one_col(spark, ["x", "1.5"])
    assert df.select(parse_number("v").cast("int")).count() == 2
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert df.select(F.col("v").try_cast("double")).collect()[0][0] is None
