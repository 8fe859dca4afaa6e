import numpy as np
import pytest
from pyspark.sql import functions as F
from tablewright.operators.ranking import running_sums


@pytest.fixture(scope="module")
def rows(spark):
    """Two informative columns, a third of noise, and labels wrong in a tenth of the rows."""
    df = spark.range(1500).select(F.col("id").alias("k"), *(F.rand(s).alias(c) for s, c in enumerate("abc")), F.rand(9).alias("noise"))
    truth = (F.col("a") + F.col("b") * F.col("b") > 0.9) != (F.col("noise") < 0.1)
    return df.withColumn("label", truth.cast("double")).withColumn("fold", (F.col("k") % 3).cast("int")).drop("noise").persist()


def test_running_sums_match_numpy(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), F.col("id").alias("o"), (F.col("id") % 7).alias("v"))
    df = df.withColumn("g", F.when(F.col("g") > 0, F.col("g")))  # one group is NULL
    out = running_sums(df.repartition(9), ["o"], ["v"], ["g"]).toPandas().sort_values("o")
    values = np.arange(5000) % 7
    for g in range(3):
        mine = out[out.g.fillna(0) == g]
        assert (mine.v_before.to_numpy() == np.cumsum(values[g::3]) - values[g::3]).all()
    assert len(out) == 5000
