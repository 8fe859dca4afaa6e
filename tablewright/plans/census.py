"""Census person records: profile, normalize, enrich with products and a
marital-status dimension."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewright.plans.reference_sql import is_nan_sql
from tablewright.operators.clean import drop_missing, floats_to_int, trim_strings
from tablewright.operators.joins import join_full_outer
from tablewright.operators.models import predict_out_of_fold, with_folds
from tablewright.operators.profile import group_mean, missing_profile, value_frequencies
from tablewright.sources.sinks import sink_csv, sink_parquet, work_dir
from tablewright.sources.tables import read_table

CENSUS_COLUMNS = ["age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
                  "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
                  "hours_per_week", "native_country", "income"]
FLOAT_COLUMNS = ["fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
STRING_COLUMNS = ["workclass", "education", "marital_status", "occupation", "relationship",
                  "race", "sex", "native_country", "income"]
INT_COLUMNS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]


def census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "census_people")


def normalize(df: DataFrame) -> DataFrame:
    """Floats to int (truncated), strings stripped of outer spaces."""
    return trim_strings(floats_to_int(df))


def pairwise_products_with_squares(df: DataFrame, cols: list[str]) -> DataFrame:
    """Product of every pair i <= j as a long named ``a_x_b``."""
    return df.select("*", *[(F.col(a).cast("long") * F.col(b).cast("long")).alias(f"{a}_x_{b}")
                            for a, b in combinations_with_replacement(cols, 2)])


def census_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw table, plus the row count."""
    return missing_profile(census(spark, tables_dir))


def _missing_profile_sql(table, cols, float_cols):
    parts = [f"SELECT '__rows__' AS column_name, count(*) AS missing_count FROM {table}"]
    for c in cols:
        cond = f"{c} IS NULL OR {is_nan_sql(c)}" if c in float_cols else f"{c} IS NULL"
        parts.append(f"SELECT '{c}', count(*) FILTER (WHERE {cond}) FROM {table}")
    return "\nUNION ALL\n".join(parts)


CENSUS_MISSING_PROFILE_SQL = _missing_profile_sql("census_people", CENSUS_COLUMNS, FLOAT_COLUMNS)


def census_age_30_to_50(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with 30 <= age <= 50, unchanged (pushed to the scan)."""
    return census(spark, tables_dir).where(F.col("age").between(30, 50))


CENSUS_AGE_30_TO_50_SQL = "SELECT * FROM census_people WHERE age BETWEEN 30 AND 50"

# DuckDB: the normalized, complete census rows.
_NORMALIZED_CENSUS_SQL = "SELECT " + ", ".join(
    [f"CASE WHEN {is_nan_sql(c)} THEN NULL ELSE trunc({c})::INTEGER END AS {c}" if c in FLOAT_COLUMNS
     else (f"trim({c}, ' ') AS {c}" if c in STRING_COLUMNS else c) for c in CENSUS_COLUMNS]
) + " FROM census_people"
_COMPLETE_CENSUS_SQL = (f"SELECT * FROM ({_NORMALIZED_CENSUS_SQL}) WHERE "
                        + " AND ".join(f"{c} IS NOT NULL" for c in CENSUS_COLUMNS))


def marital_gain_bias(df: DataFrame) -> DataFrame:
    """Mean capital gain per marital status of complete, normalized rows."""
    return group_mean(drop_missing(normalize(df)), "marital_status", "capital_gain", "average_capital_gain")


def census_marital_gain_bias(spark: SparkSession, tables_dir: str, show_status: str | None = "Divorced") -> DataFrame:
    result = marital_gain_bias(census(spark, tables_dir))
    if show_status is not None:
        result.where(F.col("marital_status") == show_status).show(truncate=False)
    return result


CENSUS_MARITAL_GAIN_BIAS_SQL = f"""
SELECT marital_status, avg(capital_gain) AS average_capital_gain
FROM ({_COMPLETE_CENSUS_SQL}) GROUP BY marital_status
"""


def enrich(df: DataFrame, dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalize, profile missing values (before dropping), drop incomplete
    rows, add products and join the marital-status dimension (full outer).

    Returns (enriched rows, missing-value profile of the normalized rows).
    """
    normalized = normalize(df)
    profile = missing_profile(normalized)
    complete = drop_missing(normalized)
    products = pairwise_products_with_squares(complete, INT_COLUMNS)
    joined = join_full_outer(products, dim, "marital_status", "marital_status_statistics")
    return joined, profile


def census_enrichment_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run the enrichment, print the missing-value profile, and write the
    result as a CSV folder with a header (replacing it)."""
    dim = read_table(spark, tables_dir, "marital_stats")
    result, profile = enrich(census(spark, tables_dir), dim)
    profile.show(len(CENSUS_COLUMNS) + 1, truncate=False)
    sink_csv(result, f"{out_dir}/census_enriched", header=True, mode="overwrite")
    return result


def census_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census_enrichment_job(spark, tables_dir, work_dir(spark, "census_enrichment"))


CENSUS_ENRICHMENT_SQL = f"""
WITH c AS ({_COMPLETE_CENSUS_SQL})
SELECT c.*, {", ".join(f"c.{a}::BIGINT * c.{b}::BIGINT AS {a}_x_{b}"
                       for a, b in combinations_with_replacement(INT_COLUMNS, 2))},
       m.marital_status_statistics, m.male, m.female
FROM c FULL OUTER JOIN marital_stats m ON c.marital_status = m.marital_status_statistics
"""


def census_value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of every value of the string columns, outer spaces
    trimmed.  '?' is a value; NULL has no row but counts in the total."""
    people = read_table(spark, tables_dir, "census_people", STRING_COLUMNS)
    return value_frequencies(trim_strings(people), STRING_COLUMNS, "string")


CENSUS_VALUE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, trim({c}, ' ') AS value, count(*) AS count, "
    f"count(*) / (SELECT count(*) FROM census_people) AS share FROM census_people "
    f"WHERE {c} IS NOT NULL GROUP BY ALL" for c in STRING_COLUMNS)


AUDITED_COLUMNS = ["sex", "race", "marital_status"]


def labelled_people(people: DataFrame) -> DataFrame:
    """Complete rows with ``label``, 1 for an income above 50K, in place of
    ``income``; rows with another income text are left out."""
    trimmed = people.withColumns({c: F.btrim(F.col(c), F.lit(" \t")) for c in STRING_COLUMNS})
    label = F.when(F.col("income").isin(">50K", ">50K."), 1).when(F.col("income").isin("<=50K", "<=50K."), 0)
    return drop_missing(trimmed).withColumn("label", label.cast("double")).where("label is not null")


def audit_rates(scored: DataFrame, columns: list[str]) -> DataFrame:
    """Per value of each column: people, actual and predicted share of label
    1, and the true and false positive rate (NULL without rows of that label)."""
    groups = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in columns]))
    return scored.select("label", "prediction", groups.alias("_g")).groupBy("_g.attribute", "_g.value").agg(
        F.count(F.lit(1)).alias("people"), F.avg("label").alias("actual_share"), F.avg("prediction").alias("predicted_share"),
        F.avg(F.when(F.col("label") == 1, F.col("prediction"))).alias("true_positive_rate"),
        F.avg(F.when(F.col("label") == 0, F.col("prediction"))).alias("false_positive_rate"))


def income_bias_job(people: DataFrame, out_dir: str, folds: int = 5, seed: int = 17) -> DataFrame:
    """Predicts high income by logistic regression, for each person by a model
    that saw neither the person nor an identical row, and compares its errors
    across groups.  Text features are hashed, so new values need no refit."""
    features = [c for c in CENSUS_COLUMNS if c != "income"]
    keyed = with_folds(labelled_people(people), folds, seed, CENSUS_COLUMNS, None)
    sink_parquet(keyed.drop("income"), f"{out_dir}/people")
    rows = people.sparkSession.read.parquet(f"{out_dir}/people")
    stages = [FeatureHasher(inputCols=features, outputCol="features", numFeatures=1 << 12),
              LogisticRegression(regParam=1e-3, maxIter=50)]
    return audit_rates(predict_out_of_fold(rows, stages, folds), AUDITED_COLUMNS)


def census_income_bias_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return income_bias_job(census(spark, tables_dir), work_dir(spark, "census_income_bias_audit"))
