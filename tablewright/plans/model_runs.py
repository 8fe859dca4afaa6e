"""Model selection over recorded tuning results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewright.operators.metrics import champion_challenger as decide, ordered_priority, select_best
from tablewright.sources.sinks import sink_json, work_dir
from tablewright.sources.tables import read_table

FEATURE_SET_ORDER = ["base", "max", "product", "polynomial", "chi_square"]
MODEL_ORDER = ["logistic_regression", "random_forest", "svm", "decision_tree"]
LEADERBOARD_COLUMNS = ["experiment", "metric", "run_id", "model", "feature_set", "score", "params"]


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_runs")


def leaderboard(results: DataFrame) -> DataFrame:
    """Best run per experiment and metric: highest score, then preferred
    feature set, then preferred model, then smaller run_id."""
    scored = results.where(F.col("score").isNotNull())
    order = [-F.col("score"), ordered_priority("feature_set", FEATURE_SET_ORDER), F.col("feature_set"),
             ordered_priority("model", MODEL_ORDER), F.col("model"), F.col("run_id")]
    best = select_best(scored.select(*LEADERBOARD_COLUMNS), ["experiment", "metric"], order)
    return best.select(*LEADERBOARD_COLUMNS)


def leaderboard_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the best runs (parameters as string maps) as JSON and return
    them as read back."""
    best = leaderboard(runs(spark, tables_dir))
    sink_json(best, f"{out_dir}/best_models")
    return spark.read.schema(best.schema).json(f"{out_dir}/best_models")


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard_job(spark, tables_dir, work_dir(spark, "model_leaderboard"))


def _priority_sql(col: str, order: list[str]) -> str:
    return "CASE " + " ".join(f"WHEN {col} = '{v}' THEN {i}" for i, v in enumerate(order)) + \
        f" ELSE {len(order)} END"


MODEL_LEADERBOARD_SQL = f"""
SELECT experiment, metric, run_id, model, feature_set, score, params FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment, metric ORDER BY score DESC,
         {_priority_sql('feature_set', FEATURE_SET_ORDER)}, feature_set,
         {_priority_sql('model', MODEL_ORDER)}, model, run_id) AS rn
  FROM model_runs WHERE score IS NOT NULL) WHERE rn = 1"""


def champion_challenger(spark: SparkSession, tables_dir: str, tol: float = 0.01) -> DataFrame:
    r = runs(spark, tables_dir).where((F.col("metric") == "accuracy") & F.col("score").isNotNull())
    return decide(r, tol)


CHAMPION_CHALLENGER_SQL = """
WITH s AS (SELECT experiment,
                  max(score) FILTER (WHERE feature_set = 'base') AS base_score,
                  max(score) FILTER (WHERE feature_set = 'max') AS max_score,
                  max(score) FILTER (WHERE feature_set = 'product') AS product_score
           FROM model_runs WHERE metric = 'accuracy' AND score IS NOT NULL GROUP BY experiment)
SELECT experiment, base_score, max_score, product_score,
       CASE WHEN greatest(max_score, product_score) - base_score < -0.01 THEN 'do_nothing'
            WHEN max_score > product_score THEN 'max' ELSE 'product' END AS decision
FROM s WHERE base_score IS NOT NULL AND max_score IS NOT NULL AND product_score IS NOT NULL"""
