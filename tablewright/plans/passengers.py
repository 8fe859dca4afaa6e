"""Ship passenger list: distinct counts, frequency indexing and imputation."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewright.operators import features as fe
from tablewright.operators import models as ml
from tablewright.operators.importance import permutation_importance
from tablewright.operators.metrics import roc_auc_value
from tablewright.operators.sampling import weighted_split_label
from tablewright.operators.clean import select_by_type
from tablewright.operators.profile import distinct_counts
from tablewright.operators.transformers import FrequencyEncoder, PairFeatures
from tablewright.plans.reference_sql import is_nan_sql
from tablewright.sources.sinks import work_dir
from tablewright.sources.tables import read_table

KEY = "PassengerId"
LABEL = "Survived"
EXCLUDED = (KEY, LABEL, "Name")


def passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passengers")


def string_features(df: DataFrame) -> list[str]:
    return select_by_type(df, "string", exclude=EXCLUDED)


def numeric_features(df: DataFrame) -> list[str]:
    return select_by_type(df, "numeric", exclude=EXCLUDED)


def titanic_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_counts(passengers(spark, tables_dir))


_PASSENGER_COLUMNS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch",
                      "Ticket", "Fare", "Cabin", "Embarked"]
TITANIC_DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) "
    f"FILTER (WHERE {c} IS NOT NULL{' AND NOT ' + is_nan_sql(c) if c in ('Age', 'Fare') else ''}) AS n_distinct "
    f"FROM passengers" for c in _PASSENGER_COLUMNS)


def titanic_frequency_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = passengers(spark, tables_dir)
    cols = string_features(p)
    indexed, _ = fe.frequency_index(p, cols)
    return indexed.select(KEY, *[f"{c}Index" for c in cols])


def _freq_index_sql(c: str) -> str:
    return (f"(SELECT {c} AS v, (row_number() OVER (ORDER BY count(*) DESC, {c}) - 1)::INTEGER AS code "
            f"FROM passengers WHERE {c} IS NOT NULL GROUP BY {c})")


_STRING_FEATURES = ["Sex", "Ticket", "Cabin", "Embarked"]
TITANIC_FREQUENCY_INDEX_SQL = "SELECT p.PassengerId, " + ", ".join(
    f"coalesce(i{n}.code, (SELECT count(DISTINCT {c}) FROM passengers))::INTEGER AS {c}Index"
    for n, c in enumerate(_STRING_FEATURES)) + " FROM passengers p " + " ".join(
    f"LEFT JOIN {_freq_index_sql(c)} i{n} ON i{n}.v = p.{c}" for n, c in enumerate(_STRING_FEATURES))


def titanic_mean_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = passengers(spark, tables_dir)
    cols = numeric_features(p)
    means = fe.fit_means(p, cols)
    return p.select(KEY, *[e.alias(n) for n, e in fe.impute_mean_exprs(p, means).items()])


_NUMERIC_FEATURES = ["Pclass", "Age", "SibSp", "Parch", "Fare"]
TITANIC_MEAN_IMPUTE_SQL = "SELECT PassengerId, " + ", ".join(
    f"coalesce({c}::DOUBLE, (SELECT avg({c}) FROM passengers)) AS Imputed{c}" for c in _NUMERIC_FEATURES
) + " FROM passengers"


def mode_impute_codes(indexed: DataFrame, cols: list[str], ks: dict[str, int]) -> dict:
    """Expressions replacing the missing code K with the commonest code."""
    out = {}
    for c in cols:
        mode = fe.mode_of_frequency_codes(ks[c])
        out[f"Imputed{c}Index"] = F.when(F.col(f"{c}Index") == ks[c], F.lit(mode)) \
                                   .otherwise(F.col(f"{c}Index")).cast("int")
    return out


def titanic_mode_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = passengers(spark, tables_dir)
    cols = string_features(p)
    indexed, ks = fe.frequency_index(p, cols)
    return indexed.select(KEY, *[e.alias(n) for n, e in mode_impute_codes(indexed, cols, ks).items()])


TITANIC_MODE_IMPUTE_SQL = "SELECT PassengerId, " + ", ".join(
    f"CASE WHEN {c}Index = (SELECT count(DISTINCT {c}) FROM passengers) THEN 0 ELSE {c}Index END::INTEGER "
    f"AS Imputed{c}Index" for c in _STRING_FEATURES) + f" FROM ({TITANIC_FREQUENCY_INDEX_SQL})"


# ---- random forest ---------------------------------------------------------------

FOREST_DEPTHS = (2, 4, 6, 8, 10)


def preparation(strings: list[str], numbers: list[str]) -> tuple[list, list[str]]:
    """Stages that take raw passenger columns to features, and the features:
    codes by frequency, numbers with their mean where missing, and the
    products of all pairs of these numbers."""
    codes, imputed = [f"Imputed{c}Index" for c in strings], [f"Imputed{c}" for c in numbers]
    as_double = [f"_{c}Number" for c in numbers]  # the imputer would round the mean of a whole-number column
    casts = ", ".join(f"CAST(`{c}` AS DOUBLE) AS `{name}`" for c, name in zip(numbers, as_double))
    pairs = PairFeatures(inputCols=imputed, operation="product")
    stages = [FrequencyEncoder(inputCols=strings, outputCols=codes, imputeMissing=True), SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__"),
              Imputer(inputCols=as_double, outputCols=imputed), pairs]
    return stages, [*codes, *imputed, *pairs.getOutputCols()]


def tuned_forest(spark: SparkSession, tables_dir: str, seed: int, folds: int, depths: tuple,
                 parallelism: int) -> tuple[PipelineModel, list[float], DataFrame]:
    """A survival forest of the depth with the best ROC AUC over ``folds``,
    ties to the smaller: the model of raw columns, fitted on 80 % of the
    passengers, the score of each depth, and the other passengers."""
    p = passengers(spark, tables_dir)
    stages, features = preparation(string_features(p), numeric_features(p))
    p = p.withColumn("label", F.col(LABEL).cast("double")).withColumn("_split", weighted_split_label({"test": 0.2, "train": 0.8}, seed, [KEY]))
    train, test = (p.where(F.col("_split") == part).drop("_split") for part in ("train", "test"))
    prepared = Pipeline(stages=stages).fit(train)
    rows = ml.with_folds(prepared.transform(train), folds, seed, [KEY], None)
    tuned = ml.tune(rows, features, ml.forest(seed=seed), [{"maxDepth": d} for d in sorted(depths)], "fold", "auc", parallelism, seed, folds)
    return PipelineModel([*prepared.stages, *tuned.model.stages]), tuned.all_scores, test


def titanic_forest(spark: SparkSession, tables_dir: str, seed: int = 7576, folds: int = 3,
                   depths: tuple = FOREST_DEPTHS, parallelism: int = 5) -> DataFrame:
    """Forest depths by ROC AUC over the folds; the chosen one is also scored
    exactly on the test rows."""
    model, scores, test = tuned_forest(spark, tables_dir, seed, folds, depths, parallelism)
    scored = model.transform(test)
    test_auc = roc_auc_value(scored.select("label", ml.positive_probability(scored).alias("score")), "label", "score")
    best = scores.index(max(scores))
    return spark.createDataFrame(
        [(int(d), float(s), i == best, float(test_auc) if i == best and test_auc is not None else None)
         for i, (d, s) in enumerate(zip(sorted(depths), scores))],
        "max_depth int, cv_auc double, chosen boolean, test_auc double")


def titanic_feature_importance(spark: SparkSession, tables_dir: str, seed: int = 7576) -> DataFrame:
    """What the survival forecast owes to each raw column: the loss of ROC AUC
    on test rows when the column's values are shuffled among them.  The model
    is saved with all its preparation and loaded again before scoring."""
    model, _, test = tuned_forest(spark, tables_dir, seed, 3, FOREST_DEPTHS, 5)
    folder = work_dir(spark, "titanic_feature_importance")
    model.save(f"{folder}/model")
    columns = [c for c in passengers(spark, tables_dir).columns if c not in EXCLUDED]
    return permutation_importance(PipelineModel.load(f"{folder}/model"), test, columns, KEY, "label", seed)
