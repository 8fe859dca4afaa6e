"""Wine chemistry jobs: profiles, encodings, scaling, pairwise features,
z-score filtering, exact splits and staged preparation."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewright.functions.hashing import gaussian
from tablewright.operators import features as fe
from tablewright.operators import models as ml
from tablewright.operators.metrics import accuracy
from tablewright.operators.clean import drop_missing, select_by_type
from tablewright.operators.outliers import zscore_filter_sequential
from tablewright.operators.profile import describe_numeric
from tablewright.operators.sampling import exact_split
from tablewright.sources.sinks import sink_parquet, work_dir
from tablewright.sources.stages import StageStore
from tablewright.sources.tables import read_table
from tablewright.plans.flights import _describe_sql

LABEL = "Wine"
KEY = "SampleId"
FEATURES = ["Alcohol", "Malic_acid", "Ash", "Acl", "Mg", "Phenols", "Flavanoids",
            "Nonflavanoid_phenols", "Proanth", "Color_int", "Hue", "OD", "Proline", "Dilution"]


def wine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wine_samples")


def numeric_features(df: DataFrame) -> list[str]:
    """Numeric columns in table order except the key and the label."""
    return select_by_type(df, "numeric", exclude=(KEY, LABEL))


def wine_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = wine(spark, tables_dir)
    cols = select_by_type(w, "numeric", exclude=(KEY,))
    return describe_numeric(w, cols)


WINE_DESCRIBE_NUMERIC_SQL = _describe_sql("wine_samples", [LABEL] + FEATURES, None)


def label_encode(df: DataFrame, cols: list[str]) -> DataFrame:
    """``<col>_encoded``: 0-based position among sorted distinct values."""
    cats = fe.fit_categories(df, cols)
    return df.withColumns({f"{c}_encoded": fe.label_code_expr(c, cats[c]) for c in cols})


def wine_label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = wine(spark, tables_dir)
    strings = select_by_type(w, "string")
    return label_encode(w, strings).select(KEY, "Cellar", "Cellar_encoded")


WINE_LABEL_ENCODE_SQL = """
SELECT SampleId, Cellar,
       (SELECT count(DISTINCT c.Cellar) FROM wine_samples c WHERE c.Cellar < w.Cellar)::INTEGER
         * CASE WHEN w.Cellar IS NULL THEN NULL ELSE 1 END AS Cellar_encoded
FROM wine_samples w"""


def minmax_job(spark: SparkSession, tables_dir: str, out_dir: str | None) -> DataFrame:
    """Scale the features to [0, 1]; write the fitted (name, min, max, scale)."""
    w = wine(spark, tables_dir)
    feats = numeric_features(w)
    stats = fe.fit_minmax(w, feats)
    if out_dir:
        table = spark.createDataFrame([(c, *v) for c, v in stats.items()],
                                      "name string, min double, max double, scale double")
        sink_parquet(table, f"{out_dir}/minmax_scaler")
    return w.select(KEY, LABEL, *[fe.minmax_expr(c, *stats[c]).alias(c) for c in feats])


def wine_minmax_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minmax_job(spark, tables_dir, work_dir(spark, "wine_minmax_scaling"))


WINE_MINMAX_SCALING_SQL = "SELECT SampleId, Wine, " + ", ".join(
    f"(w.{c} - s.{c}_lo) * CASE WHEN s.{c}_hi = s.{c}_lo THEN 1.0 ELSE 1.0 / (s.{c}_hi - s.{c}_lo) END AS {c}"
    for c in FEATURES) + " FROM wine_samples w, (SELECT " + ", ".join(
    f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in FEATURES) + " FROM wine_samples) s"


def wine_pairwise_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = wine(spark, tables_dir)
    return fe.pairwise_long(w, [KEY, LABEL], numeric_features(w), "product", "product")


def wine_pairwise_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = wine(spark, tables_dir)
    return fe.pairwise_long(w, [KEY, LABEL], numeric_features(w), "max", "max_value")


def _pairs_sql(expr: str, name: str) -> str:
    parts = []
    for i, a in enumerate(FEATURES):
        for b in FEATURES[i + 1:]:
            parts.append(f"SELECT SampleId, Wine, '{a}' AS feature_a, '{b}' AS feature_b, "
                         f"{expr.format(a=a, b=b)} AS {name} FROM wine_samples")
    return "\nUNION ALL\n".join(parts)


WINE_PAIRWISE_PRODUCTS_SQL = _pairs_sql("{a} * {b}", "product")
WINE_PAIRWISE_MAX_SQL = _pairs_sql("greatest({a}, {b})", "max_value")


def wine_zscore_outlier_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = drop_missing(wine(spark, tables_dir))
    return zscore_filter_sequential(w, numeric_features(w))


def _zscore_chain_sql(base: str, cols: list[str]) -> str:
    ctes = [f"s0 AS ({base})"]
    for i, c in enumerate(cols, start=1):
        p = f"s{i - 1}"
        ctes.append(f"b{i} AS (SELECT avg({c}) AS m, stddev_samp({c}) AS sd FROM {p})")
        ctes.append(f"s{i} AS (SELECT {p}.* FROM {p}, b{i} WHERE sd IS NULL OR sd = 0 "
                    f"OR abs({c} - m) / sd - 3 < 0.01)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM s{len(cols)}"


_COMPLETE_WINE_SQL = "SELECT * FROM wine_samples WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in [KEY, LABEL] + FEATURES + ["Cellar"])
WINE_ZSCORE_OUTLIER_FILTER_SQL = _zscore_chain_sql(_COMPLETE_WINE_SQL, FEATURES)


def split_three_ways(df: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Exact test split, then the same rule on the training rows for a
    validation part: split is 'train', 'validation' or 'test'."""
    first = exact_split(df, test_fraction, seed, [KEY])
    train = first.where(F.col("split") == "train").drop("split")
    second = exact_split(train, test_fraction, seed + 1, [KEY]) \
        .withColumn("split", F.when(F.col("split") == "test", "validation").otherwise("train"))
    return first.where(F.col("split") == "test").unionByName(second)


def split_exact_job(spark: SparkSession, tables_dir: str, out_dir: str | None, seed: int = 42) -> DataFrame:
    """Exactly ceil(n/5) test rows; the same rule on the training rows
    carves out a validation part, written with the other two."""
    w = wine(spark, tables_dir).select(KEY, LABEL)
    first = exact_split(w, 0.2, seed, [KEY]).select(KEY, LABEL, "split")
    if out_dir:
        sink_parquet(split_three_ways(w, seed), f"{out_dir}/train_validation_test")
    return first


def wine_split_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_exact_job(spark, tables_dir, work_dir(spark, "wine_split_exact"))


def staged_preparation(spark: SparkSession, tables_dir: str, root: str, seed: int = 42) -> DataFrame:
    """Stage the wine table: clean (complete rows, z-score filter), encode
    Cellar, split exactly 80/20, min-max scale with training statistics.
    Writes train, test and scaler tables; consumed stages are dropped after."""
    store = StageStore(spark, root)
    store.write("wine_raw", wine(spark, tables_dir))

    def clean(raw):
        complete = drop_missing(raw)
        return {"wine_clean": zscore_filter_sequential(complete, numeric_features(complete))}

    store.materialize(["wine_raw"], clean)

    def encode_split(clean_df):
        encoded = label_encode(clean_df, ["Cellar"])
        return {"wine_split": exact_split(encoded, 0.2, seed, [KEY])}

    store.materialize(["wine_clean"], encode_split)

    def scale(split_df):
        feats = numeric_features(split_df.drop("Cellar_encoded"))
        stats = fe.fit_minmax(split_df.where(F.col("split") == "train"), feats)
        scaler = spark.createDataFrame([(c, *v) for c, v in stats.items()],
                                       "name string, min double, max double, scale double")
        scaled = split_df.select(KEY, LABEL, "split", *[fe.minmax_expr(c, *stats[c]).alias(c) for c in feats],
                                 "Cellar_encoded")
        return {"wine_train": scaled.where(F.col("split") == "train"),
                "wine_test": scaled.where(F.col("split") == "test"),
                "wine_scaler": scaler}

    out = store.materialize(["wine_split"], scale)
    return out["wine_train"].unionByName(out["wine_test"])


def wine_staged_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_preparation(spark, tables_dir, work_dir(spark, "wine_staged_tables"))


# ---- models -------------------------------------------------------------------

def _label_index(df: DataFrame) -> tuple[DataFrame, list]:
    """Wine classes mapped to 0-based label codes (sorted class values)."""
    classes = sorted(r[0] for r in df.select(LABEL).distinct().collect())
    return df.withColumn("label", fe.label_code_expr(LABEL, classes).cast("double")), classes


def multiclass_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> tuple[DataFrame, list]:
    """Complete rows with an exact 20% test split and label codes."""
    w = drop_missing(wine(spark, tables_dir))
    split = exact_split(w, 0.2, seed, [KEY])
    labelled, classes = _label_index(split)
    return labelled.persist(StorageLevel.MEMORY_AND_DISK), classes


def fit_multiclass(train: DataFrame, features: list[str]):
    return Pipeline(stages=[ml.assembler(features), ml.logistic(family="multinomial")]).fit(
        ml.training_frame(train))


def wine_multiclass_fit(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Default multinomial logistic regression; accuracy on the exact 20%
    holdout."""
    data, _ = multiclass_split(spark, tables_dir, seed)
    feats = numeric_features(data.drop("label"))
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    model = fit_multiclass(train, feats)
    acc = accuracy(model.transform(test), "label", "prediction")
    counts = data.groupBy("split").count()
    n_train = counts.where(F.col("split") == "train").select(F.col("count").alias("n_train"))
    n_test = counts.where(F.col("split") == "test").select(F.col("count").alias("n_test"))
    return n_train.crossJoin(n_test).crossJoin(acc.select("accuracy"))


def noise_trials(model, test: DataFrame, features: list[str], trials: int, sigma: float,
                 seed: int) -> DataFrame:
    """Accuracy per trial with independent Gaussian noise on every feature
    of every test row: one scoring pass over test rows x trials."""
    noisy = test.select(KEY, "label", *features,
                        F.explode(F.sequence(F.lit(1), F.lit(trials))).alias("trial"))
    noisy = noisy.select(KEY, "label", "trial", *[
        (F.col(c) + F.lit(sigma) * gaussian(seed, F.col(KEY), F.col("trial"), F.lit(i))).alias(c)
        for i, c in enumerate(features)])
    scored = model.transform(noisy)
    return scored.groupBy("trial").agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))
                                       .alias("accuracy"))


def noise_summary(clean_acc: DataFrame, per_trial: DataFrame, trials: int, z: float = 1.959964) -> DataFrame:
    stats = per_trial.agg(F.avg("accuracy").alias("mean_accuracy"),
                          F.stddev_pop("accuracy").alias("_sd"))
    se = F.col("_sd") / F.lit(trials ** 0.5)
    return clean_acc.select(F.col("accuracy").alias("clean_accuracy")).crossJoin(stats).select(
        "clean_accuracy", F.lit(trials).alias("trials"), "mean_accuracy", se.alias("std_error"),
        (F.col("mean_accuracy") - F.lit(z) * se).alias("ci_low"),
        (F.col("mean_accuracy") + F.lit(z) * se).alias("ci_high"))


def wine_noise_robustness(spark: SparkSession, tables_dir: str, trials: int = 50, sigma: float = 1.2,
                          seed: int = 42) -> DataFrame:
    """Clean and noisy accuracy of the holdout model on min-max scaled
    features (scaler fitted on training rows)."""
    data, _ = multiclass_split(spark, tables_dir, seed)
    feats = numeric_features(data.drop("label"))
    stats = fe.fit_minmax(data.where(F.col("split") == "train"), feats)
    scaled = data.select(KEY, "label", "split", *[fe.minmax_expr(c, *stats[c]).alias(c) for c in feats])
    train = scaled.where(F.col("split") == "train")
    test = scaled.where(F.col("split") == "test")
    model = fit_multiclass(train, feats)
    clean_acc = accuracy(model.transform(test), "label", "prediction")
    return noise_summary(clean_acc, noise_trials(model, test, feats, trials, sigma, seed), trials)


def feature_challenge_job(spark: SparkSession, tables_dir: str, root: str, seed: int = 42,
                          trials: int = 50, sigma: float = 1.2, tol: float = 0.01) -> DataFrame:
    """Stage and scale the data, fit the production ('base') feature set and
    the 'max' and 'product' challengers on training rows, score each on a
    validation part, decide by the champion/challenger rule and noise-test
    the winner on the test rows.  Returns one row per feature set."""
    prepared = staged_preparation(spark, tables_dir, f"{root}/stages", seed)
    feats = numeric_features(prepared.drop("Cellar_encoded"))
    labelled, _ = _label_index(prepared)
    train_all = labelled.where(F.col("split") == "train").drop("split")
    inner = exact_split(train_all, 0.2, seed + 1, [KEY])
    fit_rows = inner.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    valid_rows = inner.where(F.col("split") == "test")
    test_rows = labelled.where(F.col("split") == "test")
    base_cols = feats + ["Cellar_encoded"]
    sets = {
        "base": (lambda d: d, base_cols),
        "max": (lambda d: fe.pairwise_wide(d, feats, "max"),
                base_cols + [f"max_{a}_{b}" for a, b in fe.pair_names(feats)]),
        "product": (lambda d: fe.pairwise_wide(d, feats, "product"),
                    base_cols + [f"{a}_x_{b}" for a, b in fe.pair_names(feats)]),
    }
    rows, fitted = [], {}
    for name, (build, cols) in sets.items():
        model = fit_multiclass(build(fit_rows), cols)
        acc = accuracy(model.transform(build(valid_rows)), "label", "prediction").first()["accuracy"]
        fitted[name] = (model, build, cols)
        rows.append((name, float(acc) if acc is not None else None))
    scores = {n: a for n, a in rows}
    best_challenger = max(scores["max"], scores["product"])
    if best_challenger - scores["base"] < -tol:
        winner = "base"
    else:
        winner = "max" if scores["max"] > scores["product"] else "product"
    model, build, cols = fitted[winner]
    test_feats = build(test_rows)
    clean_acc = accuracy(model.transform(test_feats), "label", "prediction")
    noisy = noise_summary(clean_acc, noise_trials(model, test_feats, cols, trials, sigma, seed), trials).first()
    result = spark.createDataFrame(
        [(n, a, n == winner, noisy["clean_accuracy"] if n == winner else None,
          noisy["mean_accuracy"] if n == winner else None, noisy["ci_low"] if n == winner else None,
          noisy["ci_high"] if n == winner else None) for n, a in rows],
        "feature_set string, validation_accuracy double, chosen boolean, test_accuracy double, "
        "noisy_mean_accuracy double, noisy_ci_low double, noisy_ci_high double")
    sink_parquet(result, f"{root}/feature_challenge")
    return spark.read.parquet(f"{root}/feature_challenge")


def wine_feature_challenge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_challenge_job(spark, tables_dir, work_dir(spark, "wine_feature_challenge"))
