"""Jobs over the 14-column heart-exam table: profiles, encodings, outlier
filtering, stand-in rule metrics and reproducible splits.

Rows sharing an ``exam_id`` are copies, so every job starts from one row per
exam; NaN in the floating columns counts as missing.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tablewright.operators import features as fe
from tablewright.operators.clean import drop_missing, nan_to_null_all, one_per_key
from tablewright.operators.metrics import accuracy, classification_report, confusion_matrix, roc_auc
from tablewright.operators.profile import (box_stats, crosstab_percent, group_profile, histogram,
                                           to_long, value_frequencies)
from tablewright.operators.quantiles import (FEW_VALUES, RANGE_VALUES, as_value_counts, exact_quantiles,
                                             exact_quantiles_from_counts, quantiles_of_few, quantiles_wide)
from tablewright.operators.sampling import stratified_folds, stratified_split
from tablewright.plans.reference_sql import nan_as_null_sql
from tablewright.sources.files import scan_mixed_folder
from tablewright.sources.sinks import sink_parquet, work_dir
from tablewright.sources.stages import StageStore
from tablewright.sources.tables import read_table

NUMERIC = ["age", "trestbps", "chol", "thalach", "oldpeak", "ca"]
CATEGORICAL = ["sex", "cp", "fbs", "restecg", "exang", "slope", "thal"]
ALL_COLUMNS = ["exam_id", "age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach",
               "exang", "oldpeak", "slope", "ca", "thal", "num"]
AGE_SPLITS = [-math.inf, 30.0, 40.0, 50.0, 60.0, math.inf]


def exams(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per exam, NaN turned into NULL."""
    cols = columns or ALL_COLUMNS
    if "exam_id" not in cols:
        cols = ["exam_id", *cols]
    return nan_to_null_all(one_per_key(read_table(spark, tables_dir, "heart_exams", cols), "exam_id"))


# DuckDB: one row per exam with NaN as NULL.
EXAMS_SQL = ("SELECT DISTINCT ON (exam_id) exam_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, "
             f"exang, {nan_as_null_sql('oldpeak')} AS oldpeak, slope, {nan_as_null_sql('ca')} AS ca, "
             f"{nan_as_null_sql('thal')} AS thal, num FROM heart_exams")


# ---- profiles ------------------------------------------------------------------

def heart_exact_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of the numeric columns (NULL for a column without values)."""
    e = exams(spark, tables_dir, NUMERIC)
    q = exact_quantiles(to_long(e, [], NUMERIC), ["column_name"], "value", [0.25, 0.5, 0.75])
    grid = spark.createDataFrame([(c, p) for c in NUMERIC for p in (0.25, 0.5, 0.75)],
                                 "column_name string, prob double")
    return grid.join(q, ["column_name", "prob"], "left")


HEART_EXACT_QUANTILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {p} AS prob, quantile_cont({c}, {p}) AS value FROM ({EXAMS_SQL})"
    for c in NUMERIC for p in (0.25, 0.5, 0.75))


def heart_value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = CATEGORICAL + ["num"]
    return value_frequencies(exams(spark, tables_dir, cols), cols)


HEART_VALUE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value, count(*) AS count, "
    f"count(*) / (SELECT count(*) FROM ({EXAMS_SQL})) AS share FROM ({EXAMS_SQL}) "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORICAL + ["num"])


def heart_crosstab_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosstab_percent(exams(spark, tables_dir, CATEGORICAL + ["num"]), CATEGORICAL, "num")


HEART_CROSSTAB_PERCENT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, v.value, d.num, count(e.exam_id) AS count,
       100.0 * count(e.exam_id) / sum(count(e.exam_id)) OVER (PARTITION BY v.value) AS pct
FROM (SELECT DISTINCT {c}::DOUBLE AS value FROM ({EXAMS_SQL}) WHERE {c} IS NOT NULL AND num IS NOT NULL) v
CROSS JOIN (SELECT DISTINCT num FROM ({EXAMS_SQL}) WHERE num IS NOT NULL) d
LEFT JOIN ({EXAMS_SQL}) e ON e.{c}::DOUBLE = v.value AND e.num = d.num
GROUP BY v.value, d.num""" for c in CATEGORICAL)


def heart_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histogram(exams(spark, tables_dir, NUMERIC), NUMERIC, 30)


HEART_HISTOGRAMS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, b.bin::INTEGER AS bin, r.lo + b.bin * r.w AS bin_lo, r.lo + (b.bin + 1) * r.w AS bin_hi,
       (SELECT count(*) FROM ({EXAMS_SQL}) x WHERE x.{c} IS NOT NULL
          AND least(floor((x.{c} - r.lo) / r.w), 29) = b.bin) AS count
FROM (SELECT CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS lo,
             (CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END
              - CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END) / 30.0 AS w
      FROM ({EXAMS_SQL}) WHERE {c} IS NOT NULL HAVING count(*) > 0) r,
     range(0, 30) b(bin)""" for c in NUMERIC)


def heart_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_stats(exams(spark, tables_dir, NUMERIC + ["num"]), NUMERIC, by=["num"])


HEART_BOX_STATS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, q.num, any_value(q.n) AS n, any_value(q.q1) AS q1, any_value(q.median) AS median,
       any_value(q.q3) AS q3,
       min(e.{c}) FILTER (WHERE e.{c} >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(e.{c}) FILTER (WHERE e.{c} <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE e.{c} < q.q1 - 1.5 * (q.q3 - q.q1) OR e.{c} > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM (SELECT num, count({c}) AS n, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
             quantile_cont({c}, 0.75) AS q3
      FROM ({EXAMS_SQL}) WHERE {c} IS NOT NULL AND num IS NOT NULL GROUP BY num) q
JOIN ({EXAMS_SQL}) e ON e.num = q.num AND e.{c} IS NOT NULL
GROUP BY q.num""" for c in NUMERIC)


def heart_group_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_profile(exams(spark, tables_dir, NUMERIC + ["num"]), NUMERIC, "num")


HEART_GROUP_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, num, count({c}) AS n, avg({c}) AS mean, min({c})::DOUBLE AS min,
       max({c})::DOUBLE AS max, (SELECT avg({c}) FROM ({EXAMS_SQL})) AS overall_mean
FROM ({EXAMS_SQL}) WHERE num IS NOT NULL AND {c} IS NOT NULL GROUP BY num""" for c in NUMERIC)


# ---- scaling and encoding -----------------------------------------------------

def standardize_job(spark: SparkSession, tables_dir: str, out_dir: str | None) -> DataFrame:
    """Scale the numeric columns with mean and population deviation; the
    fitted (column_name, mean, std) table is written for reuse."""
    e = exams(spark, tables_dir, NUMERIC)
    stats = fe.fit_standard(e, NUMERIC)
    if out_dir:
        sink_parquet(fe.stats_table(spark, stats, ("mean", "std")), f"{out_dir}/standard_scaler")
    return e.select("exam_id", *[fe.standard_expr(c, *stats[c]).alias(c) for c in NUMERIC])


def heart_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardize_job(spark, tables_dir, work_dir(spark, "heart_standardize"))


HEART_STANDARDIZE_SQL = "SELECT exam_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s.{c}_sd = 0 THEN 0.0 ELSE ({c} - s.{c}_m) / s.{c}_sd END AS {c}"
    for c in NUMERIC) + f" FROM ({EXAMS_SQL}) e, (SELECT " + ", ".join(
    f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_sd" for c in NUMERIC) + f" FROM ({EXAMS_SQL})) s"


def heart_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form one-hot indicators over all categories of each column."""
    e = exams(spark, tables_dir, CATEGORICAL)
    cats = fe.fit_categories(e, CATEGORICAL)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(float(v)).alias("category"), ind.alias("indicator"))
               for c in CATEGORICAL for v, ind in zip(cats[c], fe.one_hot_exprs(c, cats[c]))]
    return e.select("exam_id", F.explode(F.array(*entries)).alias("_o")).select(
        "exam_id", "_o.column_name", "_o.category", "_o.indicator")


HEART_ONE_HOT_SQL = "\nUNION ALL\n".join(f"""
SELECT e.exam_id, '{c}' AS column_name, k.category,
       CASE WHEN e.{c}::DOUBLE = k.category THEN 1 ELSE 0 END AS indicator
FROM ({EXAMS_SQL}) e, (SELECT DISTINCT {c}::DOUBLE AS category FROM ({EXAMS_SQL}) WHERE {c} IS NOT NULL) k"""
    for c in CATEGORICAL)


def heart_age_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = exams(spark, tables_dir, ["age"])
    return e.select("exam_id", "age", fe.bucketize_expr("age", AGE_SPLITS).alias("age_bucket"))


HEART_AGE_BUCKETS_SQL = f"""
SELECT exam_id, age, CASE WHEN age IS NULL THEN NULL WHEN age < 30 THEN 0 WHEN age < 40 THEN 1
       WHEN age < 50 THEN 2 WHEN age < 60 THEN 3 ELSE 4 END AS age_bucket
FROM ({EXAMS_SQL})"""


def mixed_feature_exprs(train: DataFrame, numeric: list[str], categorical: list[str]):
    """Fit on ``train``: standardized numeric columns then one-hot
    categorical columns, as one list of double expressions."""
    stats = fe.fit_standard(train, numeric)
    cats = fe.fit_categories(train, categorical)
    exprs = [fe.standard_expr(c, *stats[c]) for c in numeric]
    for c in categorical:
        exprs += [x.cast("double") for x in fe.one_hot_exprs(c, cats[c])]
    return exprs


def heart_mixed_preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature array per complete exam: standardized numeric columns,
    then one-hot categorical columns."""
    e = drop_missing(exams(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    exprs = mixed_feature_exprs(e, NUMERIC, CATEGORICAL)
    return e.select("exam_id", "num", F.array(*exprs).alias("features"))


_COMPLETE_EXAMS_SQL = f"SELECT * FROM ({EXAMS_SQL}) WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in ALL_COLUMNS)

HEART_MIXED_PREPROCESS_SQL = f"""
WITH e AS ({_COMPLETE_EXAMS_SQL}),
s AS (SELECT {", ".join(f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_sd" for c in NUMERIC)} FROM e),
onehot AS (
  SELECT e.exam_id, list(CASE WHEN e.val = k.category THEN 1.0 ELSE 0.0 END ORDER BY k.ord, k.category) AS ind
  FROM (SELECT exam_id, unnest([{", ".join(f"{c}::DOUBLE" for c in CATEGORICAL)}]) AS val,
               unnest(range({len(CATEGORICAL)})) AS ord FROM e) e
  JOIN (SELECT DISTINCT ord, val AS category FROM
          (SELECT unnest([{", ".join(f"{c}::DOUBLE" for c in CATEGORICAL)}]) AS val,
                  unnest(range({len(CATEGORICAL)})) AS ord FROM e)) k ON k.ord = e.ord
  GROUP BY e.exam_id)
SELECT e.exam_id, e.num,
       list_concat([{", ".join(f"CASE WHEN s.{c}_sd = 0 THEN 0.0 ELSE (e.{c} - s.{c}_m) / s.{c}_sd END" for c in NUMERIC)}],
                   o.ind) AS features
FROM e, s, onehot o WHERE o.exam_id = e.exam_id
"""


# ---- outliers ------------------------------------------------------------------

def iqr_filter_sequential(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Keep Q1 - k*IQR <= x <= Q3 + k*IQR column after column, each column's
    quartiles taken over the rows that survived the earlier columns.

    All columns' values are counted in one pass.  Each step takes the counts
    of the rows removed so far, which are few, off its column's counts and
    reads the exact quartiles from the rest."""
    base = df.persist(StorageLevel.MEMORY_AND_DISK)
    entries = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols)))
    counts = base.select(entries.alias("_e")).select("_e.*").where("value is not null").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    distinct = {r["column_name"]: r["count"] for r in counts.groupBy("column_name").count().collect()}
    kept = F.lit(True)
    for c in cols:
        removed = base.where(~kept & F.col(c).isNotNull()).groupBy(F.col(c).cast("double").alias("value")).agg((-F.count(F.lit(1))).alias("n"))
        left = counts.where(F.col("column_name") == c).select("value", "n").union(removed).groupBy(F.lit(1).alias("_g"), "value").agg(
            F.sum("n").alias("n")).where("n > 0")
        if distinct.get(c, 0) <= FEW_VALUES:
            quartiles = quantiles_of_few([(r["value"], r["n"]) for r in left.collect()], [0.25, 0.75])
        else:
            quartiles = quantiles_wide(exact_quantiles_from_counts(as_value_counts(left, "value", "n"), ["_g"], [0.25, 0.75],
                                                                   1 + distinct[c] // RANGE_VALUES), ["_g"], [0.25, 0.75], ["q1", "q3"]).select("q1", "q3").first()
        if not quartiles:
            break
        q1, q3 = quartiles
        kept &= F.coalesce(F.col(c).between(q1 - k * (q3 - q1), q3 + k * (q3 - q1)), F.lit(False))
    counts.unpersist()
    return base.where(kept)


def heart_iqr_outlier_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = drop_missing(exams(spark, tables_dir))
    return iqr_filter_sequential(e, NUMERIC)


def _iqr_chain_sql(base: str, cols: list[str]) -> str:
    ctes = [f"s0 AS ({base})"]
    for i, c in enumerate(cols, start=1):
        prev = f"s{i - 1}"
        ctes.append(f"b{i} AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM {prev})")
        ctes.append(f"s{i} AS (SELECT {prev}.* FROM {prev}, b{i} WHERE {c} >= q1 - 1.5 * (q3 - q1) "
                    f"AND {c} <= q3 + 1.5 * (q3 - q1))")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM s{len(cols)}"


HEART_IQR_OUTLIER_FILTER_SQL = _iqr_chain_sql(_COMPLETE_EXAMS_SQL, NUMERIC)


# ---- stand-in rule metrics ---------------------------------------------------

def rule_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """label = num, prediction = floor(oldpeak) limited to 0..4."""
    e = exams(spark, tables_dir, ["num", "oldpeak"]).where(
        F.col("num").isNotNull() & F.col("oldpeak").isNotNull())
    pred = F.least(F.greatest(F.floor("oldpeak"), F.lit(0)), F.lit(4)).cast("int")
    return e.select(F.col("num").cast("int").alias("label"), pred.alias("prediction"))


_RULE_SQL = (f"SELECT num AS label, least(greatest(floor(oldpeak), 0), 4)::INTEGER AS prediction "
             f"FROM ({EXAMS_SQL}) WHERE num IS NOT NULL AND oldpeak IS NOT NULL")


def heart_rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accuracy(rule_predictions(spark, tables_dir), "label", "prediction")


HEART_RULE_ACCURACY_SQL = f"""
SELECT count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE label = prediction)) / count(*) END AS accuracy
FROM ({_RULE_SQL})"""


def heart_rule_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_matrix(rule_predictions(spark, tables_dir), "label", "prediction")


HEART_RULE_CONFUSION_MATRIX_SQL = f"""
WITH r AS ({_RULE_SQL}), c AS (SELECT label AS c FROM r UNION SELECT prediction FROM r)
SELECT a.c AS label, b.c AS prediction, count(r.label) AS count
FROM c a CROSS JOIN c b LEFT JOIN r ON r.label = a.c AND r.prediction = b.c
GROUP BY a.c, b.c"""


def heart_rule_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_report(rule_predictions(spark, tables_dir), "label", "prediction")


HEART_RULE_CLASSIFICATION_REPORT_SQL = f"""
WITH cm AS ({HEART_RULE_CONFUSION_MATRIX_SQL}),
per AS (SELECT c, support, tp, pp,
               CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision,
               CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall
        FROM (SELECT label AS c, sum(count) AS support,
                     sum(count) FILTER (WHERE label = prediction) AS tp,
                     (SELECT sum(count) FROM cm x WHERE x.prediction = cm.label) AS pp
              FROM cm GROUP BY label)),
p2 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM per)
SELECT c::VARCHAR AS class, precision, recall, f1, support::BIGINT AS support FROM p2
UNION ALL SELECT 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support)::BIGINT FROM p2
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM p2
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support)::BIGINT FROM p2"""


def heart_rule_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of oldpeak as a score for num != 0."""
    e = exams(spark, tables_dir, ["num", "oldpeak"]).where(
        F.col("num").isNotNull() & F.col("oldpeak").isNotNull())
    scored = e.select((F.col("num") != 0).cast("int").alias("label"), F.col("oldpeak").alias("score"))
    return roc_auc(scored, "label", "score")


HEART_RULE_ROC_AUC_SQL = f"""
WITH s AS (SELECT (num <> 0)::INTEGER AS label, oldpeak AS score FROM ({EXAMS_SQL})
           WHERE num IS NOT NULL AND oldpeak IS NOT NULL),
p AS (SELECT score FROM s WHERE label = 1), n AS (SELECT score FROM s WHERE label = 0)
SELECT (SELECT count(*) FROM p) AS n_pos, (SELECT count(*) FROM n) AS n_neg,
       CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0 THEN
         (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) FROM p, n)
         / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS auc"""


# ---- splits ---------------------------------------------------------------------

def labelled_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = exams(spark, tables_dir, ["num"]).where(F.col("num").isNotNull())
    return e.select("exam_id", (F.col("num") != 0).cast("int").alias("label"))


def heart_split_stratified(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """90/10 split keeping class shares; exact per-class test counts."""
    return stratified_split(labelled_exams(spark, tables_dir), "label", 0.1, seed, ["exam_id"]) \
        .select("exam_id", "label", "split")


def heart_stratified_folds(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Five folds whose per-class sizes differ by at most one."""
    return stratified_folds(labelled_exams(spark, tables_dir), "label", 5, seed, ["exam_id"]) \
        .select("exam_id", "label", "fold")


def load_exam_folder(spark: SparkSession, folder: str, schema: StructType, root: str) -> DataFrame:
    """All exams in a folder of CSV, JSON-lines and XML files, matched by
    column name, in one table under ``root`` that replaces the last load.
    What a file lacks, and NaN, is NULL."""
    store = StageStore(spark, root)
    found = scan_mixed_folder(spark, folder, schema)
    store.write("heart_exams_combined", nan_to_null_all(found.select(*schema.names)))
    return store.read("heart_exams_combined")
