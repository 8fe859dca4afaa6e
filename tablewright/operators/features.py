"""Feature engineering with separate fit and apply steps.

Fitting returns small driver-side statistics (one row per column, or one
entry per category that becomes a column of its own), which the apply step
folds into column expressions.  Frequency codes, of which a column may have
any number, stay in a table that is joined by value.
"""

from __future__ import annotations

import math
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, FloatType

from tablewright.sources.sinks import sink_parquet, work_dir

# Most categories of a column that becomes one indicator column per category.
MAX_CATEGORIES = 100_000


def _nan_safe(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(F.col(c)), F.col(c))
    return F.col(c)


# ---- scaling ---------------------------------------------------------------

def fit_standard(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation per column (missing ignored)."""
    aggs = []
    for c in cols:
        v = _nan_safe(df, c).cast("double")
        aggs += [F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__std")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__std"]) for c in cols}


def standard_expr(c: str, mean, std, df: DataFrame | None = None) -> Column:
    """(x - mean) / std; 0 when std is 0; NULL when x is missing."""
    x = (_nan_safe(df, c) if df is not None else F.col(c)).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(mean))) / F.lit(float(std))


def apply_standard(df: DataFrame, stats: dict) -> DataFrame:
    return df.withColumns({c: standard_expr(c, m, s, df) for c, (m, s) in stats.items()})


def stats_table(spark, stats: dict, names: tuple[str, ...]) -> DataFrame:
    """Fitted statistics as a small table: column_name plus ``names``."""
    rows = [(c, *[None if v is None else float(v) for v in vals]) for c, vals in stats.items()]
    schema = "column_name string, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(rows, schema)


def fit_minmax(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float, float]]:
    """(min, max, scale) per column with scale = 1/(max - min), or 1 when
    max equals min."""
    aggs = []
    for c in cols:
        v = _nan_safe(df, c).cast("double")
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    out = {}
    for c in cols:
        lo, hi = row[f"{c}__min"], row[f"{c}__max"]
        if lo is None:
            out[c] = (None, None, None)
        else:
            out[c] = (lo, hi, 1.0 if hi == lo else 1.0 / (hi - lo))
    return out


def minmax_expr(c: str, lo, hi, scale) -> Column:
    if lo is None:
        return F.lit(None).cast("double")
    return (F.col(c).cast("double") - F.lit(float(lo))) * F.lit(float(scale))


def apply_minmax(df: DataFrame, stats: dict) -> DataFrame:
    return df.withColumns({c: minmax_expr(c, *v) for c, v in stats.items()})


# ---- categories ------------------------------------------------------------

def fit_categories(df: DataFrame, cols: list[str], limit: int = MAX_CATEGORIES) -> dict[str, list]:
    """Sorted distinct non-missing values per column.  A sketch pass checks
    that no column exceeds ``limit`` categories before one aggregate gathers
    the (bounded) value sets of all columns."""
    base = df.select(*[_nan_safe(df, c).alias(c) for c in cols])
    approx = base.agg(*[F.approx_count_distinct(c, 0.02).alias(c) for c in cols]).first()
    for c in cols:
        if approx[c] > limit * 1.1:
            raise ValueError(f"column {c} has more than {limit} categories")
    sets = base.agg(*[F.collect_set(c).alias(c) for c in cols]).first()
    return {c: sorted(sets[c]) for c in cols}


def one_hot_exprs(c: str, categories: list, df: DataFrame | None = None) -> list[Column]:
    """One 0/1 indicator per category (missing gives 0 everywhere)."""
    x = _nan_safe(df, c) if df is not None else F.col(c)
    return [F.coalesce((x == F.lit(v)).cast("int"), F.lit(0)) for v in categories]


def label_code_expr(c: str, categories: list) -> Column:
    """0-based position of the value among sorted categories; NULL stays NULL."""
    arr = F.array(*[F.lit(v) for v in categories])
    pos = F.array_position(arr, F.col(c))
    return F.when(F.col(c).isNotNull() & (pos > 0), (pos - 1).cast("int"))


def fit_frequency_index(df: DataFrame, cols: list[str]) -> tuple[DataFrame, dict[str, int]]:
    """Codes of all values by descending count, ties ascending by code point:
    a table of (column_name, value, code), and the number of values per column.

    The counted values are sorted over all partitions and stored once; a
    value's code is its place in its partition plus what earlier partitions
    hold, so no task ranks a whole column and no value reaches the driver.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    counts = df.select(F.explode(F.array(*entries)).alias("_kv")).select("_kv.*").where(F.col("value").isNotNull()) \
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    order = ["column_name", F.desc("n"), "value"]
    # the id counts rows within a partition; its upper bits number the partitions
    ordered = counts.repartitionByRange(*order).sortWithinPartitions(*order) \
        .select("column_name", "value", F.monotonically_increasing_id().alias("at"))
    path = work_dir(df.sparkSession, "category-codes")
    sink_parquet(ordered, path)
    placed = df.sparkSession.read.schema(ordered.schema).parquet(path).withColumn("part", F.shiftright("at", 33))
    runs = placed.groupBy("column_name", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("column_name", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("start"))
    codes = placed.join(starts, ["column_name", "part"]).select(
        "column_name", "value", (F.col("at") + F.col("start")).cast("int").alias("code"))
    sizes = {r["column_name"]: r["k"] for r in runs.groupBy("column_name").agg(F.sum("n").alias("k")).collect()}
    return codes, {c: sizes.get(c, 0) for c in cols}


def apply_frequency_index(df: DataFrame, codes: DataFrame, sizes: dict[str, int],
                          out_names: dict[str, str]) -> DataFrame:
    """Add code columns by a join on the value; NULL and values not seen when
    fitting get K, the number of values of the column."""
    out = df
    for c, name in out_names.items():
        table = codes.where(F.col("column_name") == c).select(F.col("value").alias("_fv"), F.col("code").alias("_fc"))
        out = out.join(table, F.col(c).cast("string") == F.col("_fv"), "left") \
                 .withColumn(name, F.coalesce("_fc", F.lit(sizes[c])).cast("int")).drop("_fv", "_fc")
    return out


def frequency_index(df: DataFrame, cols: list[str], out_suffix: str = "Index") -> tuple[DataFrame, dict[str, int]]:
    """Fit and apply ``<col>Index`` codes by descending frequency.  Returns
    (frame, K per column)."""
    codes, sizes = fit_frequency_index(df, cols)
    return apply_frequency_index(df, codes, sizes, {c: f"{c}{out_suffix}" for c in cols}), sizes


def mode_of_frequency_codes(k: int) -> int:
    """The commonest code among non-missing rows of the data the codes were
    fitted on, ties to the smaller code.  Codes are ranks by descending
    count with ties in value order, so code 0 always has the largest count
    and wins every tie: the answer is 0 (also for a column without values)."""
    return 0


def most_frequent_code(df: DataFrame, code_col: str, missing_code: int) -> int:
    """The commonest code among non-missing rows of any coded table (ties to
    the smaller), counted with one aggregate."""
    row = (df.where(F.col(code_col) != missing_code).groupBy(code_col).count()
             .orderBy(F.col("count").desc(), F.col(code_col).asc()).first())
    return 0 if row is None else int(row[0])


def fit_means(df: DataFrame, cols: list[str]) -> dict[str, float]:
    row = df.agg(*[F.avg(_nan_safe(df, c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mean_exprs(df: DataFrame, means: dict[str, float], prefix: str = "Imputed") -> dict[str, Column]:
    return {f"{prefix}{c}": F.coalesce(_nan_safe(df, c).cast("double"),
                                       F.lit(None if m is None else float(m)).cast("double"))
            for c, m in means.items()}


# ---- generated features ----------------------------------------------------

def pair_names(cols: list[str], with_squares: bool = False) -> list[tuple[str, str]]:
    gen = combinations_with_replacement if with_squares else combinations
    return list(gen(cols, 2))


def pairwise_long(df: DataFrame, id_cols: list[str], cols: list[str], op: str,
                  value_name: str) -> DataFrame:
    """One row per id and pair i < j: the product ('product') or the larger
    value skipping NULL ('max')."""
    entries = []
    for a, b in pair_names(cols):
        if op == "product":
            v = F.col(a) * F.col(b)
        else:
            v = F.greatest(F.col(a), F.col(b))
        entries.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                v.cast("double").alias(value_name)))
    return df.select(*id_cols, F.explode(F.array(*entries)).alias("_p")).select(
        *id_cols, "_p.feature_a", "_p.feature_b", f"_p.{value_name}")


def pairwise_wide(df: DataFrame, cols: list[str], op: str, sep: str = "_x_") -> DataFrame:
    """Wide form: ``a_x_b`` products or ``max_a_b`` maxima for i < j."""
    exprs = []
    for a, b in pair_names(cols):
        if op == "product":
            exprs.append((F.col(a) * F.col(b)).alias(f"{a}{sep}{b}"))
        else:
            exprs.append(F.greatest(F.col(a), F.col(b)).alias(f"max_{a}_{b}"))
    return df.select("*", *exprs)


def polynomial_terms(cols: list[str]) -> list[tuple[str, Column]]:
    """Degree-2 terms with bias: 'bias', each column, then a_x_b for i <= j."""
    terms = [("bias", F.lit(1.0))]
    terms += [(c, F.col(c).cast("double")) for c in cols]
    terms += [(f"{a}_x_{b}", F.col(a).cast("double") * F.col(b).cast("double"))
              for a, b in pair_names(cols, with_squares=True)]
    return terms


def polynomial_long(df: DataFrame, id_cols: list[str], cols: list[str]) -> DataFrame:
    entries = [F.struct(F.lit(n).alias("term"), e.alias("value")) for n, e in polynomial_terms(cols)]
    return df.select(*id_cols, F.explode(F.array(*entries)).alias("_t")).select(
        *id_cols, "_t.term", "_t.value")


def bucketize_expr(c, splits: list[float]) -> Column:
    """Index of the left-closed bin [s_i, s_{i+1}) holding the value."""
    x = F.col(c) if isinstance(c, str) else c
    expr = None
    for i in range(len(splits) - 1):
        hi = splits[i + 1]
        cond = x < F.lit(hi) if not math.isinf(hi) else x.isNotNull()
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.when(x.isNull(), F.lit(None)).otherwise(expr).cast("int")


# ---- chi-square ------------------------------------------------------------

def _gammaln(x: float) -> float:
    return math.lgamma(x)


def chi2_sf(stat: float, dof: int) -> float:
    """Upper tail of the chi-square distribution (regularized upper
    incomplete gamma Q(dof/2, stat/2)), by series or continued fraction."""
    if dof <= 0:
        return 1.0
    if stat <= 0:
        return 1.0
    a, x = dof / 2.0, stat / 2.0
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        p = total * math.exp(-x + a * math.log(x) - _gammaln(a))
        return max(0.0, 1.0 - p)
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - _gammaln(a)) * h


def chi_square_table(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Pearson chi-square statistic and degrees of freedom of each feature
    against the label, every distinct value a category, over rows where the
    feature is not NULL.  Runs on cell counts only."""
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
               for c in features]
    long = df.where(F.col(label).isNotNull()).select(
        F.col(label).alias("_label"), F.explode(F.array(*entries)).alias("_f")) \
        .select("_f.feature", "_f.value", "_label").where(F.col("value").isNotNull())
    cells = long.groupBy("feature", "value", "_label").agg(F.count(F.lit(1)).alias("o"))
    rows_t = cells.groupBy("feature", "value").agg(F.sum("o").alias("rt"))
    cols_t = cells.groupBy("feature", "_label").agg(F.sum("o").alias("ct"))
    tot = cells.groupBy("feature").agg(F.sum("o").alias("n"))
    dims = rows_t.groupBy("feature").agg(F.count(F.lit(1)).alias("r")).join(
        cols_t.groupBy("feature").agg(F.count(F.lit(1)).alias("k")), "feature")
    grid = rows_t.join(cols_t, "feature").join(tot, "feature") \
        .join(cells, ["feature", "value", "_label"], "left")
    grid = grid.withColumn("e", F.col("rt") * F.col("ct") / F.col("n")) \
               .withColumn("o", F.coalesce("o", F.lit(0)))
    stat = grid.groupBy("feature").agg(
        F.sum((F.col("o") - F.col("e")) * (F.col("o") - F.col("e")) / F.col("e")).alias("statistic"))
    return stat.join(dims, "feature").select(
        "feature", "statistic", ((F.col("r") - 1) * (F.col("k") - 1)).cast("long").alias("dof"))
