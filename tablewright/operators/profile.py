"""Table profiles in long form: one row per column (and group).

Each profile reads its input a fixed number of times however many columns it
covers: wide inputs are unpivoted once to ``(column_name, value)`` and every
statistic is a grouped aggregate with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tablewright.functions.numeric import is_floating
from tablewright.functions.text import split_single_spaces
from tablewright.operators.quantiles import exact_quantiles_from_counts, quantiles_wide, value_counts


def to_long(df: DataFrame, id_cols: list[str], value_cols: list[str],
            name_col: str = "column_name", value_col: str = "value",
            cast: str = "double") -> DataFrame:
    """Unpivot ``value_cols`` to ``(id..., column_name, value)``; NaN in
    floating columns becomes NULL so it counts as missing."""
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for c in value_cols:
        v = F.col(c)
        if is_floating(types[c]):
            v = F.when(~F.isnan(v), v)
        entries.append(F.struct(F.lit(c).alias(name_col), v.cast(cast).alias(value_col)))
    return df.select(*id_cols, F.explode(F.array(*entries)).alias("_kv")).select(
        *id_cols, f"_kv.{name_col}", f"_kv.{value_col}")


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "columns", F.lit(len(df.columns)).cast("long"))


def missing_profile(df: DataFrame, rows_label: str = "__rows__") -> DataFrame:
    """Missing values per column (NULL, or NaN in float columns) from one
    scan, plus one row labelled ``rows_label`` holding the row count."""
    aggs = [F.count(F.lit(1)).alias(rows_label)]
    for f in df.schema.fields:
        c = F.col(f.name)
        cond = (c.isNull() | F.isnan(c)) if is_floating(f.dataType) else c.isNull()
        aggs.append(F.count_if(cond).alias(f.name))
    wide = df.agg(*aggs)
    names = [rows_label] + [f.name for f in df.schema.fields]
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").cast("long").alias("missing_count"))
        for n in names])).alias("_m")).select("_m.*")


def distinct_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct non-missing values per column (NaN excluded)."""
    cols = cols or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c in cols:
        v = F.col(c)
        if is_floating(types[c]):
            v = F.when(~F.isnan(v), v)
        aggs.append(F.count_distinct(v).alias(c))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_distinct"))
        for c in cols])).alias("_d")).select("_d.*")


def describe_numeric(df: DataFrame, cols: list[str], buckets: int | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column."""
    long = to_long(df, [], cols).where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    qs = quantiles_wide(
        exact_quantiles_from_counts(value_counts(long, ["column_name"], "value"),
                                    ["column_name"], [0.25, 0.5, 0.75], buckets),
        ["column_name"], [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(moments, "column_name", "left").join(qs, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max")


def value_frequencies(df: DataFrame, cols: list[str], cast: str = "double") -> DataFrame:
    """Count and share of each non-missing value; missing values get no row
    but stay in the denominator (all rows).  One grouped pass: the NULL
    group's count completes each column's total."""
    long = to_long(df, [], cols, cast=cast)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("_rows", F.sum("count").over(Window.partitionBy("column_name")))
    return counts.where(F.col("value").isNotNull()).select(
        "column_name", "value", "count", (F.col("count") / F.col("_rows")).alias("share"))


def group_mean(df: DataFrame, by: str, col: str, alias: str) -> DataFrame:
    return df.groupBy(by).agg(F.avg(col).alias(alias))


def group_share(df: DataFrame, by: str, measures: dict[str, str],
                pct_names: dict[str, str]) -> DataFrame:
    """Per group, the sum of each measure and its percentage of the group's
    total over all measures; NULL percentages when the total is 0."""
    sums = df.groupBy(by).agg(*[F.sum(src).cast("double").alias(dst)
                                for src, dst in measures.items()])
    total = None
    for dst in measures.values():
        total = F.col(dst) if total is None else total + F.col(dst)
    return sums.select(
        by, *measures.values(),
        *[F.when(total != 0, F.col(dst) * 100.0 / total).alias(pct_names[dst])
          for dst in measures.values()])


def crosstab_percent(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """For each column: counts of (value, target) pairs with zero cells
    included, and each count as a percentage of its value's row total."""
    long = to_long(df.where(F.col(target).isNotNull()), [target], cols)
    long = long.where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value", target).agg(F.count(F.lit(1)).alias("count"))
    values = long.select("column_name", "value").distinct()
    targets = df.where(F.col(target).isNotNull()).select(target).distinct()
    grid = values.crossJoin(targets)  # categories x classes: both small by design
    full = grid.join(counts, ["column_name", "value", target], "left") \
               .withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    w = Window.partitionBy("column_name", "value")
    return full.select("column_name", "value", target, "count",
                       (F.col("count") * 100.0 / F.sum("count").over(w)).alias("pct"))


def histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bins over [min, max] per column, last bin closed, empty
    bins included; a constant column is widened by 0.5 each way."""
    long = to_long(df, [], cols).where(F.col("value").isNotNull())
    ranges = long.groupBy("column_name").agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0"))
    ranges = ranges.select(
        "column_name",
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    ranges = ranges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    binned = long.join(ranges, "column_name").select(
        "column_name",
        F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")).cast("int"),
                F.lit(bins - 1)).alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column_name", "_lo", "_w",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def box_stats_long(long: DataFrame, group_cols: list[str], value_col: str = "value",
                   k: float = 1.5, buckets: int | None = None) -> DataFrame:
    """Box-plot statistics per group of a long table: n, quartiles, whiskers
    (furthest data values inside the fences) and the count outside."""
    counts = value_counts(long, group_cols, value_col)
    q = quantiles_wide(exact_quantiles_from_counts(counts, group_cols, [0.25, 0.5, 0.75], buckets),
                       group_cols, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1")) \
         .withColumn("_lf", F.col("q1") - F.lit(k) * F.col("_iqr")) \
         .withColumn("_uf", F.col("q3") + F.lit(k) * F.col("_iqr"))
    v = F.col("_q_value")
    inner = counts.join(q.select(*group_cols, "_lf", "_uf"), group_cols).groupBy(*group_cols).agg(
        F.sum("_q_count").alias("n"),
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < F.col("_lf")) | (v > F.col("_uf")), F.col("_q_count"))),
                   F.lit(0)).alias("n_outliers"))
    return q.join(inner, group_cols).select(
        *group_cols, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
        "lower_whisker", "upper_whisker", F.col("n_outliers").cast("long").alias("n_outliers"))


def box_stats(df: DataFrame, cols: list[str], by: list[str] | None = None, k: float = 1.5) -> DataFrame:
    """Box-plot statistics of each column, overall or per group."""
    by = list(by or [])
    long = to_long(df, by, cols)
    for b in by:
        long = long.where(F.col(b).isNotNull())
    return box_stats_long(long, ["column_name"] + by, "value", k)


def group_profile(df: DataFrame, cols: list[str], by: str) -> DataFrame:
    """Per column and group: count, mean, min and max of the non-missing
    values beside the column's overall mean."""
    long = to_long(df, [by], cols).where(F.col("value").isNotNull())
    overall = long.groupBy("column_name").agg(F.avg("value").alias("overall_mean"))
    per = long.where(F.col(by).isNotNull()).groupBy("column_name", by).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    return per.join(overall, "column_name").select(
        "column_name", by, "n", "mean", "min", "max", "overall_mean")


def word_count(lines: DataFrame, text_col: str, min_count: int = 3) -> DataFrame:
    """Words split at every single space (empty pieces count), kept when
    seen at least ``min_count`` times."""
    words = lines.select(F.explode(split_single_spaces(text_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count")) \
                .where(F.col("count") >= min_count)
