"""Projection, filtering and cleaning operators.

Cleaning rules are plain data (``Rule`` tuples) folded into one projection
and one filter per rule, which Catalyst collapses; no rule runs Python per
row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import FloatType, DoubleType, NumericType, StringType

from tablewright.functions.numeric import clip, parse_number, truncate_to_int


def select_by_type(df: DataFrame, kind: str, exclude: list[str] | tuple = ()) -> list[str]:
    """Names of the numeric (``kind='numeric'``) or string (``'string'``)
    columns in table order, minus ``exclude``."""
    want = NumericType if kind == "numeric" else StringType
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, want) and f.name not in exclude]


def project_columns(df: DataFrame, keep=None, drop=None, rename=None, copy=None) -> DataFrame:
    """Keep, drop, rename or duplicate columns in one projection."""
    cols = list(keep) if keep else list(df.columns)
    if drop:
        cols = [c for c in cols if c not in set(drop)]
    rename = rename or {}
    exprs = [F.col(c).alias(rename.get(c, c)) for c in cols]
    for src, dst in (copy or {}).items():
        exprs.append(F.col(src).alias(dst))
    return df.select(*exprs)


def coerce_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Parse text columns as doubles; anything unparseable becomes NULL."""
    return df.withColumns({c: parse_number(c) for c in cols})


def floats_to_int(df: DataFrame) -> DataFrame:
    """Every float/double column to int, truncated toward zero (NaN to NULL)."""
    return df.withColumns({f.name: truncate_to_int(f.name) for f in df.schema.fields
                           if isinstance(f.dataType, (FloatType, DoubleType))})


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading/trailing spaces (not tabs) from every string column."""
    return df.withColumns({f.name: F.trim(F.col(f.name)) for f in df.schema.fields
                           if isinstance(f.dataType, StringType)})


def drop_missing(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with NULL in any (listed) column; NaN counts as missing."""
    cols = subset or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in cols:
        ok = F.col(c).isNotNull()
        if isinstance(types[c], (FloatType, DoubleType)):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return df.where(cond)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every floating column."""
    return df.withColumns({f.name: F.when(~F.isnan(F.col(f.name)), F.col(f.name))
                           for f in df.schema.fields
                           if isinstance(f.dataType, (FloatType, DoubleType))})


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key for tables whose rows sharing a key are copies."""
    return df.dropDuplicates([key])


def dedupe_keep_first(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """The first row per key by ``order_cols``.  Uses a ``min`` over a struct
    (partial aggregation), so a dominant key does not gather in one task."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return best.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others]).select(*df.columns)


@dataclass(frozen=True)
class Rule:
    """One cleaning rule.

    kind: 'drop_if_below' (drop NULL or < value), 'cap_above', 'cap_below',
    'replace_below' (x < value becomes ``to``), 'drop_equal' (drop x ==
    value; ``keep_null`` decides NULL), 'clip' (value=(lo, hi)),
    'keep_in' (x in values, NULL fails), 'binarize' (0 stays 0, else 1).
    """
    kind: str
    cols: tuple
    value: object = None
    to: object = None
    keep_null: bool = True
    extra: dict = field(default_factory=dict)


def apply_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Apply an ordered list of rules."""
    for r in rules:
        cols = list(r.cols)
        if r.kind == "drop_if_below":
            for c in cols:
                df = df.where(F.col(c).isNotNull() & (F.col(c) >= F.lit(r.value)))
        elif r.kind == "cap_above":
            df = df.withColumns({c: clip(c, hi=r.value) for c in cols})
        elif r.kind == "cap_below":
            df = df.withColumns({c: clip(c, lo=r.value) for c in cols})
        elif r.kind == "replace_below":
            df = df.withColumns({c: F.when(F.col(c) < F.lit(r.value), F.lit(r.to)).otherwise(F.col(c))
                                 for c in cols})
        elif r.kind == "clip":
            lo, hi = r.value
            df = df.withColumns({c: clip(c, lo, hi) for c in cols})
        elif r.kind == "drop_equal":
            for c in cols:
                if r.keep_null:
                    df = df.where(~F.col(c).eqNullSafe(F.lit(r.value)))
                else:
                    df = df.where(F.col(c).isNotNull() & (F.col(c) != F.lit(r.value)))
        elif r.kind == "keep_in":
            for c in cols:
                df = df.where(F.col(c).isin(list(r.value)))
        elif r.kind == "binarize":
            for c in cols:
                nonzero_null = r.extra.get("null_as_positive", True)
                pos = F.when(F.col(c) == 0, F.lit(0)).otherwise(F.lit(1))
                if not nonzero_null:
                    pos = F.when(F.col(c).isNull(), F.lit(None)).otherwise(pos)
                df = df.withColumn(c, pos.cast("int"))
        else:
            raise ValueError(f"unknown rule kind {r.kind}")
    return df


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Equality or one-sided comparison; a missing value fails."""
    c = F.col(col)
    cond = {"==": c == value, "!=": c != value, "<": c < value, "<=": c <= value,
            ">": c > value, ">=": c >= value}[op]
    return df.where(cond)


def filter_range(df: DataFrame, col: str, lo, hi, inclusive: bool = True) -> DataFrame:
    """Closed (lo <= x <= hi) or open (lo < x < hi) range; NULL fails."""
    c = F.col(col)
    return df.where(c.between(lo, hi) if inclusive else (c > lo) & (c < hi))


def filter_domain(df: DataFrame, col: str, values) -> DataFrame:
    """Keep listed values only (NULL fails)."""
    return df.where(F.col(col).isin(list(values)))


def replace_where(df: DataFrame, col: str, cond, value) -> DataFrame:
    """Overwrite values where ``cond`` holds (e.g. x < 100 becomes 0)."""
    return df.withColumn(col, F.when(cond, F.lit(value)).otherwise(F.col(col)))


def binarize_label(df: DataFrame, col: str, nonzero_positive: bool = True,
                   null_as=None) -> DataFrame:
    """0/1 label: 1 for non-zero (or for zero when ``nonzero_positive`` is
    False); NULL stays NULL unless ``null_as`` gives a value."""
    c = F.col(col)
    pos = (c != 0) if nonzero_positive else (c == 0)
    out = F.when(c.isNull(), F.lit(null_as)).otherwise(pos.cast("int"))
    return df.withColumn(col, out.cast("int"))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by column name; absent columns become NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
