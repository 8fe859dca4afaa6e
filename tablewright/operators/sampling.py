"""Reproducible samples and splits.

Each row's draw is a hash of the seed and the row's key, so results do not
depend on partitioning and survive task retries.  Exact-size selections
("the k rows with the smallest draw") need neither a sort nor a join: the draw
at which to cut is found digit by digit from counts, and then every row is
judged by its own draw.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablewright.functions.hashing import key_hash, uniform

DRAW_BITS = 63
DIGIT_BITS = 12  # draws are narrowed by this many bits a pass, each counting 4096 values per group
FEW_DRAWS = 50_000  # so many draws are fetched instead of being narrowed further


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key_cols: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.where(uniform(seed, *key_cols) < F.lit(float(fraction)))


def weighted_split_label(weights: dict[str, float], seed: int, key_cols: list[str]):
    """A column naming the part of each row; part sizes follow ``weights``
    in expectation.  Rows with equal keys land in the same part."""
    total = float(sum(weights.values()))
    u = uniform(seed, *key_cols)
    expr = None
    upper = 0.0
    items = list(weights.items())
    for i, (name, w) in enumerate(items):
        upper += w / total
        cond = u < F.lit(upper) if i < len(items) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _in_group(group_cols: list[str], group: tuple) -> Column:
    return reduce(Column.__and__, (F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(group_cols, group, strict=True)), F.lit(True))


def _cut_draws(draws: DataFrame, g: list[str], ranks: Callable[[dict], dict]) -> dict[tuple, list[tuple[int, int]]]:
    """For each group and wanted rank the draw to cut at, and how many rows
    with just this draw still belong before the cut."""
    def counted(rows: DataFrame, shift: int) -> dict[tuple, list[tuple[int, int]]]:
        out = defaultdict(list)
        digit = F.shiftrightunsigned("_draw", shift).alias("_digit")
        for row in rows.groupBy(*g, digit).agg(F.count(F.lit(1)).alias("_n")).collect():
            out[tuple(row[c] for c in g)].append((row["_digit"], row["_n"]))
        return {group: sorted(counts) for group, counts in out.items()}

    shift = DRAW_BITS - DIGIT_BITS
    counts = counted(draws, shift)
    wanted = ranks({group: sum(n for _, n in found) for group, found in counts.items()})
    cuts = {group: [None] * len(wanted.get(group, ())) for group in counts}
    # what is still open: rank within the rows that share the first digits
    open_ = {(group, place): (rank, 0) for group in counts for place, rank in enumerate(wanted.get(group, ()))}
    parent = lambda digit, old: digit >> (old - shift)
    before = DRAW_BITS
    while open_:
        narrower, rows_left = {}, {}
        for (group, place), (rank, prefix) in open_.items():
            for digit, n in counts[group]:
                if before < DRAW_BITS and parent(digit, before) != prefix:
                    continue
                if rank < n:
                    if shift == 0 or rank == 0:
                        cuts[group][place] = (digit << shift, rank)
                    else:
                        narrower[group, place] = (rank, digit)
                        rows_left[group, digit] = n
                    break
                rank -= n
            else:
                cuts[group][place] = (1 << DRAW_BITS, 0)  # after the last row
        open_, before = narrower, shift
        if open_:
            inside = reduce(Column.__or__, (_in_group(g, group) & (F.shiftrightunsigned("_draw", before) == digit) for group, digit in rows_left))
            shift = 0 if sum(rows_left.values()) <= FEW_DRAWS else max(before - DIGIT_BITS, 0)
            counts = counted(draws.where(inside), shift)
    return cuts


def part_by_draw(df: DataFrame, seed: int, key_cols: list[str], ranks: Callable[[dict], dict],
                 group_cols: list[str] | None = None, part_col: str = "part") -> DataFrame:
    """Cut every group at exact ranks of its rows' draws.

    ``ranks`` maps ``{group tuple: size}`` to ``{group tuple: ascending
    ranks}``; rows below the first rank get part 0, those below the second
    part 1, and so on.  NULL is a group like any other.  Groups are few, such
    as classes: each becomes a branch of one expression.  Copies of a key that
    lie across a cut are told apart by the key columns, then at random.
    """
    g = list(group_cols or [])
    draw = F.shiftrightunsigned(key_hash(seed, *key_cols), 1)
    cuts = _cut_draws(df.select(*g, draw.alias("_draw")), g, ranks)
    drawn = df.withColumn("_draw", draw)
    after = lambda cut, tied: (F.col("_draw") >= cut) if not tied else (F.col("_draw") > cut) | ((F.col("_draw") == cut) & (F.col("_copy") > tied))
    part = F.lit(0)
    for group, places in cuts.items():
        inside = sum((after(F.lit(cut), tied).cast("int") for cut, tied in places if cut < 1 << DRAW_BITS), F.lit(0))
        part = F.when(_in_group(g, group), inside).otherwise(part)
    tied = [_in_group(g, group) & (F.col("_draw") == cut) for group, places in cuts.items() for cut, t in places if t]
    if tied:
        across = reduce(Column.__or__, tied)
        copy = F.row_number().over(Window.partitionBy(*g, "_draw").orderBy(*key_cols))
        drawn = drawn.where(~across).withColumn("_copy", F.lit(0)).unionByName(drawn.where(across).withColumn("_copy", copy))
    return drawn.withColumn(part_col, part).drop("_draw", "_copy")


def flag_smallest(df: DataFrame, seed: int, key_cols: list[str], quota,
                  group_cols: list[str] | None = None, flag: str = "_selected") -> DataFrame:
    """Add boolean ``flag``: true for the ``quota`` rows of each group with
    the smallest draw (ties broken by the key columns).

    ``quota`` is an int (same for every group), a float fraction (quota
    ``ceil(fraction * group size)``) or a function from ``{group tuple: size}``
    to ``{group tuple: quota}``.
    """
    def ranks(sizes: dict) -> dict:
        if callable(quota):
            quotas = quota(sizes)
            return {group: [quotas.get(group, 0)] for group in sizes}
        return {group: [math.ceil(quota * n - 1e-9) if isinstance(quota, float) else quota] for group, n in sizes.items()}

    return part_by_draw(df, seed, key_cols, ranks, group_cols, "_part").withColumn(flag, F.col("_part") == 0).drop("_part")


def exact_split(df: DataFrame, test_fraction: float, seed: int, key_cols: list[str],
                split_col: str = "split") -> DataFrame:
    """Exactly ``ceil(test_fraction * n)`` rows get 'test', the rest 'train'."""
    flagged = flag_smallest(df, seed, key_cols, float(test_fraction), flag="_is_test")
    return flagged.withColumn(split_col, F.when(F.col("_is_test"), "test").otherwise("train")) \
                  .drop("_is_test")


def largest_remainder_quotas(class_counts: dict, total: int, preference=None) -> dict:
    """Apportion ``total`` over classes in proportion to their sizes.

    Remainder ties go to the larger class, then to the class that sorts first
    in ``preference`` (default: ascending class value)."""
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    # Integer arithmetic: remainders compare exactly.
    quotas = {c: (total * cnt) // n for c, cnt in class_counts.items()}
    remainder = {c: (total * cnt) % n for c, cnt in class_counts.items()}
    left = total - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (-remainder[c], -class_counts[c],
                                                preference(c) if preference else (c is None, c)))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label_col: str, test_fraction: float, seed: int,
                     key_cols: list[str], split_col: str = "split") -> DataFrame:
    """Test set of ``ceil(test_fraction * n)`` rows apportioned over classes by
    largest remainder; within a class test rows are the smallest draws."""
    def quotas(sizes: dict) -> dict:
        class_counts = {k[0]: v for k, v in sizes.items()}
        total = int(math.ceil(test_fraction * sum(class_counts.values()) - 1e-9))
        return {(c,): q for c, q in largest_remainder_quotas(class_counts, total).items()}

    flagged = flag_smallest(df, seed, key_cols, quotas, group_cols=[label_col], flag="_is_test")
    return flagged.withColumn(split_col, F.when(F.col("_is_test"), "test").otherwise("train")) \
                  .drop("_is_test")


def stratified_folds(df: DataFrame, label_col: str, k: int, seed: int, key_cols: list[str],
                     fold_col: str = "fold") -> DataFrame:
    """``k`` folds of each class, cut at even ranks of the rows' draws:
    per-class fold sizes differ by at most one, membership is random under
    the seed."""
    even = lambda sizes: {group: [n * j // k for j in range(1, k)] for group, n in sizes.items()}
    return part_by_draw(df, seed, key_cols, even, [label_col], fold_col)


def head_rows(df: DataFrame, n: int, order_by: list) -> DataFrame:
    """The first ``n`` rows by an explicit order (top-n: each task keeps
    its own n best, then one small merge)."""
    return df.orderBy(*order_by).limit(n)


def exact_sample(df: DataFrame, n: int, seed: int, key_cols: list[str]) -> DataFrame:
    """Exactly min(n, rows) rows, uniformly without replacement."""
    return flag_smallest(df, seed, key_cols, n, flag="_keep").where("_keep").drop("_keep")
