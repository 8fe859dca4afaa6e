"""Mixing of sources, languages and topics to target token shares.

Iterative proportional fitting scales the token mass of every combination of
classes until all marginal shares match their targets at once.  The fitted
factors become sampling probabilities of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablewright.functions.hashing import uniform
from tablewright.llm.quality import word_array
from tablewright.sources.tables import read_table

OTHER = "other"
SOURCE_CAP = 0.2  # most tokens that one source may give
TOLERANCE = 0.01  # of all kept tokens, by which a class may miss its target
LANGUAGES = {"en": 0.6, "de": 0.15, "fr": 0.14, "es": 0.11}
TOPICS = {"legal": 0.015, "contact": 0.035, OTHER: 0.95}
# The first pattern found names the topic of a text.
TOPIC_PATTERNS = {
    "legal": r"(?i)\blicen[sc]ed?\b|\bcopyright\b",
    "contact": r"[\w.]+@\w+\.\w+|\+\d[\d ()-]{7,}",
}


def topic_of(text: Column) -> Column:
    found = None
    for name, pattern in TOPIC_PATTERNS.items():
        found = F.when(text.rlike(pattern), name) if found is None else found.when(text.rlike(pattern), name)
    return found.otherwise(OTHER)


def fit_factors(mass: dict[tuple, float], targets: list[dict[str, float]], rounds: int = 200,
                close: float = 1e-6) -> dict[tuple, float]:
    """Factor for each cell so that the shares of every dimension match.

    A class without tokens is left out and the others take over its share; a
    class without a target gets none.  Where the targets contradict the empty
    cells the last round's factors hold.
    """
    cells = {cell: tokens for cell, tokens in mass.items()
             if tokens > 0 and all(goal.get(value, 0) > 0 for value, goal in zip(cell, targets, strict=True))}
    total, fitted = sum(cells.values()), dict(cells)
    for _ in range(rounds):
        worst = 0.0
        for k, goal in enumerate(targets):
            sums: dict[str, float] = {}
            for cell, tokens in fitted.items():
                sums[cell[k]] = sums.get(cell[k], 0.0) + tokens
            scale = total / (sum(goal[value] for value in sums) or 1)
            change = {value: goal[value] * scale / tokens for value, tokens in sums.items()}
            worst = max([worst, *(abs(x - 1) for x in change.values())])
            for cell in fitted:
                fitted[cell] *= change[cell[k]]
        if worst < close:
            break
    return {cell: fitted[cell] / tokens for cell, tokens in cells.items()}


def keep_probabilities(mass: dict[tuple, float], factors: dict[tuple, float], share: float) -> dict[tuple, float]:
    """Probabilities in proportion to ``factors``, scaled to keep ``share`` of
    all tokens; cells that would need more than all they have are kept whole."""
    wanted, rest = share * sum(mass.values()), dict(factors)
    whole: dict[tuple, float] = {}
    while rest:
        scale = (wanted - sum(mass[c] for c in whole)) / sum(mass[c] * f for c, f in rest.items())
        full = {c for c, f in rest.items() if f * scale >= 1}
        if not full:
            return whole | {c: f * scale for c, f in rest.items()}
        whole |= dict.fromkeys(full, 1.0)
        rest = {c: f for c, f in rest.items() if c not in full}
    return whole


def class_shares(mass: dict[tuple, float], factors: dict[tuple, float]) -> dict[tuple[int, str], float]:
    """Share of each (dimension, class) once every cell is scaled by its factor."""
    total, sums = sum(mass[c] * f for c, f in factors.items()), {}
    for cell, factor in factors.items():
        for at in enumerate(cell):
            sums[at] = sums.get(at, 0.0) + mass[cell] * factor / total
    return sums


def attainable_shares(goals: dict[str, float], supply: dict[str, float]) -> dict[str, float]:
    """``goals`` where classes with less ``supply`` than their goal (both as
    shares of the mixture) give all they have, and the others fill the gap."""
    short: dict[str, float] = {}
    while True:
        rest = {value: goal for value, goal in goals.items() if value not in short}
        scale = (1 - sum(short.values())) / (sum(rest.values()) or 1)
        more = {value: supply[value] for value, goal in rest.items() if supply[value] < goal * scale * (1 - 1e-9)}
        if not more:
            return short | {value: goal * scale for value, goal in rest.items()}
        short |= more


def widest_mixture(mass: dict[tuple, float], factors: dict[tuple, float], most: float = 1.0,
                   tolerance: float = TOLERANCE, may_run_short: int | None = None) -> dict[tuple, float]:
    """Probabilities that keep as many tokens as the fitted shares allow, and
    at most the share ``most`` of them.

    Cells may only run short where no class misses its fitted share by more
    than ``tolerance``, so that cells too small to matter do not set the scale.
    Classes of the dimension ``may_run_short`` may miss theirs by more where
    all their tokens are kept; its other classes then share the gap.
    """
    if not factors:
        return {}
    fitted = class_shares(mass, factors)
    whole = class_shares(mass, dict.fromkeys(factors, 1.0))
    available = sum(mass[c] for c in factors)
    soft = {value: share for (k, value), share in fitted.items() if k == may_run_short}

    def wanted(kept: float) -> dict[tuple[int, str], float]:
        if not soft:
            return fitted
        supply = {value: whole[may_run_short, value] * available / kept for value in soft}
        return fitted | {(may_run_short, value): share for value, share in attainable_shares(soft, supply).items()}

    # with this share the scarcest cell is just kept whole and all shares are exact
    exact = sum(mass[c] * f for c, f in factors.items()) / max(factors.values()) / sum(mass.values())
    steps = 1000
    for k in range(steps if exact < most else 0):
        chances = keep_probabilities(mass, factors, most * (exact / most) ** (k / steps))
        reached = class_shares(mass, chances)
        kept = sum(mass[c] * chance for c, chance in chances.items())
        if all(abs(reached[at] - share) <= tolerance for at, share in wanted(kept).items()):
            return chances
    return keep_probabilities(mass, factors, min(exact, most))


@dataclass(frozen=True)
class Mixture:
    """``documents`` that stay, and for each class (dimension, class, target
    share, share that the probabilities reach); absent classes reach 0."""

    documents: DataFrame
    shares: list[tuple[str, str, float, float]]


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of ``mixture``."""
    return mixture(docs, **options).documents


def mixture(docs: DataFrame, languages: dict[str, float] = LANGUAGES, topics: dict[str, float] = TOPICS,
            source_cap: float = SOURCE_CAP, kept_share: float = 1.0, tolerance: float = TOLERANCE,
            topic: Callable[[Column], Column] = topic_of, id_col: str = "doc_id", seed: int = 23,
            tokens: Callable[[Column], Column] = lambda text: F.size(word_array(text))) -> Mixture:
    """A sample of a documents table whose token shares follow the targets.

    Sources above ``source_cap`` are cut to it and all others share the rest.
    Languages and topics without a target of their own (NULL included) are one
    class, ``other``; where that has no target it keeps its present share.
    A document stays with a probability in proportion to the factor of its
    classes, decided by a hash of its id, so repeated rows stay or go together.
    No document is repeated, so the scarcest source or language decides how
    much stays: as many tokens as keep each of them within ``tolerance`` of its
    target, and at most ``kept_share`` of all.  A topic with too few documents
    for its target stays whole instead of shrinking the rest to its size.
    ``shares`` shows what each class reaches, and so every shortfall.  Texts
    without tokens count one.  Adds ``keep_probability``.
    """
    dim = {"_source": F.coalesce("source", F.lit("")), "_lang": F.coalesce("lang", F.lit("")), "_topic": F.coalesce(topic(F.col("text")), F.lit(OTHER))}
    sized = docs.select(*[c.alias(n) for n, c in dim.items()], F.greatest(tokens(F.col("text")), F.lit(1)).cast("double").alias("_n"))
    known = lambda col, goal: F.when(F.col(col).isin([*goal]), F.col(col)).otherwise(OTHER)
    groups = sized.groupBy("_source", known("_lang", languages).alias("_lang"), known("_topic", topics).alias("_topic")).agg(
        F.sum("_n").alias("_n")).persist()
    total = groups.agg(F.sum("_n")).first()[0]
    if not total:
        groups.unpersist()
        return Mixture(docs.withColumn("keep_probability", F.lit(1.0)), [])
    # at most 1 / source_cap sources can lie above the cap
    large = [r["_source"] for r in groups.groupBy("_source").agg(F.sum("_n").alias("n")).where(F.col("n") > source_cap * total).collect()]
    # a mark that no source name has, as a source may be called "other"
    source_class = lambda: F.when(F.col("_source").isin(large), F.concat(F.lit("="), "_source")).otherwise(OTHER)
    cells = {(r[0], r["_lang"], r["_topic"]): r["n"] for r in groups.groupBy(
        source_class().alias("_class"), "_lang", "_topic").agg(F.sum("_n").alias("n")).collect()}
    groups.unpersist()
    goals = [{f"={name}": source_cap for name in large} | {OTHER: max(0.0, 1 - source_cap * len(large))}, dict(languages), dict(topics)]
    for k in (1, 2):
        if OTHER not in goals[k]:
            share = sum(n for cell, n in cells.items() if cell[k] == OTHER) / total
            goals[k] = {value: goal * (1 - share) for value, goal in goals[k].items()} | {OTHER: share}
    chances = widest_mixture(cells, fit_factors(cells, goals), kept_share, tolerance, may_run_short=2)
    reached = class_shares(cells, chances)
    shares = [(name, value.removeprefix("="), float(goal), reached.get((k, value), 0.0))
              for k, name in enumerate(("source", "lang", "topic")) for value, goal in goals[k].items() if goal > 0]
    table = docs.sparkSession.createDataFrame(
        [(*cell, chance) for cell, chance in chances.items()], "_c string, _l string, _t string, keep_probability double")
    named = docs.withColumns({n: c for n, c in dim.items()}).withColumns(
        {"_c": source_class(), "_l": known("_lang", languages), "_t": known("_topic", topics)}).drop(*dim)
    kept = named.join(F.broadcast(table), ["_c", "_l", "_t"]).where(
        uniform(seed, id_col) < F.col("keep_probability")).select(*docs.columns, "keep_probability")
    return Mixture(kept, shares)


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that the default mixture keeps, without their texts, each
    with the target and reached ``shares`` of all classes."""
    mixed = mixture(read_table(spark, tables_dir, "documents"))
    shares = [F.struct(*[F.lit(x).alias(n) for n, x in zip(("dimension", "class", "target", "reached"), row)]) for row in mixed.shares]
    kind = "array<struct<dimension: string, class: string, target: double, reached: double>>"
    return mixed.documents.drop("text").withColumn("shares", F.array(*shares).cast(kind))
