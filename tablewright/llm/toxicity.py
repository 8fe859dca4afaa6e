"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon turns each word of a clause into a symbol.  A cascade of small
transducers rewrites the symbols by what surrounds them: insults weigh more
when aimed at somebody, little when denied or reported, and words of violence
count only as part of a threat.  A text is scored by the weight of its matched
clauses.  Labelled texts add word stems to the lexicon and set the scale.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewright.functions.hashing import key_hash
from tablewright.llm.storage import written
from tablewright.sources.tables import read_table

CLAUSE, WORD = re.compile(r"[^.!?;\n]+"), re.compile(r"[^\W\d_]+")
LABELLED_ROWS = 20_000  # most labelled texts that a model learns from
MOST_STEMS = 5_000
LEAST_EVIDENCE = 30.0  # G-squared of a learned stem; chance alone stays below, even over a million stems

# Words of English, German, French and Spanish that the grammar knows, by symbol.
LEXICON = {
    "insult": """idiot idiots moron morons loser losers stupid dumb trash garbage scum clown pathetic worthless disgusting
        bastard bitch asshole jerk imbecile dumbass retard vermin filth crap fool liar ugly
        dumm blöd idiotisch arschloch abschaum dreckig versager trottel depp widerlich wertlos
        stupide crétin connard salaud imbécile ordure minable débile dégoûtant abruti
        idiota estúpido estúpida imbécil basura escoria patético asqueroso inútil payaso cabrón tonto""",
    "violence": """kill hurt beat stab shoot strangle destroy punch murder rape töten umbringen schlagen erschießen verprügeln
        tuer frapper égorger tabasser matar golpear pegar apuñalar""",
    "intent": "will gonna going ll shall werde werden vais va vamos voy",
    "target": """you your yours yourself u ya he she they him her them these those du dich dir dein deine ihr euch er sie
        tu toi te vous vos ils elles ti usted ustedes vosotros ellos ellas""",
    "negation": "not no never nobody isn aren wasn don doesn nicht kein keine nie niemand pas jamais aucun aucune nunca ningún ninguna nadie",
    "report": """said says say wrote writes claimed claims reported quoted called alleged sagte sagt schrieb behauptete nannte
        dit disait écrit affirme affirmait dijo dice escribió afirma llamó""",
}


@dataclass(frozen=True)
class After:
    """Transducer: within ``reach`` words after ``trigger`` (None: the whole
    clause) symbols are rewritten; all others pass unchanged."""
    trigger: str
    reach: int | None
    rewrite: tuple[tuple[str, str], ...]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        out = dict(self.rewrite).get(symbol, symbol) if state else symbol
        if out == self.trigger:
            return self.reach or 1, out
        return (state if self.reach is None else max(state - 1, 0)), out


GRAMMAR = (
    After("negation", 4, (("insult", "denied"), ("violence", "word"))),
    After("report", None, (("insult", "reported"), ("violence", "word"))),
    After("target", 4, (("insult", "aimed"),)),
    After("insult", 3, (("target", "addressee"),)),
    After("intent", 3, (("violence", "menace"),)),
    After("menace", 3, (("target", "threat"),)),
)
WEIGHTS = {"insult": 1.0, "aimed": 2.0, "addressee": 1.0, "threat": 4.0, "reported": 0.3, "denied": 0.1}


@functools.cache
def composed(states: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], float]:
    """One step of the whole cascade: next states and the weight written."""
    following = []
    for transducer, state in zip(GRAMMAR, states, strict=True):
        state, symbol = transducer.step(state, symbol)
        following.append(state)
    return tuple(following), WEIGHTS.get(symbol, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult stems, and the log-odds ``intercept + weights * features``
    of ``matched_features``.  The defaults serve texts without labels."""
    stems: frozenset[str] = field(default_factory=frozenset)
    intercept: float = -3.0
    weights: tuple[float, float] = (2.0, 0.5)


def clause_matcher(stems: frozenset[str]):
    """A function from a text to its matched clauses (start, end, weight) and number of words."""
    known = {word: symbol for symbol, words in LEXICON.items() for word in words.split()}
    lengths = sorted({len(stem) for stem in stems})

    @functools.lru_cache(1 << 16)
    def symbol_of(word: str) -> str:
        if word in known:
            return known[word]
        return "insult" if any(word[:n] in stems for n in lengths) else "word"

    def match(text: str) -> tuple[list[tuple[int, int, float]], int]:
        clauses, n_words = [], 0
        for clause in CLAUSE.finditer(text):
            symbols = [symbol_of(word) for word in WORD.findall(clause.group().lower())]
            n_words += len(symbols)
            if "insult" in symbols or "violence" in symbols:
                states, total = (0,) * len(GRAMMAR), 0.0
                for symbol in symbols:
                    states, weight = composed(states, symbol)
                    total += weight
                if total:
                    clauses.append((clause.start(), clause.end(), total))
        return clauses, n_words

    return match


def matched_features(clauses: list[tuple[int, int, float]], n_words: int) -> list[float]:
    """Weight of the matched clauses and its share of the text, both as logarithms."""
    total = sum(weight for _, _, weight in clauses)
    return [math.log1p(total), math.log1p(100 * total / max(n_words, 1))]


def matched_clauses(docs: DataFrame, stems: frozenset[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``clauses`` with their place in the text and weight, and ``features`` for every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("weight", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = clause_matcher(stems)
        for batch in batches:
            found = [match(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([[dict(start=s, end=e, weight=w) for s, e, w in clauses] for clauses, _ in found], spans),
                 pa.array([matched_features(*f) for f in found], pa.list_(pa.float64()))], ["id", "clauses", "features"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, clauses array<struct<start: int, end: int, weight: double>>, features array<double>")


def learned_stems(labelled: DataFrame) -> frozenset[str]:
    """Beginnings of words, 3 to 12 letters, that mark the texts with ``toxic``
    1: by far more common there than in the others of ``labelled``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                counts[toxic].update({word[:n] for word in set(WORD.findall(text.lower())) for n in range(3, min(len(word), 12) + 1)})
            stems = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems, pa.string()), *(pa.array([counts[k][stem] for stem in stems], pa.int64()) for k in (1, 0))], ["stem", "bad", "good"])

    sizes = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return frozenset()
    share = sizes[1] / (sizes[0] + sizes[1])
    seen = F.col("bad") + F.col("good")
    evidence = 2 * (F.col("bad") * F.log(F.col("bad") / (seen * share)) +
                    F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (seen * (1 - share)))).otherwise(0))
    totals = labelled.mapInArrow(count, "stem string, bad long, good long").groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    ranked = totals.where((F.col("bad") > F.col("good")) & (F.col("bad") > seen * share)).withColumn("evidence", evidence).where(
        F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").limit(MOST_STEMS).collect()
    kept, beginnings = set(), set()
    for stem in (row["stem"] for row in ranked):
        # of equal evidence the longest stem says most; shorter and longer ones repeat it
        if stem not in beginnings and not any(stem[:n] in kept for n in range(3, len(stem))):
            kept.add(stem)
            beginnings.update(stem[:n] for n in range(3, len(stem) + 1))
    return frozenset(kept)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 most_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learns from ``most_rows`` labelled texts, drawn by a hash of their id.

    ``labels`` holds ids and 0 or 1; NULL ids and labels are skipped and an id
    with both counts as 1.  Equal texts count once.  Without texts of both
    kinds the default model is returned.
    """
    marks = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(
        F.max(label_col).cast("int").alias("toxic")).orderBy(key_hash(12, "_id"), "_id").limit(most_rows)
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("_key"), F.col(text_col).alias("text"))
    labelled = written(texts.join(F.broadcast(marks), F.col("_key") == F.col("_id")).groupBy(F.sha2("text", 256).alias("digest")).agg(
        F.first("text").alias("text"), F.max("toxic").alias("toxic")).select("text", "toxic"), "labelled")
    stems = learned_stems(labelled)
    samples = matched_clauses(labelled.select(F.col("toxic").alias("doc_id"), "text"), stems).select(
        F.col("id").cast("double").alias("label"), array_to_vector("features").alias("features")).persist()
    if samples.select("label").distinct().count() < 2:
        samples.unpersist()
        return ToxicityModel()
    fitted = LogisticRegression(regParam=1e-3, standardization=False).fit(samples)
    samples.unpersist()
    return ToxicityModel(stems, float(fitted.intercept), tuple(map(float, fitted.coefficients)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``score`` from 0 to 1 and the matched ``clauses`` for every row.

    NULL and empty texts match nothing and score the lowest.  NULL ids and
    repeated rows stay as they are; other columns are ignored.
    """
    odds = F.lit(model.intercept) + sum(F.lit(w) * F.get("features", F.lit(k)) for k, w in enumerate(model.weights))
    return matched_clauses(docs, model.stems, id_col, text_col).select("id", (1 / (1 + F.exp(-odds))).alias("score"), "clauses")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of the ids are held out."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = lambda column: F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % 5 == 0
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]).where(~held_out("doc_id"))
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"))
