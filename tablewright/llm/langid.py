"""Language identification by sparse logistic regression on short n-grams.

Features are hashed runs of 2, 3 and 4 bytes (one to four characters) of the
whole text, weighted by relative frequency times inverse document frequency.  The multinomial
model is trained by follow-the-regularised-leader with an elastic net, which
leaves most weights exactly zero, on a bounded sample of labelled rows; a
part of that sample is held back to calibrate the softmax by a temperature.
Prediction reads every character of every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablewright.functions.hashing import key_hash
from tablewright.llm.wordhash import slices
from tablewright.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 15
SAMPLE_ROWS = 4_000  # most labelled rows that a model is fitted on
PIECE_BYTES = 1 << 20  # long texts are counted in pieces of this size
ROWS_AT_ONCE = 1000  # texts that are judged together, which bounds a task's memory
LETTER = re.compile(r"[^\W\d_]")  # or a numeral such as ½, which isalpha tells apart


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, 3: bucket of the characters (as bytes: 2, 3 and 4 of
    them) from every position on, and whether they lie within one text."""
    low = np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint32)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    value = low
    for n in (2, 3, 4):
        value = value[:-1] * np.uint32(257) + low[n - 1:] if len(value) > 1 else value[:0]
        hashed = (value + np.uint32(n)) * np.uint32(0x9E3779B1)
        yield (hashed ^ (hashed >> np.uint32(15))) & np.uint32(BUCKETS - 1), left[:len(value)] >= n


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: for each language the score of every bucket, already times
    its inverse document frequency, and a zero; ``temperature`` divides the scores."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probability of each language for every text."""
        parts = [np.zeros((0, len(self.languages)))]
        for _, _, data, bounds in slices(texts, 200_000):
            lengths = np.maximum(np.diff(bounds), 1)
            total = np.zeros((len(bounds) - 1, len(self.languages)))
            filled = np.flatnonzero(np.diff(bounds))
            for buckets, inside in _ngrams(data, bounds):
                if len(buckets) and len(filled):
                    buckets[~inside] = BUCKETS  # the last weight is zero
                    # a text of one byte may start behind the last n-gram; its n-grams all lie outside
                    buckets = np.append(buckets, np.uint32(BUCKETS)).astype(np.int64)
                    starts = np.minimum(bounds[filled], len(buckets) - 1)
                    for k, weights in enumerate(self.weights):
                        total[filled, k] += np.add.reduceat(weights.take(buckets), starts)
            parts.append(total / lengths[:, None])
        logits = (np.concatenate(parts) + self.bias) / self.temperature
        return _softmax(logits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    out = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf)) if len(logits) else logits
    return out / out.sum(axis=1, keepdims=True) if len(out) else out


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their relative frequencies."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(data), PIECE_BYTES):
        piece = data[start:start + PIECE_BYTES + 3]  # n-grams that start in the piece may end behind it
        for buckets, inside in _ngrams(piece, np.array([0, len(piece)])):
            counts += np.bincount(buckets[:PIECE_BYTES][inside[:PIECE_BYTES]], minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found] / max(1, len(data))


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_features(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("draw"), pa.array([b.astype(np.uint16).tobytes() for b, _ in found], pa.binary()),
             pa.array([tf.astype(np.float32).tobytes() for _, tf in found], pa.binary())], names=["lang", "draw", "buckets", "tf"])


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 2, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 0.1, l2: float = 1e-4, seed: int = 17) -> LanguageModel:
    """Fit on the features of labelled texts; every tenth row only calibrates the temperature."""
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((UNKNOWN,), np.zeros((1, BUCKETS + 1), np.float32), np.zeros(1), 1.0)
    numbers = {language: k for k, language in enumerate(languages)}
    target = np.array([numbers[x] for x in labels])
    seen = np.zeros(BUCKETS)
    for buckets, _ in rows:
        seen[buckets] += 1
    idf = np.log((1 + len(rows)) / (1 + seen)) + 1
    scale = 10.0  # relative frequencies are small; this keeps steps well sized
    z, n = np.zeros((BUCKETS + 1, len(languages))), np.zeros((BUCKETS + 1, len(languages)))

    def weights(at) -> np.ndarray:
        active = np.abs(z[at]) > l1
        return np.where(active, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    held = np.arange(len(rows)) % 10 == 9
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(np.flatnonzero(~held)):
            buckets, tf = rows[i]
            at = np.append(buckets.astype(np.int64), BUCKETS)
            x = np.append(tf * idf[buckets] * scale, 1.0)
            w = weights(at)
            p = _softmax((x @ w)[None, :])[0]
            p[target[i]] -= 1
            g = x[:, None] * p[None, :]
            n_new = n[at] + g * g
            z[at] += g - (np.sqrt(n_new) - np.sqrt(n[at])) / alpha * w
            n[at] = n_new
    final = weights(slice(None))
    model = final[:BUCKETS] * (idf * scale)[:, None]
    logits = np.array([tf @ model[b] + final[BUCKETS] for b, tf in (rows[i] for i in np.flatnonzero(held))])
    best, temperature = np.inf, 1.0
    for t in np.geomspace(0.05, 20, 60):  # one parameter: a fine grid finds the least log loss
        if not len(logits):
            break
        p = _softmax(logits / t)[np.arange(len(logits)), target[held]]
        loss = -np.log(np.maximum(p, 1e-12)).mean()
        if loss < best - 1e-9:
            best, temperature = loss, float(t)
    weighted = np.ascontiguousarray(np.vstack([model, np.zeros((1, len(languages)))]).T, dtype=np.float32)
    return LanguageModel(languages, weighted, final[BUCKETS], temperature)


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       most_rows: int = SAMPLE_ROWS, seed: int = 17) -> LanguageModel:
    """Train on at most ``most_rows`` labelled rows, drawn by a hash of id and
    text and balanced over all languages, of which each has at least one row.

    Rows without text or language are left out, and copies count once.  Whole
    texts are used; Spark turns them into features, so only these reach the
    driver.  A table without labelled rows gives a model that only knows ``und``.
    """
    labels = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = labels.groupBy(F.col(lang_col).alias("lang")).count()
    each = max(1, most_rows // max(1, counts.count()))
    draw = F.coalesce(F.shiftrightunsigned(key_hash(seed, id_col, text_col), 11), F.lit(0))
    # a hash below the share keeps about 1.2 times the wanted rows and 20; the rest is cut exactly
    share = (1.2 * each + 20) / F.col("count") * float(1 << 53)
    usable = labels.select(F.col(lang_col).alias("lang"), draw.alias("draw"), F.col(text_col).alias("text"))
    # one count for each language is far smaller than the model; without the hint all texts would be shuffled
    drawn = usable.join(F.broadcast(counts), "lang").where(F.col("draw") < share).dropDuplicates(["lang", "draw"])
    ranked = drawn.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))).where(F.col("rank") <= each)
    rows = ranked.select("lang", "draw", "text").mapInArrow(
        _feature_batches, "lang string, draw long, buckets binary, tf binary").collect()
    rows.sort(key=lambda r: (r["draw"], r["lang"]))
    return train([(np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["tf"], np.float32)) for r in rows], [r["lang"] for r in rows])


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, the columns in ``keep``, ``lang_pred`` and ``score``, the
    calibrated probability of that language.

    A text that is NULL or has no letter gets ``und`` with score 0.  Ties go
    to the alphabetically first language.  Repeated rows and NULL ids are kept
    as they are.
    """
    names = [id_col, *keep]
    # a text that is kept anyway is not sent to the tasks a second time
    picked = docs.select(*names, *([] if text_col in names else [F.col(text_col).alias("_text")]))
    text_at = names.index(text_col) if text_col in names else len(names)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        languages = np.array(model.languages, dtype=object)
        for batch in (whole.slice(start, ROWS_AT_ONCE) for whole in batches for start in range(0, whole.num_rows, ROWS_AT_ONCE)):
            texts = batch.column(text_at)
            p = model.scores(texts)
            lettered = np.array([t is not None and any(c.group().isalpha() for c in LETTER.finditer(t)) for t in texts.to_pylist()], dtype=bool)
            best = p.argmax(axis=1) if len(p) else np.zeros(0, dtype=int)
            score = np.where(lettered, p[np.arange(len(p)), best], 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(names)], pa.array(np.where(lettered, languages[best], UNKNOWN), type=pa.string()),
                 pa.array(score, type=pa.float64())], names=[*names, "lang_pred", "score"])

    schema = ", ".join(f"`{c}` {picked.schema[c].dataType.simpleString()}" for c in names)
    return picked.mapInArrow(predict, f"{schema}, lang_pred string, score double")


def _fold(id_col: str):
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document.  A third of the documents, by
    CRC-32 of the id, is never learned from and shows the held-out accuracy."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    model = fit_language_model(docs.where(_fold("doc_id") != 1))
    return predict_language(docs, model).select("doc_id", (_fold("doc_id") == 1).alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents in a language the model recognises with at least
    ``least_score``, with ``lang`` set to that language; the others are
    dropped.  The model learns from the table's own ``lang``."""
    model = fit_language_model(docs)
    columns = docs.columns
    rest = F.struct(*[c for c in columns if c != "text"])
    judged = predict_language(docs.select("doc_id", "text", rest.alias("_row")), model, keep=("text", "_row"))
    kept = judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score))
    return kept.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col(c if c == "text" else f"_row.`{c}`").alias(c) for c in columns])
