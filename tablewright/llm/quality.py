"""Quality rules and a log-likelihood ratio against trusted text.

Each document gets plain counts (words, symbols, repeated lines and phrases)
and a score: the mean log-likelihood ratio of its words and word pairs under
two multinomials over hashed buckets, one of a trusted set and one of the
whole corpus.  Everything is a DataFrame expression; the corpus is never
shuffled, only its bucket counts are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablewright.functions.hashing import key_hash
from tablewright.sources.tables import read_table

BUCKETS = 10_000
TRUSTED_ROWS = 20_000  # most trusted documents that the target model learns from
LEAST_SCORE = -0.03  # nats per n-gram; trusted text lies around 0
SYMBOLS = "#*$%&|<>"
GAPS = "[ \\x09-\\x0D]+"


def word_array(text: Column) -> Column:
    """Runs of characters other than space and the controls 9 to 13."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS), "")


def with_word_hashes(docs: DataFrame, text_col: str) -> DataFrame:
    """Adds ``_words``, hashed words, and ``_pairs``, hashed neighbours."""
    hashed = docs.withColumn("_words", F.transform(word_array(F.col(text_col)), lambda w: F.xxhash64(w)))
    less = F.greatest(F.size("_words") - 1, F.lit(0))
    return hashed.withColumn("_pairs", F.zip_with(
        F.slice("_words", F.lit(1), less), F.slice("_words", F.lit(2), less), lambda a, b: F.xxhash64(a, b)))


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: how many words lie in a window of three that
    occurs twice or more in the text.

    Texts without a repeated window, the common case, cost one distinct; only
    the others are sorted to find the places of the repeats.  Each step is a
    select of its own, so that no array is computed twice.
    """
    less = F.greatest(F.size("_words") - 2, F.lit(0))
    windows = F.zip_with(F.slice("_pairs", F.lit(1), less), F.slice("_words", F.lit(3), less), lambda a, b: F.xxhash64(a, b))
    repeats = rows.withColumn("_windows", windows).withColumn(
        "_windows", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.col("_windows")))
    ranked = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_ = repeats.withColumn("_ranked", ranked).withColumn("_hashes", F.col("_ranked.h")).withColumn("_places", F.col("_ranked.i"))
    # equal to the one before or after it, in sorted order
    same = F.filter(F.zip_with("_places", F.zip_with(
        F.col("_hashes"), F.slice("_hashes", F.lit(2), F.size("_hashes")), lambda a, b: F.coalesce(a == b, F.lit(False))),
        lambda place, twin: F.when(twin, place)), lambda place: place.isNotNull())
    later = F.filter(F.zip_with(F.slice("_places", F.lit(2), F.size("_places")), F.zip_with(
        F.col("_hashes"), F.slice("_hashes", F.lit(2), F.size("_hashes")), lambda a, b: F.coalesce(a == b, F.lit(False))),
        lambda place, twin: F.when(twin, place)), lambda place: place.isNotNull())
    covered = F.array_distinct(F.flatten(F.transform(F.concat(same, later), lambda p: F.array(p, p + 1, p + 2))))
    return sorted_.withColumn("n_repeat_words", F.coalesce(F.when(F.col("_places").isNotNull(), F.size(covered)), F.lit(0)).cast("long"))


def fit_ratio(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              most_trusted: int = TRUSTED_ROWS) -> list[float]:
    """Log-likelihood ratio, trusted to corpus, of each bucket.

    ``trusted`` holds ids in ``id_col``.  The corpus model counts every
    document; the trusted one at most ``most_trusted``, drawn by a hash of
    the id, which also bounds the ids that are broadcast.  Without trusted
    documents all ratios are 0.
    """
    drawn = trusted.select(F.col(id_col).alias("_id")).where("_id is not null").distinct().orderBy(
        key_hash(11, "_id"), "_id").limit(most_trusted).withColumn("_trusted", F.lit(1))
    texts = docs.select(F.col(id_col).alias("_key"), F.col(text_col).alias("_text"))
    marked = texts.join(F.broadcast(drawn), F.col("_key") == F.col("_id"), "left").select("_text", "_trusted")
    grams = with_word_hashes(marked, "_text").select("_trusted", F.explode(F.concat("_words", "_pairs")).alias("_gram"))
    counts = grams.groupBy(F.pmod("_gram", F.lit(BUCKETS)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("corpus"), F.count("_trusted").alias("trusted")).collect()
    corpus, target = [1] * BUCKETS, [0] * BUCKETS
    for row in counts:
        corpus[row["bucket"]] += row["corpus"]
        target[row["bucket"]] = row["trusted"]
    all_corpus, all_target = sum(corpus), sum(target)
    # the corpus is the prior of the trusted model, so few trusted documents bias no score
    return [math.log((t * all_corpus / c + BUCKETS) / (all_target + BUCKETS)) for t, c in zip(target, corpus, strict=True)]


def judge_quality(docs: DataFrame, ratio: list[float], id_col: str = "doc_id", text_col: str = "text",
                  least_score: float = LEAST_SCORE) -> DataFrame:
    """Counts, ``score`` and ``kept`` for every row.

    A text fails the rules with under 50 words or more than half of them in
    repeated windows of three; otherwise ``kept`` tells whether its score
    reaches ``least_score``.  NULL and empty texts have no words and score 0.
    NULL ids and repeated rows stay as they are; other columns are ignored.
    """
    text = F.coalesce("_text", F.lit(""))
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratio)), ",").cast("array<double>")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\x09-\\x0D]"))
    rows = with_repeated_words(with_word_hashes(docs.select(F.col(id_col), F.col(text_col).alias("_text")), "_text"))
    grams = F.size("_words") + F.size("_pairs")
    total = F.aggregate(F.concat("_words", "_pairs"), F.lit(0.0),
                        lambda sum_, gram: sum_ + F.get(table, F.pmod(gram, F.lit(len(ratio))).cast("int")))
    counted = rows.select(
        id_col, F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.get(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        (total / F.greatest(grams, F.lit(1))).alias("score"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every document; those labelled as good are the trusted set."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    trusted = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).where("quality = 1")
    return judge_quality(docs, fit_ratio(docs, trusted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
