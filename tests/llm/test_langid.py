import random

import numpy as np

from tablewright.llm.langid import BUCKETS, PIECE_BYTES, UNKNOWN, _features, _ngrams, fit_language_model, keep_known_languages, predict_language

# Made-up languages: words drawn from different syllables.
SYLLABLES = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["éa", "oi", "que", "ré"]}


def corpus(spark, n=600):
    rng = random.Random(5)
    word = lambda lang: "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
    rows = [(k, " ".join(word(lang) for _ in range(rng.randint(3, 60))), lang)
            for k in range(n) for lang in [rng.choice(list(SYLLABLES))]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(spark):
    docs = corpus(spark)
    model = fit_language_model(docs.where("doc_id % 3 != 0"))
    judged = predict_language(docs, model, keep=("lang",)).where("doc_id % 3 = 0").collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.97 * len(judged)
    assert all(0 <= r.score <= 1 for r in judged)


def test_rows_without_letters_or_labels(spark, documents):
    model = fit_language_model(corpus(spark))
    rows = predict_language(documents([(1, None), (2, ""), (3, "12 34 _"), (4, "karo"), (4, "karo"), (5, "é"), (6, "k"), (7, "½ ² ① Ⅷ")]), model).collect()
    assert [r.lang_pred == UNKNOWN for r in rows] == [True, True, True, False, False, False, False, True]
    nothing = fit_language_model(documents([(1, "karo")], lang=None))
    assert [r.lang_pred for r in predict_language(documents([(1, "karo")]), nothing).collect()] == [UNKNOWN]
    assert predict_language(documents([]), model).count() == 0


def test_filter_keeps_columns_and_drops_texts_without_language(spark):
    docs = corpus(spark).selectExpr("*", "1 extra")
    odd = docs.limit(1).selectExpr("-1L doc_id", "'12 34' text", "lang", "extra")
    kept = keep_known_languages(docs.unionByName(odd))
    assert kept.columns == docs.columns
    assert kept.where("doc_id = -1").count() == 0 and kept.count() >= 0.97 * docs.count()


def test_whole_texts_and_all_languages_are_learned(spark):
    # every text starts alike; only its end tells the language
    rows = [(k, "12345 " * 500 + SYLLABLES[lang][k % 4] * 80, lang) for k in range(240) for lang in [list(SYLLABLES)[k % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = predict_language(docs, fit_language_model(docs), keep=("lang",)).collect()
    assert all(r.lang == r.lang_pred for r in judged)
    many = spark.range(300).selectExpr("id doc_id", "concat('text', id) text", "concat('l', id) lang")
    assert len(fit_language_model(many, most_rows=100).languages) == 300


def test_long_texts_are_counted_in_pieces():
    data = np.random.default_rng(1).integers(97, 123, PIECE_BYTES + 12345).astype(np.uint8)
    expected = sum(np.bincount(b[ok], minlength=BUCKETS) for b, ok in _ngrams(data, np.array([0, len(data)])))
    buckets, tf = _features(data.tobytes().decode())
    assert (buckets == np.flatnonzero(expected)).all() and np.allclose(tf * len(data), expected[buckets])
