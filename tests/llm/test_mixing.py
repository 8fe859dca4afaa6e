import pytest
from pyspark.sql import functions as F

from tablewright.llm.mixing import fit_factors, keep_probabilities, mix_documents, mixture


def test_fitted_shares_match_all_targets():
    mass = {(a, b): n for (a, b), n in zip([(x, y) for x in "pqr" for y in "uv"], [5, 80, 30, 9, 1, 60])}
    goals = [{"p": 0.2, "q": 0.3, "r": 0.5}, {"u": 0.4, "v": 0.6}]
    factors = fit_factors(mass, goals)
    total = sum(mass.values())
    for k, goal in enumerate(goals):
        for value, share in goal.items():
            assert sum(n * factors[c] for c, n in mass.items() if c[k] == value) / total == pytest.approx(share, abs=1e-4)


def test_hot_source_is_cut_to_the_cap(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("one two "), 20).alias("text"), F.when(F.col("id") % 7 == 0, "de").otherwise("en").alias("lang"),
        F.when(F.col("id") % 5 < 3, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 50)).alias("source"), F.lit(1).alias("_n"))
    kept = mix_documents(docs, languages={"en": 0.5, "de": 0.5}, topics={"other": 1.0}, source_cap=0.2, kept_share=0.1)
    assert kept.columns == [*docs.columns, "keep_probability"]
    shares = kept.agg(F.avg((F.col("source") == "hot").cast("int")), F.avg((F.col("lang") == "de").cast("int")), F.max("keep_probability")).first()
    assert shares[0] == pytest.approx(0.2, abs=0.03) and shares[1] == pytest.approx(0.5, abs=0.03) and shares[2] <= 1
    assert kept.count() == pytest.approx(0.1 * 20_000, rel=0.08)


def test_odd_rows(documents):
    assert mix_documents(documents([])).count() == 0
    odd = documents([(1, None), (None, ""), (2, "text"), (2, "text")], lang=None)
    assert mix_documents(odd, source_cap=1.0, kept_share=1.0, topics={"other": 1.0}).count() == 4


def test_scarce_classes_are_kept_whole():
    mass = {("a",): 1.0, ("b",): 99.0}
    chances = keep_probabilities(mass, fit_factors(mass, [{"a": 0.5, "b": 0.5}]), 0.6)
    assert chances == {("a",): 1.0, ("b",): pytest.approx(59 / 99)}


def test_skewed_tables_meet_the_targets(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
        F.when(F.col("id") % 100 < 90, "en").when(F.col("id") % 100 < 99, "de").otherwise(F.when(F.col("id") < 300, "fr").otherwise("de")).alias("lang"),
        F.when(F.col("id") % 7 < 4, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 50)).alias("source"))
    mixed = mixture(docs, languages={"en": 0.6, "de": 0.395, "fr": 0.005}, topics={"other": 1.0})
    assert {(d, c) for d, c, _, _ in mixed.shares} == {("source", "hot"), ("source", "other"), ("lang", "en"), ("lang", "de"), ("lang", "fr"), ("topic", "other")}
    assert all(reached == pytest.approx(target, abs=0.0101) for _, _, target, reached in mixed.shares)
    shares = mixed.documents.agg(F.avg((F.col("source") == "hot").cast("int")), F.avg((F.col("lang") == "en").cast("int")), F.count("*")).first()
    assert shares[0] == pytest.approx(0.2, abs=0.04) and shares[1] == pytest.approx(0.6, abs=0.04)
    assert shares[2] > 1500  # the three French documents do not set the scale


def test_a_scarce_topic_stays_whole_and_shrinks_nothing(spark):
    text = F.when(F.col("id") % 1000 == 1, "licensed text").when(F.col("id") % 3 == 0, "a@b.org one").otherwise("one two")
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.when(F.col("id") % 10 < 7, "en").otherwise("de").alias("lang"),
                                      F.concat(F.lit("s"), F.col("id") % 50).alias("source"))
    mixed = mixture(docs, languages={"en": 0.6, "de": 0.4}, topics={"legal": 0.05, "contact": 0.3, "other": 0.65})
    shares = {(d, c): (target, reached) for d, c, target, reached in mixed.shares}
    assert all(abs(target - reached) <= 0.01 for (d, _), (target, reached) in shares.items() if d != "topic")
    assert shares["topic", "legal"][1] < 0.005  # the shortfall is reported
    assert shares["topic", "contact"][1] / shares["topic", "other"][1] == pytest.approx(0.3 / 0.65, rel=0.05)
    assert mixed.documents.where("text like 'licensed%'").count() == 20 and mixed.documents.count() > 14_000
