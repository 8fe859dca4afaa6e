import random
import time

import pytest

from tablewright.llm.toxicity import ToxicityModel, clause_matcher, fit_toxicity, score_toxicity, toxicity_report


@pytest.mark.parametrize(("text", "weight"), [
    ("You are an idiot.", 2.0),
    ("What an idiot.", 1.0),
    ("An idiot, you are.", 2.0),
    ("You are not an idiot.", 0.1),
    ("He said you are an idiot.", 0.3),
    ("I will kill you!", 4.0),
    ("They kill weeds in the garden.", 0.0),
    ("The train will kill time. You wait.", 0.0),
    ("Du bist ein Idiot! Idiot!", 0.0 + 2.0 + 1.0),
    ("", 0.0),
])
def test_grammar_weighs_clauses_by_context(text, weight):
    clauses, _ = clause_matcher(frozenset({"idiot"}))(text)
    assert sum(w for _, _, w in clauses) == pytest.approx(weight)
    assert all(text[start:end].strip() for start, end, _ in clauses)


def test_scores_of_odd_texts(documents):
    rows = score_toxicity(documents([(1, None), (2, ""), (None, "you idiot"), (3, "…"), (3, "…"), (4, "fine words"), (5, "not " * 500_000)]),
                          ToxicityModel()).collect()
    assert len(rows) == 7
    low = {r.score for r in rows if r.id is not None}
    assert len(low) == 1 and next(r.score for r in rows if r.id is None) > low.pop()
    assert score_toxicity(documents([]), ToxicityModel()).count() == 0


def test_learns_unknown_stems_from_labels(spark, documents):
    rng = random.Random(4)
    plain = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(300)]
    def text(toxic):  # the insult and its endings are made up for the test
        words = rng.choices(plain, k=60)
        return " ".join(words + [f"zorgul{e}" for e in rng.sample(["", "o", "ix", "ane"], 2)] if toxic else words) + "."
    rows = [(k, text(k % 5 == 0)) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)] + [(None, 1), (5, None), (0, 1)], "doc_id long, toxic int")
    model = fit_toxicity(documents(rows), labels)
    assert model.stems == {"zorgul"}
    assert all((r.score >= 0.5) == (r.id % 5 == 0) for r in score_toxicity(documents(rows), model).where("id >= 300").collect())
    assert fit_toxicity(documents(rows), labels.where("toxic = 0")) == ToxicityModel()
    assert fit_toxicity(documents([]), labels) == ToxicityModel()


def test_report_finds_toxic_documents_held_out(spark, data_root):
    folder = f"{data_root}/sf0.1"
    report = toxicity_report(spark, folder)
    assert report.dtypes[:4] == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = report.where("held_out").join(labels, "doc_id").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    wrong = [r.predicted for r in rows if r.toxic == 0]
    assert sum(caught) > 0.85 * len(caught) and sum(wrong) < 0.01 * len(wrong)


def test_long_text_takes_linear_time():
    match = clause_matcher(frozenset())
    start = time.perf_counter()
    match("you idiot " * 300_000)
    assert time.perf_counter() - start < 10
