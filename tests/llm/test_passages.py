import random

import pytest

from tablewright.llm import passages


def brute(docs, window):
    seen, out = {}, {}
    for key in sorted(docs):
        words = (docs[key] or "").split(" ") if docs[key] else []
        grams = [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
        gone = {i + k for i, g in enumerate(grams) if g in seen for k in range(window)}
        out[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
        seen.update(dict.fromkeys(grams))
    return out


@pytest.mark.parametrize("window", [7, 13])
def test_matches_brute_force(documents, monkeypatch, window):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 5000)
    rng = random.Random(window)
    phrases = [[rng.choice(["é", "b", "cc", "d"]) + str(rng.randrange(9)) for _ in range(rng.randint(5, 40))] for _ in range(25)]
    docs = {k: " ".join(w for _ in range(rng.randint(1, 5)) for w in rng.choice(phrases) + [str(rng.random())] * rng.randint(0, 1)) for k in range(120)}
    docs |= {300: None, 301: "", 302: docs[3], 303: "lone " * 3000 + "end", 304: "lone " * 20 + "end"}
    rows = passages.drop_shared_passages(documents(docs.items()), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == brute(docs, window)


def test_odd_rows(documents):
    text = " ".join(map(str, range(20)))
    rows = passages.drop_shared_passages(documents([(5, text), (5, text), (None, text), (None, "a\tb\n c"), (7, "x " + text)])).collect()
    assert sorted((r.doc_id or 99, r.n_removed, r.kept_text) for r in rows) == [
        (5, 0, text), (5, 0, text), (7, 20, "x"), (99, 0, "a b c"), (99, 20, "")]
    assert passages.drop_shared_passages(documents([])).count() == 0
