import hashlib

from tablewright.llm.fingerprints import compare_with_edits, fingerprint_documents, likeness, order_minhash


def test_order_matters_and_equal_texts_agree():
    a = " ".join(f"word{k}" for k in range(200))
    words = a.split()
    swapped = " ".join(words[100:] + words[:100])
    assert likeness(order_minhash(a), order_minhash(a)) == 1
    assert likeness(order_minhash(a), order_minhash(a + " end")) > 0.8
    assert likeness(order_minhash(a), order_minhash(swapped)) < 0.8
    assert likeness(order_minhash(a), order_minhash("something else entirely, with no shared part")) < 0.2


def test_every_text_is_paired_with_the_next(documents):
    texts = {k * 7: "".join(chr(97 + (k * 5 + j * j) % 26) for j in range(k * 3)) + "é" for k in range(60)} | {500: None, 501: ""}
    rows = {r[0]: r for r in compare_with_edits(documents(texts.items()).repartition(5)).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(rows) == sorted(texts)
    for key, after in zip(order, order[1:] + order[:1]):
        text, other = texts[key] or "", texts[after] or ""
        edited = text[:len(text) - len(text) // 3] + other[:len(text) // 3]
        row = rows[key]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_next == likeness(order_minhash(text), order_minhash(other))
        assert row.near_edited == likeness(order_minhash(text), order_minhash(edited))


def test_odd_rows(documents):
    rows = compare_with_edits(documents([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None), (2, "x" * 700_000)])).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_chars) for r in rows) == [
        (False, 1, 1), (False, 1, 1), (False, 1, 1), (False, 2, 700_000), (True, 0, 0), (True, 0, 1)]
    assert [r.near_next for r in compare_with_edits(documents([(1, "only one")])).collect()] == [1.0]
    assert compare_with_edits(documents([])).count() == 0
    assert fingerprint_documents(documents([(1, None), (2, "")])).select("fingerprint").distinct().count() == 1
