import random

import pytest

from tablewright.llm.neardup import near_duplicate_groups


def brute(docs, n, percent):
    sets = {}
    for key, text in docs.items():
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    group = {k: k for k in docs}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k
    keys = sorted(docs)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {k: (len(sets[k]), root(k)) for k in docs}


@pytest.mark.parametrize("n, percent, tile", [(4, 85, 2000), (5, 80, 7), (1, 70, 2000)])
def test_matches_brute_force(documents, n, percent, tile):
    rng = random.Random(n)
    texts = []
    for size in (3, 5, 8, 12, 15, 40, 90, 300, 600):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        for _ in range(22):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 25))):
                copy[rng.randrange(len(copy))] = f"E{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = dict(enumerate(texts)) | {900: None, 901: "", 902: " \n", 903: texts[0].upper(), 904: texts[5], 905: "one"}
    rows = near_duplicate_groups(documents(docs.items()), n, percent, tile_rows=tile).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute(docs, n, percent)


def test_odd_rows(documents):
    rows = near_duplicate_groups(documents([(3, "a b c"), (3, "a b c"), (None, "a b c"), (4, "A b c"), (None, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 0), (3, 3), (3, 3), (4, 3)]
    assert near_duplicate_groups(documents([])).count() == 0
