"""The credentials in these tests are made up."""

from tablewright.llm.secrets import entropy_spans, scan_secrets


def spans(docs):
    return {r[0]: [(s["kind"], s["start"], s["end"]) for s in r[1]] for r in scan_secrets(docs).collect()}


def test_patterns_keep_what_follows_a_short_match(documents):
    texts = [(0, "é password: token: abcdefgh"), (1, "API_KEY='abcd1234'"), (2, "AKIA" + "B" * 12), (3, "AKIA" + "B" * 11),
             (4, "f" * 32), (5, "f" * 31), (6, None), (7, ""), (8, "paſsword=abcdefgh")]
    found = spans(documents(texts))
    assert found == {0: [], 1: [("assign", 0, 17)], 2: [("access", 0, 16)], 3: [], 4: [("hex", 0, 32)], 5: [], 6: [], 7: [], 8: []}


def test_entropy_finds_random_strings_and_allows_known_forms(documents):
    found = spans(documents([
        (0, "see q7Rt2LxP9vKz4NwB8yHd1Mc6 there"), (1, "internationalisationandlocalisation"),
        (2, "123e4567-e89b-12d3-a456-426614174000"), (3, "usr/local/share/python3/site-packages"),
        (4, "q7Rt2LxP9vKz4NwB8yHdEXAMPLE")]))
    assert found[0] == [("entropy", 4, 28)]
    assert not any(found[k] for k in (1, 2, 3, 4))


def test_entropy_window_matches_direct_count():
    import math
    import random
    text = "".join(random.Random(3).choices("abcdef0123456789", k=200))
    direct = set()
    for i in range(len(text) - 19):
        part = text[i:i + 20]
        if -sum(part.count(c) / 20 * math.log2(part.count(c) / 20) for c in set(part)) >= 3.3:
            direct |= set(range(i, i + 20))
    assert {k for a, b in entropy_spans(text, 3.3) for k in range(a, b)} == direct


def test_empty_table(documents):
    assert spans(documents([])) == {}
