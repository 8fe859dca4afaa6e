import random
import re
from collections import Counter

from tablewright.llm.quality import BUCKETS, fit_ratio, judge_quality


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_match_brute_force(documents):
    rng = random.Random(6)
    texts = {k: "".join(rng.choice(["é", "b#", "cc", "d|", "x" + str(rng.randrange(99))]) + rng.choice([" ", "  ", "\n", "\t", "\n\n"])
                        for _ in range(rng.choice([0, 2, 3, 40, 400]))) for k in range(60)} | {90: None, 91: "", 92: "a a a a", 93: "z " * 60}
    rows = judge_quality(documents(texts.items()), [0.0] * BUCKETS).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows} == {
        k: brute(t) for k, t in texts.items()}


def test_texts_unlike_the_trusted_ones_are_dropped(documents):
    rng = random.Random(7)
    text = lambda words: " ".join(rng.choices(words, k=200))
    good, bad = [f"good{k}" for k in range(20)], [f"junk{k}" for k in range(20)]
    docs = documents([(k, text(bad if k % 5 == 0 else good)) for k in range(200)])
    trusted = docs.where("doc_id % 5 = 1").select("doc_id")
    rows = judge_quality(docs, fit_ratio(docs, trusted)).collect()
    assert all(r.kept == (r.doc_id % 5 != 0) for r in rows)
    assert judge_quality(documents([]), fit_ratio(documents([]), trusted.limit(0))).count() == 0
