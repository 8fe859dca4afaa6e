import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewright.llm.packing import PackingPlan, pack_documents, tokenized_pieces


def filled(places):
    """Sequences as lists of (offset, length), after checking that every rank has one place."""
    sequences, ranks = defaultdict(list), defaultdict(list)
    for length, first, end, sequence, offset in places:
        ranks[length] += range(first, end)
        for k in range(end - first):
            sequences[sequence + k].append((offset, length))
    assert all(sorted(r) == list(range(len(r))) for r in ranks.values())
    return sequences, {length: len(r) for length, r in ranks.items()}


@pytest.mark.parametrize("seed", range(40))
def test_plan_places_every_piece_once_without_gaps(seed):
    rng = random.Random(seed)
    capacity = rng.choice([5, 20, 64])
    counts = {rng.randint(1, capacity): rng.randint(1, 30) for _ in range(9)}
    plan = PackingPlan(dict(counts), capacity)
    sequences, placed = filled(plan.places)
    assert placed == counts and sorted(sequences) == list(range(plan.sequences))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity


def test_plan_is_close_to_the_least_number():
    rng = random.Random(2)
    counts = defaultdict(int)
    for _ in range(50_000):
        counts[min(2048, int(rng.lognormvariate(6, 1)) + 1)] += 1
    least = -(-sum(k * n for k, n in counts.items()) // 2048)
    assert PackingPlan(counts, 2048).sequences <= 1.002 * least + 1


def test_documents_are_rebuilt_from_their_pieces(documents):
    rng = random.Random(4)
    texts = {k: " ".join(rng.choices(["größe", "the", "x1", "\n", "don't", "#"], k=rng.choice([0, 3, 50, 900]))) for k in range(40)}
    texts |= {90: None, 91: "", 92: "word " * 5000, 93: "a<|endoftext|>b", 94: "x" * 9000}
    rows = pack_documents(documents([*texts.items(), (1, texts[1])])).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r.doc_id].append((r.start, r.piece, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        pieces = sorted(set(found[key]))
        assert sum(p[2] for p in pieces) == len(ids) and all(p[2] == 2048 for p in pieces[1:])
        for number, (start, piece, length, crc) in enumerate(pieces):
            assert piece == number and crc == zlib.crc32(ids[start:start + length].tobytes())
    assert len(found[1]) == 2 * len(set(found[1]))
    for pieces in sequences.values():
        pieces.sort()
        assert all(a[0] + a[1] == b[0] for a, b in zip(pieces, pieces[1:])) and pieces[0][0] == 0 and sum(pieces[-1]) <= 2048
    assert pack_documents(documents([])).count() == 0


def test_long_white_space_gives_the_same_ids(documents):
    folder = os.environ["TOKENIZER_DIR"]
    space = " " * 60_001
    texts = ["a" + space, space + "b", "a" + space + "b c", "a\n" + space + "\n\tb", "x" + " \n" * 40_000 + "7", space + "\x1c" + space + "!"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = tokenized_pieces(documents(enumerate(texts)), os.path.join(folder, "byte_bpe_50k.tiktoken"), most=10 ** 6).collect()
    crc = lambda text: zlib.crc32(np.array(exact.encode(text, add_special_tokens=False).ids + [0], dtype="<u4").tobytes())
    assert {r.doc_id: r.ids_crc32 for r in pieces} == {k: crc(text) for k, text in enumerate(texts)}
    huge = tokenized_pieces(documents([(1, "a" + " " * 2_000_000 + "b")]), os.path.join(folder, "byte_bpe_50k.tiktoken"))
    assert huge.count() >= 1
