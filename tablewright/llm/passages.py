"""Removal of passages that an earlier document already has.

To find every window of ``W`` words that two documents share, it is enough to
hash shorter anchors at some positions.  With the difference cover {0, 1, 3}
modulo 7, any two positions have a step of at most 6 after which both lie on
the cover, so two equal windows always share an aligned anchor of ``W - 6``
words.  Anchors held by several documents lead to the windows around them,
and those are compared in full.

Documents are dealt into blocks of a few megabytes.  A block sends each of its
keys once, however many copies it holds, so a passage shared by a third of all
documents costs one key a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewright.llm.wordhash import Words, slices
from tablewright.sources.tables import read_table

WINDOW = 13
PERIOD = 7
COVER = np.array([True, True, False, True, False, False, False])
BLOCK_BYTES = 4_000_000  # of text in a block of documents
BUCKET_BYTES = 8_000_000  # of text whose keys are compared in one group
LAST = np.iinfo(np.int64).max  # stands for a NULL id, which comes after all others

KEYS = "bucket int, block int, keys binary, checks binary, ids binary, several binary"
HITS = "block int, keys binary, checks binary, ids binary"


def _ids(table: pa.Table) -> np.ndarray:
    return table["id"].combine_chunks().fill_null(LAST).to_numpy(zero_copy_only=False)


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes from every position on, and the positions on the cover that have
    room for an anchor, in texts long enough for a window."""
    text = words.text_of_word()
    at = words.room(length)
    place = at - words.offsets[text[at]]
    return words.ngrams(length), at[COVER[place % PERIOD] & (words.counts()[text[at]] >= length + PERIOD - 1)]


def _publish(block: int, buckets: int, keys: np.ndarray, checks: np.ndarray, ids: np.ndarray, bare: bool = False) -> pa.Table:
    """Distinct keys of a block, cut into buckets by value, each with its
    lowest id and whether more than one id holds it.  ``bare`` keys travel
    with this mark only."""
    order = np.lexsort((ids, checks, keys))
    keys, checks, ids = keys[order], checks[order], ids[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1]))[:len(keys)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(keys))[:len(first)] - 1
    several, keys, checks, ids = ids[first] != ids[last], keys[first], checks[first], ids[first]
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    part = lambda values: pa.array([values[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary())
    extra = [pa.nulls(len(full), pa.binary())] * 2 if bare else [part(checks), part(ids)]
    return pa.table([pa.array(full, pa.int32()), pa.array([block] * len(full), pa.int32()), part(keys), *extra, part(several)], names=["bucket", "block", "keys", "checks", "ids", "several"])


def _joined(column: pa.ChunkedArray, kind) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(x, dtype=kind) for x in column.to_pylist()]
    return np.concatenate([np.zeros(0, kind), *parts]), np.array([len(p) for p in parts], dtype=np.int64)


def _shared(table: pa.Table) -> pa.Table:
    """Keys of a bucket that several documents hold, back to their blocks with the lowest id."""
    keys, sizes = _joined(table["keys"], np.uint64)
    checks, ids, several = (np.zeros(len(keys), k) if table[c].null_count else _joined(table[c], k)[0]
                            for c, k in (("checks", np.uint32), ("ids", np.int64), ("several", bool)))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((checks, keys))
    a, b = keys[order], checks[order]
    first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
    number = np.diff(np.append(first, len(a)))
    found = (number > 1) | np.logical_or.reduceat(several[order], first)
    lowest = np.repeat(np.minimum.reduceat(ids[order], first), number)
    keep = np.repeat(found, number)
    order, lowest = order[keep], lowest[keep]
    back = np.argsort(rows[order], kind="stable")
    order, lowest = order[back], lowest[back]
    cuts = np.searchsorted(rows[order], np.arange(len(sizes) + 1))
    full = np.flatnonzero(np.diff(cuts))
    part = lambda values: pa.array([values[cuts[r]:cuts[r + 1]].tobytes() for r in full], pa.binary())
    return pa.table([table["block"].combine_chunks().take(pa.array(full)), part(keys[order]), part(checks[order]), part(lowest)],
                    names=["block", "keys", "checks", "ids"])


def _parts(table: pa.Table) -> Iterator[tuple[int, Words]]:
    for row, _, data, bounds in slices(table["text"]):
        yield row, Words(data, bounds)


def drop_shared_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept_text`` of every row.

    A word is removed if a window of ``window`` words (at least 7) that covers
    it also starts in a document with a smaller id.  Kept words are joined by
    one space.  NULL texts have no words.  Rows of equal id do not remove each
    other's words; rows with a NULL id come after all others.  Windows are
    compared by hashes of 96 bits.
    """
    anchor = window - PERIOD + 1
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = total // BLOCK_BYTES + 1, total // BUCKET_BYTES + 1
    dealt = texts.select("id", "text", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))

    def send_anchors(table: pa.Table) -> pa.Table:
        ids, keys, held = _ids(table), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for row, words in _parts(table):
            hashes, at = _anchors(words, anchor)
            keys.append(hashes[at])
            held.append(ids[row + words.text_of_word()[at]])
        keys = np.concatenate(keys)
        return _publish(table["block"][0].as_py(), buckets, keys, np.zeros(len(keys), np.uint32), np.concatenate(held), bare=True)

    def send_windows(table: pa.Table, hits: pa.Table) -> pa.Table:
        shared = np.sort(_joined(hits["keys"], np.uint64)[0])
        ids = _ids(table)
        keys, checks, held = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for row, words in _parts(table):
            if not len(shared):
                break
            hashes, at = _anchors(words, anchor)
            found = hashes[at]
            marked = np.zeros(len(words.hashes) + PERIOD, dtype=np.int64)
            marked[at] = shared[np.minimum(np.searchsorted(shared, found), len(shared) - 1)] == found
            sums = np.append(0, np.cumsum(marked))
            at = words.room(window)
            at = at[sums[at + PERIOD] > sums[at]]  # a shared anchor starts within the window
            keys.append(words.ngrams(window)[at])
            checks.append(words.ngrams(window, seed=1)[at].astype(np.uint32))
            held.append(ids[row + words.text_of_word()[at]])
        return _publish(table["block"][0].as_py() if len(table) else 0, buckets, *map(np.concatenate, (keys, checks, held)))

    def cut(table: pa.Table, hits: pa.Table) -> pa.Table:
        keys, checks, lowest = (_joined(hits[c], k)[0] for c, k in (("keys", np.uint64), ("checks", np.uint32), ("ids", np.int64)))
        order = np.lexsort((checks, keys))
        keys, checks, lowest = keys[order], checks[order], lowest[order]
        ids = _ids(table)
        n_words, n_removed, kept = [], [], []
        for row, words in _parts(table):
            change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            if len(keys):
                at = words.room(window)
                key, check = words.ngrams(window)[at], words.ngrams(window, seed=1)[at].astype(np.uint32)
                place = np.searchsorted(keys, key)
                end = np.searchsorted(keys, key, side="right")
                own = ids[row + words.text_of_word()[at]]
                gone = np.zeros(len(at), dtype=bool)
                while (open_ := place < end).any():  # more than one step only where 64-bit keys collide
                    here = np.minimum(place, len(keys) - 1)
                    gone |= open_ & (checks[here] == check) & (lowest[here] < own)
                    place = place + 1
                np.add.at(change, at[gone], 1)
                np.add.at(change, at[gone] + window, -1)
            keep = np.cumsum(change)[:-1] == 0
            for k, (start, end) in enumerate(zip(words.offsets[:-1], words.offsets[1:], strict=True)):
                found = words.data[words.bounds[k]:words.bounds[k + 1]].tobytes().split()
                rest = keep[start:end]
                n_words.append(len(found))
                n_removed.append(len(found) - int(rest.sum()))
                kept.append(b" ".join(compress(found, rest.tolist()) if n_removed[-1] else found).decode())
        return pa.table([table["id"].combine_chunks(), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                        names=["id", "n_words", "n_removed", "kept_text"])

    by_block = dealt.groupBy("block")
    anchors = by_block.applyInArrow(send_anchors, KEYS).groupBy("bucket").applyInArrow(_shared, HITS)
    windows = by_block.cogroup(anchors.groupBy("block")).applyInArrow(send_windows, KEYS).groupBy("bucket").applyInArrow(_shared, HITS)
    result = by_block.cogroup(windows.groupBy("block")).applyInArrow(cut, "id bigint, n_words bigint, n_removed bigint, kept_text string")
    return result.withColumnRenamed("id", id_col)


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier one, and a digest of the rest."""
    return drop_shared_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
