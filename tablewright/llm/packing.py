"""Packing of tokenised documents into training sequences of fixed length.

Only the number of pieces of each length matters for the plan, and there are
at most as many lengths as tokens in a sequence.  So the plan is made from a
histogram: dominance reduction first fixes the sets that no other choice can
beat, best fit packs what remains, and every decision covers all pieces of a
length at once.  Spark then numbers the pieces of each length and looks up
their places.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablewright.llm.storage import written
from tablewright.sources.tables import read_table

SEQUENCE_TOKENS = 2048
TOKENIZER = "byte_bpe_50k.tiktoken"  # the byte-level vocabulary as ranks, which are the ids
END_OF_TEXT = {"<|endoftext|>": 50256}
# how this vocabulary splits a text before merging bytes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs of white space exceed what the pattern may backtrack.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{50000,}")
RANK_ROWS = 1_000  # pieces of one length that are numbered together


def token_ids(tokenizer, text: str) -> np.ndarray:
    """Ids of a text.  A long run of white space is one piece, as by ``SPLIT``,
    without its last character if a word follows."""
    parts, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [tokenizer.encode_to_numpy(text[start:run.start()], allowed_special="all"),
                  np.array(tokenizer._encode_single_piece(text[run.start():end]), dtype=np.uint32)]
        start = end
    return np.concatenate([*parts, tokenizer.encode_to_numpy(text[start:], allowed_special="all")])


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token pieces of each row: ``id_col``, ``piece``, ``start``, ``length``
    and ``ids_crc32``, the checksum of the ids as little-endian 32-bit values.

    A document is its token ids and an end mark, id 0; NULL counts as empty.
    One of more than ``most`` ids is cut so that only the first piece is
    shorter than that.  NULL ids and repeated rows stay as they are.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        with open(tokenizer_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokenizer = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows, out = [], []
                for k, text in enumerate(part.column(1)):
                    ids = np.append(token_ids(tokenizer, text.as_py() or ""), 0).astype("<u4")
                    starts = [0, *range(len(ids) % most or most, len(ids), most)]
                    for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                        rows.append(k)
                        out.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                columns = zip(*out, strict=True) if out else [()] * 4
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), *[pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)]],
                    names=[id_col, "piece", "start", "length", "ids_crc32"])

    picked = docs.select(id_col, text_col)
    kind = picked.schema[id_col].dataType.simpleString()
    return picked.mapInArrow(cut, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


class PackingPlan:
    """Places for all pieces of each length.

    ``places`` lists (length, first rank, end rank, first sequence, offset):
    the piece of rank ``r`` goes to sequence ``first sequence + r - first
    rank`` at that offset.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.places: list[tuple[int, int, int, int, int]] = []
        self._left = {length: n for length, n in counts.items() if n}
        self._taken = dict.fromkeys(self._left, 0)
        self._sizes = sorted(self._left)
        self._open: dict[int, list[tuple[int, int]]] = {}  # room: runs of (first sequence, number)
        self._rooms: list[int] = []
        self._reduce()
        for length in reversed(list(self._sizes)):
            self._best_fit(length)

    def _put(self, length: int, number: int, sequence: int, offset: int) -> None:
        rank = self._taken[length]
        self.places.append((length, rank, rank + number, sequence, offset))
        self._taken[length] += number
        self._left[length] -= number
        if not self._left[length]:
            del self._sizes[bisect_left(self._sizes, length)]

    def _fix(self, number: int, *lengths: int) -> None:
        offset = 0
        for length in lengths:
            self._put(length, number, self.sequences, offset)
            offset += length
        self.sequences += number

    def _reduce(self) -> None:
        """Fix every set that dominates all others with the same longest piece.

        That holds for a piece that nothing fits beside, for a pair that fills
        its sequence, and for the longest partner where no two pieces fit.
        """
        for length in reversed(list(self._sizes)):
            while self._left[length]:
                room = self.capacity - length
                least = self._sizes[0]
                if least == length and self._left[length] == 1 or least > room:
                    self._fix(self._left[length] if least > room else 1, length)
                    continue
                partner = self._sizes[bisect_left(self._sizes, room + 1) - 1]
                second = least if self._left[least] > 1 or len(self._sizes) == 1 else self._sizes[1]
                if partner != room and least + second <= room:
                    break  # sets of three and more compete: left to best fit
                if partner == length:
                    if self._left[length] < 2:
                        break
                    half = self._left[length] // 2
                    self._fix(half, length)
                    self.sequences -= half
                    self._put(length, half, self.sequences, length)
                    self.sequences += half
                    continue
                # the condition must keep holding, so the smallest pieces are not used up unseen
                number = min(self._left[length], self._left[partner])
                if partner != room and partner == least and number > 1:
                    number -= 1
                self._fix(number, length, partner)

    def _add_room(self, room: int, sequence: int, number: int) -> None:
        if room and number:
            if room not in self._open:
                insort(self._rooms, room)
            self._open.setdefault(room, []).append((sequence, number))

    def _best_fit(self, length: int) -> None:
        """Fullest sequence that still fits, longest pieces first."""
        while self._left[length]:
            at = bisect_left(self._rooms, length)
            if at < len(self._rooms):
                room = self._rooms[at]
                sequence, number = self._open[room].pop()
                if not self._open[room]:
                    del self._open[room], self._rooms[at]
            else:
                room, sequence, number = self.capacity, self.sequences, None
            each = min(room // length, self._left[length])
            used = self._left[length] // each if number is None else min(number, self._left[length] // each)
            if number is None:
                self.sequences += used
            else:
                self._add_room(room, sequence + used, number - used)
            for k in range(each):
                self._put(length, used, sequence, self.capacity - room + k * length)
            self._add_room(room - each * length, sequence, used)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to
    ``capacity``; sequences are filled from 0 without gaps.

    ``pieces`` is read twice and should be a written table.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = PackingPlan(counts, capacity)
    # number the pieces of each length: a hash splits them into groups, whose sizes give each group's first rank
    groups = -(-max(counts.values(), default=1) // RANK_ROWS)
    keys = [c for c in pieces.columns if c != "length"]
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("length").orderBy("_group")) - F.col("_size")
    starts = sizes.select("length", "_group", before.alias("_start"))
    ranked = dealt.withColumn("_in_group", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*keys))).join(
        starts, ["length", "_group"]).withColumn("_rank", F.col("_start") + F.col("_in_group") - 1)
    places = spark.createDataFrame(plan.places, "_length long, _from long, _to long, _sequence long, offset long")
    # a few places for each length, so their number is bounded by the capacity
    found = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return ranked.join(F.broadcast(places), found).select(
        *pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack a documents table; see ``tokenized_pieces``."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(written(tokenized_pieces(docs, file), "pieces"))


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
