"""Exact near-duplicate groups by Jaccard similarity of word n-grams.

Two sets that are similar enough differ in at most ``d`` n-grams.  If all
possible n-grams are hashed into more than ``d`` segments, one segment has the
same members in both.  So each set is listed under the hash of its members in
every segment, with a number of segments that fits its size band.  Tiny sets,
where ``d`` is 1, are listed whole and with each one member left out instead,
which costs less than segments with nearly nothing in them.  Spare segments
make up for empty ones, which would match by chance.

Sets that meet under a hash are compared by a short MinHash sketch, to part
those that share only a common passage.  What remains is grouped, and within a
group similarities are computed exactly.  Equal sets are compared once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.storage import written
from tablewright.llm.wordhash import Words, mix, slices
from tablewright.sources.tables import read_table

SKETCH = 24  # one-byte MinHash values, in three long columns
LEAST_EQUAL = 7  # sets of similarity 0.8 agree in fewer with a chance below 1e-8
TILE_ROWS = 2_000  # sets of one group that are compared in one task
_FACTORS = (mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
SKETCH_COLUMNS = ["s0", "s1", "s2"]


def size_bands(percent: int, most: int) -> list[tuple[int, int]]:
    """(largest size, most differing members) of each band up to size ``most``."""
    differ = lambda top: 2 * top * (100 - percent) // (100 + percent)
    tops = [max(t for t in range(1, 200) if differ(t) == d) for d in (0, 1)]
    while tops[-1] < most:
        tops.append(max(tops[-1] + 1, tops[-1] * 5 // 4))
    return [(top, differ(top)) for top in tops]


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of the texts, sorted by text; the text of each;
    and the size of each text's set.  A text of fewer words is one n-gram."""
    counts, text = words.counts(), words.text_of_word()
    at = words.room(n)
    hashes, own = words.ngrams(n)[at], text[at]
    for short in range(1, n):
        start = words.offsets[:-1][counts == short]
        if len(start):
            hashes = np.append(hashes, words.ngrams(short, seed=short)[start])
            own = np.append(own, np.flatnonzero(counts == short))
    order = np.lexsort((hashes, own))
    hashes, own = hashes[order], own[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1]))[:len(hashes)]
    hashes, own = hashes[new], own[new]
    return hashes, own, np.bincount(own, minlength=len(counts))


def _set_hash(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return mix(np.add.reduceat(mix(hashes), starts)) if len(starts) else np.zeros(0, np.uint64)


def _group_sums(at: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of the members in each of ``size`` groups, whatever their order."""
    low = np.bincount(at, (hashes & np.uint64(0xFFFFFFFF)).astype(np.float64), size).astype(np.uint64)
    high = np.bincount(at, (hashes >> np.uint64(32)).astype(np.float64), size).astype(np.uint64)
    return mix(low) + mix(high * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))


def signatures(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys under which each set is listed, with the number of the set.

    ``hashes`` holds the non-empty sets one after another.  A set is listed in
    its own band and in those of larger partners; any two similar sets share a
    key in the band of the larger.
    """
    bands = size_bands(percent, int(sizes.max(initial=1)) * 100 // percent + 1)
    tops = np.array([top for top, _ in bands])
    first = np.searchsorted(tops, sizes)
    last = np.searchsorted(tops, sizes * 100 // percent)
    member_of = np.repeat(np.arange(len(sizes)), sizes)
    scrambled = mix(hashes)
    for step in range(int((last - first).max(initial=-1)) + 1):
        band = first + step
        differ = np.array([d for _, d in bands])[np.minimum(band, len(bands) - 1)]
        here = band <= last
        tag = mix((band.astype(np.uint64) << np.uint64(32)) + np.uint64(7))
        # whole sets, and for one difference each set with one member left out
        whole = np.flatnonzero(here & (differ <= 1))
        if len(whole):
            chosen = here[member_of] & (differ[member_of] <= 1)
            own = member_of[chosen]
            sums = np.zeros(len(sizes), np.uint64)
            np.add.at(sums, own, scrambled[chosen])
            yield mix(sums[whole]) ^ tag[whole], whole
            less = differ[own] == 1
            own = own[less]
            yield mix(sums[own] - scrambled[chosen][less]) ^ tag[own], own
        split = np.flatnonzero(here & (differ > 1))
        if len(split):
            spare = 3 + differ // 25
            parts = np.where(here & (differ > 1), differ + 1 + spare, 0)
            base = np.cumsum(parts) - parts
            chosen = parts[member_of] > 0
            own, value = member_of[chosen], scrambled[chosen]
            segment = ((value >> np.uint64(40)) % parts[own].astype(np.uint64)).astype(np.int64)
            total = int(parts.sum())
            at = base[own] + segment
            filled = np.bincount(at, minlength=total) > 0
            holder = np.repeat(np.arange(len(sizes)), parts)
            number = np.arange(total) - base[holder]
            keys = _group_sums(at, value, total) ^ mix(tag[holder] + number.astype(np.uint64))
            # as long as the spare segments outnumber the empty ones, a full one matches too
            empty = np.bincount(holder[~filled], minlength=len(sizes))
            keep = filled | (empty > spare)[holder]
            yield keys[keep], holder[keep]


def _sketches(hashes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    value = (mix(hashes) >> np.uint64(32)).astype(np.uint32)
    columns = []
    for first in range(0, SKETCH, 8):
        packed = np.zeros(len(starts), np.uint64)
        for factor in _FACTORS[first:first + 8]:
            least = np.minimum.reduceat(value * factor, starts) if len(starts) else np.zeros(0, np.uint32)
            packed = (packed << np.uint64(8)) | (mix(least.astype(np.uint64)) & np.uint64(255))
        columns.append(packed.view(np.int64))
    return columns


def _local_components(neighbours, size: int) -> np.ndarray:
    """Lowest connected number for 0 to ``size``; ``neighbours(k)`` is a mask."""
    label = np.full(size, -1)
    for root in range(size):
        if label[root] < 0:
            label[root] = root
            stack = [root]
            while stack:
                near = np.flatnonzero(neighbours(stack.pop()) & (label < 0))
                label[near] = root
                stack += near.tolist()
    return label


def _with_tiles(rows: DataFrame, key: str, size: str, member: str, tile_rows: int) -> DataFrame:
    """Adds ``tile``: groups of more than ``tile_rows`` rows are cut into parts
    and each pair of parts is a tile, so that no task holds a whole group."""
    parts = F.ceil(F.col(size) / tile_rows)
    own = F.pmod(F.xxhash64(member), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    return rows.withColumn("_own", own).withColumn("_other", other).withColumn(
        "tile", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_own", "_other")


def _meeting_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (tile, node, sketch) sorted by tile; links nodes of a tile with similar sketches."""
    def links(rows: pa.Table) -> pa.RecordBatch:
        tile, node = rows["tile"].to_numpy(), rows["node"].to_numpy()
        sketch = np.stack([rows[c].to_numpy() for c in SKETCH_COLUMNS], axis=1).view(np.uint8)
        first = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
        number = np.diff(np.append(first, len(tile)))
        end = np.repeat(first + number, number)
        few = np.repeat(number <= 8, number)
        a, b = [], []
        for step in range(1, 8):
            at = np.flatnonzero(few & (np.arange(len(tile)) + step < end))
            alike = at[(sketch[at] == sketch[at + step]).sum(axis=1) >= LEAST_EQUAL]
            a.append(node[alike])
            b.append(node[alike + step])
        for start, size in zip(first[number > 8], number[number > 8], strict=True):
            own = sketch[start:start + size]
            label = _local_components(lambda k, own=own: (own == own[k]).sum(axis=1) >= LEAST_EQUAL, size)
            a.append(node[start:start + size])
            b.append(node[start + label])
        a, b = np.concatenate(a), np.concatenate(b)
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if not len(rows):
            continue
        tile = rows["tile"].to_numpy()
        cut = int(np.flatnonzero(tile != tile[-1])[-1]) + 1 if tile[0] != tile[-1] else 0
        held = rows.slice(cut)  # the last tile may go on in the next batch
        if cut:
            yield links(rows.slice(0, cut))
    if held is not None:
        yield links(held)


def shingle_nodes(docs: DataFrame, n: int) -> DataFrame:
    """``id``, ``n_shingles``, ``node`` (hash of the set, NULL if empty) and sketch of each row."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in slices(batch.column(1)):
                hashes, own, sizes = shingle_sets(Words(data, bounds, lower=True), n)
                full = np.flatnonzero(sizes)
                starts = (np.cumsum(sizes) - sizes)[full]
                columns = []
                for values in (_set_hash(hashes, starts).view(np.int64), *_sketches(hashes, starts)):
                    column = np.zeros(len(sizes), np.int64)
                    column[full] = values
                    columns.append(pa.array(column, mask=sizes == 0))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(sizes, pa.int64()), *columns],
                                                 names=["id", "n_shingles", "node", *SKETCH_COLUMNS])
    return docs.mapInArrow(make, "id bigint, n_shingles bigint, node bigint, s0 bigint, s1 bigint, s2 bigint")


def shingle_signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``key`` and ``node`` for the distinct sets that each task sees."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(1)):
                hashes, own, sizes = shingle_sets(Words(data, bounds, lower=True), n)
                full = np.flatnonzero(sizes)
                nodes = _set_hash(hashes, (np.cumsum(sizes) - sizes)[full])
                _, first = np.unique(nodes, return_index=True)
                first = first[~np.isin(nodes[first], seen)]
                seen = np.append(seen, nodes[first])
                chosen = np.zeros(len(sizes), dtype=bool)
                chosen[full[first]] = True
                held = np.flatnonzero(chosen)
                of_set = np.zeros(len(sizes), np.uint64)
                of_set[full] = nodes
                for keys, holder in signatures(hashes[chosen[own]], sizes[held], percent):
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(of_set[held][holder].view(np.int64))],
                                                     names=["key", "node"])
    return docs.mapInArrow(make, "key bigint, node bigint")


def _similar_pairs(n: int, percent: int):
    """Links of a tile of texts: each row with the lowest one it is connected with."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table["id"].to_numpy()
        hashes, own, base = [], [], 0
        for row, end, data, bounds in slices(table["text"]):
            found, text, _ = shingle_sets(Words(data, bounds, lower=True), n)
            hashes.append(found)
            own.append(text + row)
        own = np.concatenate(own)
        values, token = np.unique(np.concatenate(hashes), return_inverse=True)
        sizes = np.bincount(own, minlength=len(ids))
        starts = np.cumsum(sizes) - sizes
        mark = np.zeros(len(values), dtype=np.int32)

        def similar(k: int) -> np.ndarray:
            mine = token[starts[k]:starts[k] + sizes[k]]
            mark[mine] = 1
            common = np.add.reduceat(mark[token], starts)
            mark[mine] = 0
            return 100 * common >= percent * (sizes + sizes[k] - common)

        label = _local_components(similar, len(ids))
        linked = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table([pa.array(ids[linked]), pa.array(ids[label[linked]])], names=["a", "b"])
    return compare


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                          tile_rows: int = TILE_ROWS) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row.

    Words lose the case of A-Z.  A text's set holds its distinct ``n``-word
    shingles, or all its words as one if it has fewer.  Rows link if the
    intersection of their sets is at least ``percent`` (70 or more) hundredths
    of the union; ``component_id`` is the smallest id that links lead to.
    NULL texts and texts without words have empty sets and link with nothing.
    A row with a NULL id is on its own; repeated rows share their group.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    nodes = written(shingle_nodes(texts, n), "shingle-nodes")
    sets = nodes.where("node is not null and id is not null").groupBy("node").agg(
        F.min("id").alias("first"), *[F.first(c).alias(c) for c in SKETCH_COLUMNS])
    # keys that more than one set is listed under; tasks may have sent the same set twice
    by_key = Window.partitionBy("key")
    listed = shingle_signatures(texts.where("id is not null"), n, percent).repartition("key").distinct()
    meeting = listed.withColumn("n", F.count(F.lit(1)).over(by_key)).where("n > 1")
    sketched = _with_tiles(meeting.join(sets, "node"), "key", "n", "node", tile_rows)
    tiles = sketched.select("tile", F.col("first").alias("node"), *SKETCH_COLUMNS).repartition("tile").sortWithinPartitions("tile", "node")
    candidates = connected_components(tiles.mapInArrow(_meeting_pairs, "a bigint, b bigint"))
    sizes = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    members = _with_tiles(candidates.join(sizes, "component"), "component", "n", "id", tile_rows).select("id", "tile")
    # rows of equal id would meet as one: the text must be that of the set
    # members grow with the corpus, so the join is planned as a shuffle at every size
    grouped = texts.join(members.hint("merge"), "id").groupBy("tile").applyInArrow(_similar_pairs(n, percent), "a bigint, b bigint")
    found = connected_components(grouped).withColumnRenamed("id", "first")
    groups = sets.select("node", "first").join(found, "first", "left").select("node", F.coalesce("component", "first").alias("component"))
    return nodes.join(groups, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 of 100 four-word shingles."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), n=4, percent=85)
