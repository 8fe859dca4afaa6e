"""Order MinHash fingerprints: document sketches that follow edit distance.

Plain MinHash sees a text as a set and misses moved passages.  Here every
k-mer carries its occurrence number, each of many hash functions selects its
two smallest k-mers, and their values are hashed in text order.  Two texts
agree in an entry only if they share both k-mers in the same order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewright.llm.wordhash import mix
from tablewright.sources.tables import read_table

K = 8  # bytes of a k-mer
ENTRIES = 32
_FACTORS = (mix(np.arange(1, ENTRIES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SCRATCH = np.empty(1 << 19, dtype=np.uint32)  # reused, as fresh memory costs more than the arithmetic


def order_minhash(text: str | None) -> np.ndarray:
    """``ENTRIES`` 16-bit values; equal texts have equal values.

    NULL counts as empty; a text shorter than a k-mer is one k-mer.
    """
    data = (text or "").encode("utf-8", "surrogatepass").ljust(K, b"\0")
    n = len(data) - K + 1
    grams = np.ndarray((n,), dtype="<u8", buffer=data, strides=(1,))
    # hash and position in one number: sorting groups equal k-mers in text order
    keys = grams * np.uint64(0x9E3779B97F4A7C15)
    keys &= np.uint64(0xFFFFFFFF00000000)
    keys |= np.arange(n, dtype=np.uint64)
    keys.sort()
    place = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    value = (keys >> np.uint64(32)).astype(np.uint32)
    at = np.arange(n)
    first = np.maximum.accumulate(np.where(np.append(True, value[1:] != value[:-1]), at, 0))
    value = value + (at - first).astype(np.uint32) * np.uint32(0x85EBCA6B)
    value = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    value ^= value >> np.uint32(13)
    one, two = np.empty(ENTRIES, dtype=np.int64), np.empty(ENTRIES, dtype=np.int64)
    step = min(ENTRIES, max(1, len(_SCRATCH) // n))
    scratch = _SCRATCH if n <= len(_SCRATCH) else np.empty(n, dtype=np.uint32)
    for k in range(0, ENTRIES, step):
        factors = _FACTORS[k:k + step, None]
        ranks = np.multiply(value[None, :], factors, out=scratch[:len(factors) * n].reshape(-1, n))
        one[k:k + step] = low = ranks.argmin(axis=1)
        ranks[np.arange(len(ranks)), low] = np.uint32(0xFFFFFFFF)
        two[k:k + step] = ranks.argmin(axis=1) if n > 1 else low
    ahead = place[one] <= place[two]
    left, right = np.where(ahead, value[one], value[two]), np.where(ahead, value[two], value[one])
    joined = mix((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64))
    return (joined >> np.uint64(48)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of entries in which two fingerprints agree."""
    return float(np.mean(a == b))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_chars`` and ``fingerprint`` (hexadecimal) of each row.

    NULL texts count as empty; NULL ids and repeated rows stay as they are.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([order_minhash(t).tobytes().hex() for t in texts], pa.string())],
                names=[id_col, "n_chars", "fingerprint"])

    picked = docs.select(id_col, text_col)
    kind = picked.schema[id_col].dataType.simpleString()
    return picked.mapInArrow(make, f"`{id_col}` {kind}, n_chars bigint, fingerprint string")


def beside_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows in descending order of ``id_col``, dealt by ranges of it: ``part``,
    ``border``, ``id``, ``text``, sorted within each part.

    A part ends with a border row, a copy of the row that follows its last one
    in the whole order (after the very last row: the first), so each part can
    pair every row with its successor without seeing other parts.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    keyed = rows.select("id", "text", F.col("id").cast("double").alias("_at"))
    cuts = keyed.approxQuantile("_at", [k / parts for k in range(1, parts)], 0.1 / parts)
    splits = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    part = Bucketizer(splits=splits, inputCol="_at", outputCol="_part", handleInvalid="keep")
    dealt = lambda df: part.transform(df).withColumn("part", F.coalesce(F.col("_part").cast("int"), F.lit(len(splits) - 1)))
    # one row for each part: its highest id; NULL ids are a part of their own, at the end
    tops = {r["part"]: r["top"] for r in dealt(keyed.drop("text")).groupBy("part").agg(F.max("id").alias("top")).collect()}
    null_part = len(splits) - 1
    order = sorted(tops, key=lambda p: (p == null_part, -p))
    above = {p: order[k - 1] for k, p in enumerate(order)}
    listed = lambda values, kind: F.split(F.lit(','.join(map(str, values))), ',')[F.col("part")].cast(kind)
    numbers = range(null_part + 1)
    own = F.struct(F.col("part"), F.lit(False).alias("border"))
    lent = F.struct(listed([above.get(p, p) for p in numbers], "int").alias("part"), F.lit(True).alias("border"))
    top = listed([tops.get(p) if tops.get(p) is not None else -1 for p in numbers], "long")
    is_top = F.when(F.col("id").isNull(), F.lit(True)).otherwise(F.col("id") == top)
    return (dealt(keyed).withColumn("to", F.explode(F.when(is_top, F.array(own, lent)).otherwise(F.array(own))))
            .select("to.part", "to.border", "id", "text").repartition(parts, "part")
            .sortWithinPartitions("part", "border", F.desc_nulls_last("id"), "text"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the fingerprint of each text holds up against an edited copy and
    against the next text.

    The edited copy has its last third replaced by the start of the next text
    in descending order of ``id_col``.  Rows of equal id are ordered by text;
    NULL ids come last; NULL texts count as empty.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for part, border, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text or ""
                if border and (last is None or last[1] or last[0] != part):
                    continue  # a further copy of the border row
                mark = order_minhash(text)
                if last is not None and last[0] == part:
                    _, _, own_key, own, own_mark = last
                    cut = len(own) // 3
                    edited = own[:len(own) - cut] + text[:cut]
                    edited_mark = order_minhash(edited)
                    out.append((own_key, len(own), hashlib.sha256(edited.encode()).hexdigest(), own_mark.tobytes().hex(),
                                edited_mark.tobytes().hex(), likeness(own_mark, edited_mark), likeness(own_mark, mark)))
                last = (part, border, key, text, mark)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*out, strict=True) if out else [()] * 7, kinds, strict=True)], names=names)

    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    result = beside_next(docs, id_col, text_col).mapInArrow(
        compare, "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
    return result.withColumnRenamed("id", id_col)


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
