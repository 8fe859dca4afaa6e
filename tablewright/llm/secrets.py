"""Secret scan: patterned credentials plus high-entropy strings.

Three patterns find credentials by their form.  Strings without a telling
form are judged by Shannon entropy: a window slides over every candidate
string and its character counts are updated by one character in and one out,
so a string costs time linear in its length.  Each character class has its
own threshold, as 16 symbols can never reach the entropy of 64.  Strings on
the allow list (identifiers, placeholders, paths) are not reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablewright.sources.tables import read_table

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Character classes, narrowest first: pattern of the whole string, pattern
# that must occur in it, least entropy in bits of a window of 20 characters.
CLASSES = (
    (re.compile(r"[0-9]+"), None, math.inf),  # numbers alone are no secrets
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), re.compile(r"[0-9]"), 3.0),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), re.compile(r"[0-9].*[0-9]"), 3.7),
    (re.compile(r".+"), re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"), 3.9),
)
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUID
    r"(?i).*(example|placeholder|changeme|xxxx).*",
    r"/?([A-Za-z_-]+[0-9]{0,4}/)+[A-Za-z0-9_-]{0,19}",  # path
    r"[A-Za-z]+([_-][A-Za-z]+|[_-][0-9]{1,8})+",  # words joined by dashes
)

_GAIN = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def entropy_spans(text: str, floor: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Spans covered by windows of at least ``floor`` bits per character."""
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        total += _GAIN[n + 1] - _GAIN[n] if n < window else 0.0
        counts[char] = n + 1
        if i >= window - 1:
            if math.log2(window) - total / window >= floor - 1e-9:
                if spans and spans[-1][1] >= i - window + 1:
                    spans[-1] = (spans[-1][0], i + 1)
                else:
                    spans.append((i - window + 1, i + 1))
            old = text[i - window + 1]
            n = counts[old]
            total += _GAIN[n - 1] - _GAIN[n]
            counts[old] = n - 1
    return spans


def find_secrets(text: str | None, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then kind."""
    if not text:
        return []
    found = []
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    base = sorted((start, end) for _, start, end in found)
    for m in CANDIDATE.finditer(text):
        string = m[0]
        must, floor = next((must, floor) for whole, must, floor in CLASSES if whole.fullmatch(string))
        if floor == math.inf or must and not must.search(string) or allowed.fullmatch(string):
            continue
        for start, end in entropy_spans(string, floor):
            start, end = start + m.start(), end + m.start()
            if not any(a < end and start < b for a, b in base):
                found.append(("entropy", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and ``secrets``, an array of
    (kind, start, end) with end exclusive, counted in code points.

    ``allow`` lists patterns of whole strings that entropy alone must not
    report; the patterned kinds are always reported, and an entropy span that
    overlaps one of them is left to it.  NULL and empty texts give an empty
    array.  Repeated rows and NULL ids are kept as they are, other columns
    are ignored, and an empty table gives an empty table.
    """
    pattern = "|".join(f"(?:{p})" if not p.startswith("(?i)") else f"(?i:{p[4:]})" for p in allow) or r"(?!)"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = re.compile(pattern)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text.as_py(), allowed)]
                    for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, type=kind)], names=[id_col, "secrets"])

    picked = docs.select(id_col, text_col)
    id_type = picked.schema[id_col].dataType.simpleString()
    return picked.mapInArrow(scan, f"`{id_col}` {id_type}, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def _joined(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each patterned kind, a digest of
    the patterned spans, and all spans as ``kind:start:end``."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"), count("entropy").alias("n_entropy"))
