"""URL rules looked up in a cascade of Bloom filters.

A Bloom filter alone errs on some keys that are not listed.  A second filter
holds exactly those, a third the listed keys on which the second errs, and so
on until none is left.  As the first filter is tested against every key that
the corpus has, the cascade answers exactly for all of them: a key is listed
if the first level that lacks it has an even number, counted from 1.  Pages
are judged by bit tests alone, without a join or a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablewright.llm.storage import written
from tablewright.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_KEY = 8
HASHES = 4
# (verdict, host, path): a rule fits the host, its subdomains and all below the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def rule_keys(host: Column, path: Column, most_labels: int, most_folders: int) -> Column:
    """All keys under which a rule for this URL can be listed, longest first:
    the host and its parent domains, each with every folder of the path.  No
    rule has more labels or folders than given, so a longer URL has no more keys."""
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    labels = F.slice(labels, F.greatest(F.size(labels) - most_labels, F.lit(0)) + 1, F.lit(max(most_labels, 1)))
    hosts = F.transform(labels, lambda _, k: F.array_join(F.slice(labels, k + 1, F.size(labels)), "."))
    # the last part is a file or nothing, so it ends no folder
    paths = F.transform(F.slice(folders, F.lit(1), F.least(F.size(folders) - 1, F.lit(most_folders))), lambda _, k: F.concat(
        F.array_join(F.slice(folders, F.lit(1), k + 1), "/"), F.lit("/")))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    ranked = F.array_distinct(F.transform(keys, lambda key: F.struct((-F.length(key)).alias("size"), key.alias("key"))))
    return F.transform(F.sort_array(ranked), lambda r: r["key"])


@dataclass(frozen=True)
class BloomCascade:
    """``levels``: for each filter its bits, as 64-bit words."""

    levels: tuple[tuple[int, ...], ...]

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for number in reversed(range(len(self.levels))):
            answer = F.when(_in_filter(key, number, self.levels[number]), answer).otherwise(number % 2 == 1)
        return answer


def _places(key: Column, level: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + k)), F.lit(words * 64)) for k in range(HASHES)]


def _in_filter(key: Column, level: int, words: tuple[int, ...]) -> Column:
    table = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")
    inside = F.lit(True)
    for place in _places(key, level, len(words)):
        bit = F.get(table, F.shiftright(place, 6).cast("int"))
        inside = inside & (F.call_function("getbit", bit, F.pmod(place, F.lit(64)).cast("int")) == 1)
    return inside


def build_cascade(listed: DataFrame, universe: DataFrame) -> BloomCascade:
    """Filters for the keys in the single column ``key`` of ``listed``.

    Their size follows the list, one byte a key for the first level and a few
    hundredths of that for the others, whatever the size of ``universe``.
    NULL keys are ignored, repeated ones count once.
    """
    own = listed.select("key").where("key is not null").distinct()
    rest = universe.select("key").where("key is not null").distinct().join(own, "key", "left_anti")
    levels: list[tuple[int, ...]] = []
    while count := own.count():
        number, words = len(levels), max(1, -(-count * BITS_PER_KEY // 64))
        set_bits = own.select(F.explode(F.array(*_places(F.col("key"), number, words))).alias("at"))
        found = set_bits.groupBy(F.shiftright("at", 6).alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("at", F.lit(64)).cast("int"))).alias("bits")).collect()
        values = [0] * words
        for row in found:
            values[row["word"]] = row["bits"]
        levels.append(tuple(values))
        own, rest = rest.where(_in_filter(F.col("key"), number, levels[-1])), own
    return BloomCascade(tuple(levels))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``, which
    ends with a slash.  The longest rule that fits decides; a URL on no list
    is allowed.  A rule listed under both verdicts blocks.  URLs that are NULL
    or have no ``://`` fit no rule; NULL ids and repeated rows stay.
    """
    host, path = url_parts(F.col("_url"))
    parsed = pages.select(F.col(id_col), F.col(url_col).alias("_url")).select(id_col, host.alias("host"), path.alias("path"))
    deepest = rules.agg(*(F.coalesce(F.max(size), F.lit(1)) for size in (F.size(F.split("host", r"\.")), F.size(F.split("path", "/")) - 1))).first()
    keyed = parsed.withColumn("_keys", rule_keys(F.col("host"), F.col("path"), *deepest))
    universe = written(keyed.select(F.explode("_keys").alias("key")).distinct(), "url-keys")
    keys = rules.select("verdict", F.concat("host", "path").alias("key"))
    blocked = build_cascade(keys.where("verdict = 'block'"), universe)
    allowed = build_cascade(keys.where("verdict = 'allow'"), universe)
    marked = F.filter(F.transform("_keys", lambda key: F.struct(
        key.alias("rule"), F.when(blocked.holds(key), "block").when(allowed.holds(key), "allow").alias("verdict"))),
        lambda r: r["verdict"].isNotNull())
    return keyed.withColumn("_rule", F.get(marked, F.lit(0))).select(
        id_col, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", F.lit("allow")).alias("verdict"))


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the default rules on every page."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, tables_dir, "pages", ["page_id", "url"]), rules)
