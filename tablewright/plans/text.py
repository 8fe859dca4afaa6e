"""Word counts over lines of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewright.operators.profile import word_count as count_words
from tablewright.sources.sinks import sink_text, work_dir
from tablewright.sources.tables import read_table


def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None,
                   min_count: int = 3) -> DataFrame:
    """Words split at single spaces, kept when seen at least ``min_count``
    times; written as one ``('word', count)`` line per word."""
    lines = read_table(spark, tables_dir, "text_lines", ["value"])
    counts = count_words(lines, "value", min_count)
    if out_dir:
        sink_text(counts.select(F.format_string("('%s', %d)", "word", "count").alias("value")),
                  f"{out_dir}/counts")
    return counts


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_job(spark, tables_dir, work_dir(spark, "word_count"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY word HAVING count(*) >= 3"""
