"""Writers: CSV, Parquet, JSON and text folders, a single-file CSV, and
replaceable named stage tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import checkpoint_dir


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's outputs under the shared storage named by
    ``spark.checkpoint.dir`` (never a machine-local path on a cluster)."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an output folder")
    return f"{base.rstrip('/')}/tablewright-out/{name}-{uuid.uuid4().hex[:12]}"


def sink_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite",
             **options) -> None:
    """CSV folder, one file per partition; ``mode`` 'overwrite' or 'error'.
    Leading and trailing whitespace inside values is written as is."""
    opts = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    opts.update(options)
    df.write.mode(mode).option("header", header).options(**opts).csv(path)


# Marker written for NULL in quoted CSV, so NULL and '' stay distinct.
CSV_NULL_MARKER = "\\N"


def sink_csv_quoted(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Every field quoted, backslash as escape character, NULL as ``\\N``."""
    sink_csv(df, path, header=True, mode=mode, quoteAll=True, escape="\\", nullValue=CSV_NULL_MARKER)


def read_csv_quoted(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read what ``sink_csv_quoted`` wrote, values unchanged."""
    return (spark.read.schema(schema).option("header", True).option("escape", "\\")
            .option("nullValue", CSV_NULL_MARKER).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def sink_csv_single_file(df: DataFrame, path: str, header: bool = True) -> None:
    """Write one CSV file at ``path``.  All rows pass through one task, so
    use it for bounded outputs such as samples and reports."""
    spark = df.sparkSession
    fs, target, jvm = _hadoop_fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    staging = f"{path}._staging-{uuid.uuid4().hex[:8]}"
    df.coalesce(1).write.mode("error").option("header", header).csv(staging)
    parts = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging))
             if s.getPath().getName().startswith("part-")]
    if parts:
        fs.rename(parts[0], target)
    else:
        fs.create(target).close()
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)


def sink_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def sink_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).json(path)


def sink_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One line per row of a single string column."""
    df.write.mode(mode).text(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run."""
    fs, jpath, _ = _hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
