"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame

from tablewright.session import checkpoint_dir


# Spark then deletes the shuffle files of a query when the query ends
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """``df`` written once as Parquet to a new folder and read from there.

    This cuts the lineage: later steps survive lost executors without
    computing ``df`` again.  The folder stays until its owner empties the
    shared folder.  A session without one, as in tests, uses a new local one.
    With ``free_shuffles`` the shuffle files behind ``df`` go at once, which
    suits large steps of which only the result is needed.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        folder = tempfile.mkdtemp(prefix="tablewright-")
        spark.conf.set("spark.checkpoint.dir", folder)
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, str(free_shuffles or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
