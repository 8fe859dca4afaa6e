"""Folder readers and writers: round trips of made-up files."""

import os
from tablewright.sources.sinks import read_csv_quoted, sink_csv, sink_csv_quoted, sink_csv_single_file


def _write(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


def test_csv_round_trips(spark, tmp_out):
    df = spark.createDataFrame([("a, b", " x\t", 1), ('q"uote', "", None), ("back\\slash", None, 3)],
                               "s string, t string, n int")
    sink_csv_quoted(df, os.path.join(tmp_out, "q"))
    back = read_csv_quoted(spark, os.path.join(tmp_out, "q"), df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    sink_csv(df.select("s", "n"), os.path.join(tmp_out, "plain"))
    sink_csv_single_file(df.select("s", "n"), os.path.join(tmp_out, "one.csv"))
    assert os.path.isfile(os.path.join(tmp_out, "one.csv"))
    single = spark.read.schema("s string, n int").option("header", True).csv(os.path.join(tmp_out, "one.csv"))
    assert single.count() == 3
