"""What the jobs write besides their result: exports, stage tables, fitted
statistics and saved results, on the small table set."""

import os

from pyspark.sql import functions as F

from tablewright.plans import census, flights, model_runs, text, wine


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_flight_sample_export_files(spark, data_root, tmp_out):
    tables = os.path.join(data_root, "sf0.001")
    sample = flights.export_flight_sample(spark, tables, tmp_out)
    assert os.path.isfile(os.path.join(tmp_out, "sample.csv"))
    folder = spark.read.option("header", True).schema(sample.schema).csv(os.path.join(tmp_out, "sample_csv"))
    single = spark.read.option("header", True).schema(sample.schema).csv(os.path.join(tmp_out, "sample.csv"))
    assert folder.count() == single.count() == sample.count() > 0
    assert _rows(folder.select("FlightId")) == _rows(sample.select("FlightId"))


def test_census_enrichment_csv(spark, data_root, tmp_out):
    tables = os.path.join(data_root, "sf0.001")
    result = census.census_enrichment_job(spark, tables, tmp_out)
    back = spark.read.option("header", True).schema(result.schema).csv(os.path.join(tmp_out, "census_enriched"))
    assert _rows(back) == _rows(result)


def test_wine_stages_written_and_consumed_dropped(spark, data_root, tmp_out):
    tables = os.path.join(data_root, "sf0.001")
    out = wine.staged_preparation(spark, tables, tmp_out)
    names = set(os.listdir(tmp_out))
    assert {"wine_train", "wine_test", "wine_scaler"} <= names
    assert not names & {"wine_raw", "wine_clean", "wine_split"}
    scaler = spark.read.parquet(os.path.join(tmp_out, "wine_scaler"))
    assert scaler.columns == ["name", "min", "max", "scale"] and scaler.count() == 14
    train = out.where(F.col("split") == "train")
    lo = train.agg(*[F.min(c).alias(c) for c in wine.FEATURES]).first()
    assert all(v is None or abs(v) < 1e-12 for v in lo)
    assert out.where(F.col("split") == "test").count() == -(-out.count() // 5)


def test_leaderboard_json_and_word_lines(spark, data_root, tmp_out):
    tables = os.path.join(data_root, "sf0.001")
    back = model_runs.leaderboard_job(spark, tables, tmp_out)
    assert _rows(back) == _rows(model_runs.leaderboard(model_runs.runs(spark, tables)))
    counts = text.word_count_job(spark, tables, tmp_out)
    lines = spark.read.text(os.path.join(tmp_out, "counts"))
    assert lines.count() == counts.count()
    assert lines.where(~F.col("value").rlike(r"^\('.*', [0-9]+\)$")).count() == 0
