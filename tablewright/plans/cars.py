"""Used-car listing ETL over stored CSV, JSON-lines and XML files."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tablewright.functions.numeric import round_half_even
from tablewright.operators.clean import dedupe_keep_first, drop_missing
from tablewright.operators.models import predict_out_of_fold, with_folds
from tablewright.operators.profile import table_shape
from tablewright.sources.filebodies import parse_csv_bodies, parse_json_lines_bodies, parse_xml_bodies
from tablewright.sources.sinks import sink_parquet, work_dir
from tablewright.sources.stages import StageStore
from tablewright.sources.tables import read_table

LISTING_SCHEMA = StructType([
    StructField("car_model", StringType()),
    StructField("year_of_manufacture", LongType()),
    StructField("price", DoubleType()),
    StructField("fuel", StringType()),
])
LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]
# Order in which formats are read; the first listing of a model wins.
FORMAT_RANK = {"csv": 0, "json": 1, "xml": 2}


def car_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "car_files")


def parse_listings(files: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """All listings of all files, duplicates kept, with ``file_format``,
    ``file_name`` and ``_pos`` (position in the file) plus ``extra`` columns.
    Each format is parsed by its own expression; the union is one plan."""
    keep = ["file_format", "file_name", *(extra or [])]
    parts = []
    for fmt, parser in (("csv", parse_csv_bodies), ("json", parse_json_lines_bodies),
                        ("xml", parse_xml_bodies)):
        subset = files.where(F.col("file_format") == fmt)
        parts.append(parser(subset, "body", LISTING_SCHEMA, keep))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_rounded_price(listings: DataFrame) -> DataFrame:
    return listings.withColumn("price", round_half_even("price", 2))


def format_rank_expr() -> F.Column:
    expr = F.lit(len(FORMAT_RANK))
    for fmt, r in sorted(FORMAT_RANK.items(), key=lambda kv: -kv[1]):
        expr = F.when(F.col("file_format") == fmt, F.lit(r)).otherwise(expr)
    return expr


def first_listing_per_model(listings: DataFrame) -> DataFrame:
    """First listing per car_model in format, file name, position order
    (NULL models form one group).  A min over a struct: partial aggregation
    keeps the dominant model from piling onto one task."""
    ranked = listings.withColumn("_rank", format_rank_expr())
    best = dedupe_keep_first(ranked.select("car_model", "_rank", "file_name", "_pos",
                                           "year_of_manufacture", "price", "fuel"),
                             ["car_model"], ["_rank", "file_name", "_pos"])
    return best.select(*LISTING_COLUMNS)


def multiformat_etl(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Land parsed listings in a raw table, deduplicate into a Parquet
    staging folder, load the final table; report shapes before and after."""
    store = StageStore(spark, root)
    listings = with_rounded_price(parse_listings(car_files(spark, tables_dir)))
    store.write("car_listings_raw", listings.select("file_format", "file_name", "_pos", *LISTING_COLUMNS))
    raw = store.read("car_listings_raw")
    table_shape(raw.select(*LISTING_COLUMNS)).show()
    store.write("car_listings_staged", first_listing_per_model(raw))
    staged = store.read("car_listings_staged")
    table_shape(staged).show()
    store.write("car_listings_final", staged)
    return store.read("car_listings_final")


def car_multiformat_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multiformat_etl(spark, tables_dir, work_dir(spark, "car_multiformat_etl"))


PRIOR_LISTINGS = 10


def price_valuation_job(files: DataFrame, out_dir: str, folds: int = 5, seed: int = 29) -> DataFrame:
    """A fair price for every complete listing from its model, year and fuel.

    A ridge regression is fitted for each fold on the others; equal listings
    share a fold, so none is priced by a model that saw it.  Models and fuels
    are hashed features: an unknown one adds nothing to the price, and a rare
    one is drawn to the average as if by ``PRIOR_LISTINGS`` more listings.
    """
    listings = with_rounded_price(parse_listings(files)).withColumn("listing_no", F.col("_pos") + 1)
    complete = drop_missing(listings.select("file_name", "listing_no", *LISTING_COLUMNS), LISTING_COLUMNS)
    sink_parquet(with_folds(complete, folds, seed, LISTING_COLUMNS, None), f"{out_dir}/listings")
    rows = files.sparkSession.read.parquet(f"{out_dir}/listings")
    n, spread = rows.agg(F.count(F.lit(1)), F.stddev("price")).first()
    # the estimator divides its penalty by the spread of the prices
    penalty = PRIOR_LISTINGS * (spread or 0.0) / max(n, 1)
    stages = [FeatureHasher(inputCols=["car_model", "year_of_manufacture", "fuel"], outputCol="features", numFeatures=1 << 16),
              LinearRegression(labelCol="price", regParam=penalty, standardization=False, solver="l-bfgs", maxIter=50)]
    return predict_out_of_fold(rows, stages, folds).select(
        "file_name", "listing_no", "car_model", "year_of_manufacture", "fuel", "price", F.col("prediction").alias("predicted_price"))


def car_price_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_valuation_job(car_files(spark, tables_dir), work_dir(spark, "car_price_valuation"))
