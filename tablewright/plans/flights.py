"""Airline on-time jobs over ``flight_delays``.

Records that were re-sent appear more than once with identical values, so
every per-flight statistic first keeps one row per ``FlightId``.  Filters
that hold equally for all copies are applied before that deduplication, so
they reach the Parquet scan and shrink the shuffle.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablewright.operators.joins import BROADCAST_ROW_LIMIT
from tablewright.operators.profile import box_stats_long, describe_numeric, group_share
from tablewright.operators.quantiles import approx_quantiles
from tablewright.operators.ranking import running_sums
from tablewright.operators.sampling import bernoulli_sample, flag_smallest
from tablewright.sources.sinks import sink_csv, sink_csv_single_file, work_dir
from tablewright.sources.stages import StageStore
from tablewright.sources.tables import read_table

log = logging.getLogger(__name__)

CAUSES = {
    "CarrierDelay": "carrier_delay",
    "WeatherDelay": "weather_delay",
    "NASDelay": "nas_delay",
    "SecurityDelay": "security_delay",
    "LateAircraftDelay": "late_aircraft_delay",
}
CAUSE_PCT = {
    "carrier_delay": "carrier_pct",
    "weather_delay": "weather_pct",
    "nas_delay": "nas_pct",
    "security_delay": "security_pct",
    "late_aircraft_delay": "late_aircraft_pct",
}
DELAY_COLUMNS = ["DepDelay", "ArrDelay", "CarrierDelay", "WeatherDelay", "NASDelay",
                 "SecurityDelay", "LateAircraftDelay"]


def _flights(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, tables_dir, "flight_delays", ["FlightId", *columns])


def one_per_flight(df: DataFrame) -> DataFrame:
    """Keep one row per FlightId (copies are identical)."""
    return df.dropDuplicates(["FlightId"])


def flight_short_delay_boxplot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of departure delays strictly between 0 and 5
    hours, per airline."""
    f = _flights(spark, tables_dir, ["Reporting_Airline", "DepDelay"])
    hours = F.col("DepDelay") / F.lit(60.0)
    # The first predicate is a pushable superset of the exact one.
    f = f.where((F.col("DepDelay") > 0) & (F.col("DepDelay") < 301)) \
         .where((hours > 0) & (hours < 5))
    long = one_per_flight(f).select("Reporting_Airline", hours.alias("value"))
    return box_stats_long(long, ["Reporting_Airline"])


SHORT_DELAY_BOXPLOT_SQL = """
WITH f AS (SELECT DISTINCT ON (FlightId) FlightId, Reporting_Airline, DepDelay FROM flight_delays),
k AS (SELECT Reporting_Airline, DepDelay / 60.0 AS h FROM f
      WHERE DepDelay / 60.0 > 0 AND DepDelay / 60.0 < 5),
q AS (SELECT Reporting_Airline, count(*) AS n, quantile_cont(h, 0.25) AS q1,
             quantile_cont(h, 0.5) AS median, quantile_cont(h, 0.75) AS q3
      FROM k GROUP BY Reporting_Airline)
SELECT q.Reporting_Airline, any_value(q.n) AS n, any_value(q1) AS q1,
       any_value(median) AS median, any_value(q3) AS q3,
       min(h) FILTER (WHERE h >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(h) FILTER (WHERE h <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE h < q1 - 1.5 * (q3 - q1) OR h > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN k ON q.Reporting_Airline IS NOT DISTINCT FROM k.Reporting_Airline
GROUP BY q.Reporting_Airline
"""


def flight_delay_cause_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline, delay minutes by cause and each cause's share in percent."""
    f = _flights(spark, tables_dir, ["Reporting_Airline", *CAUSES])
    f = f.where(F.col("Reporting_Airline").isNotNull())
    for c in CAUSES:
        f = f.where(F.col(c).isNotNull())
    return group_share(one_per_flight(f), "Reporting_Airline", CAUSES, CAUSE_PCT)


DELAY_CAUSE_SHARES_SQL = """
WITH f AS (SELECT DISTINCT ON (FlightId) * FROM flight_delays
           WHERE Reporting_Airline IS NOT NULL AND CarrierDelay IS NOT NULL
             AND WeatherDelay IS NOT NULL AND NASDelay IS NOT NULL
             AND SecurityDelay IS NOT NULL AND LateAircraftDelay IS NOT NULL),
s AS (SELECT Reporting_Airline, sum(CarrierDelay) AS carrier_delay, sum(WeatherDelay) AS weather_delay,
             sum(NASDelay) AS nas_delay, sum(SecurityDelay) AS security_delay,
             sum(LateAircraftDelay) AS late_aircraft_delay
      FROM f GROUP BY Reporting_Airline),
t AS (SELECT *, carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay AS tot FROM s)
SELECT Reporting_Airline, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay,
       CASE WHEN tot <> 0 THEN carrier_delay * 100.0 / tot END AS carrier_pct,
       CASE WHEN tot <> 0 THEN weather_delay * 100.0 / tot END AS weather_pct,
       CASE WHEN tot <> 0 THEN nas_delay * 100.0 / tot END AS nas_pct,
       CASE WHEN tot <> 0 THEN security_delay * 100.0 / tot END AS security_pct,
       CASE WHEN tot <> 0 THEN late_aircraft_delay * 100.0 / tot END AS late_aircraft_pct
FROM t
"""


def flight_describe_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the delay columns."""
    f = one_per_flight(_flights(spark, tables_dir, DELAY_COLUMNS))
    return describe_numeric(f, DELAY_COLUMNS)


def _describe_sql(table: str, cols: list[str], dedupe_key: str | None) -> str:
    src = f"(SELECT DISTINCT ON ({dedupe_key}) * FROM {table})" if dedupe_key else table
    parts = []
    for c in cols:
        parts.append(
            f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
            f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c}) AS min, "
            f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
            f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM {src}")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_DELAYS_SQL = _describe_sql("flight_delays", DELAY_COLUMNS, "FlightId")


def flight_distinct_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct airlines with their numbers of distinct flights."""
    f = _flights(spark, tables_dir, ["Reporting_Airline"])
    return f.groupBy("Reporting_Airline").agg(F.count_distinct("FlightId").alias("flights"))


DISTINCT_CARRIERS_SQL = """
SELECT Reporting_Airline, count(DISTINCT FlightId) AS flights
FROM flight_delays GROUP BY Reporting_Airline
"""


def flight_delay_approx_quantiles(spark: SparkSession, tables_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Deciles and quartiles of departure delay per airline with rank error
    at most n/accuracy (bounded sketch memory, even for a dominant airline)."""
    f = _flights(spark, tables_dir, ["Reporting_Airline", "DepDelay"]) \
        .where(F.col("DepDelay").isNotNull())
    return approx_quantiles(one_per_flight(f), ["Reporting_Airline"], "DepDelay",
                            [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)


def _flight_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each stored flight row: ``FlightId`` and a copy number.

    Draws by these two do not depend on how the table is laid out in files.
    """
    counts = read_table(spark, tables_dir, "flight_delays", ["FlightId"]).groupBy("FlightId").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select("FlightId", F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_copy"))


def _drawn_rows(spark: SparkSession, tables_dir: str, drawn: DataFrame, few: bool = False) -> DataFrame:
    """The full rows of drawn copies; copies of a flight are equal, so any one
    serves.  With ``few`` the drawn ids are broadcast and the table stays in place."""
    flights = read_table(spark, tables_dir, "flight_delays")
    wanted = drawn.groupBy("FlightId").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    if few:
        wanted = F.broadcast(wanted)
    rows = flights.join(wanted, "FlightId").dropDuplicates(["FlightId"])
    return rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_n")))).select(*flights.columns)


def sample_flights_exact(spark: SparkSession, tables_dir: str, n: int = 100_000,
                         seed: int = 42) -> DataFrame:
    """Exactly min(n, N) rows, uniformly without replacement, copies included."""
    flagged = flag_smallest(_flight_copies(spark, tables_dir), seed, ["FlightId", "_copy"], n, flag="_keep")
    return _drawn_rows(spark, tables_dir, flagged.where("_keep"), few=n <= BROADCAST_ROW_LIMIT)


def flight_sample_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_flights_exact(spark, tables_dir)


def sample_flights_bernoulli(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """Each stored row kept independently with probability ``fraction``."""
    return _drawn_rows(spark, tables_dir, bernoulli_sample(
        _flight_copies(spark, tables_dir), fraction, seed, ["FlightId", "_copy"]))


def export_flight_sample(spark: SparkSession, tables_dir: str, out_dir: str,
                         fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Write a seeded Bernoulli sample as a CSV folder with a header and as
    one single CSV file; returns the sample."""
    sample = sample_flights_bernoulli(spark, tables_dir, fraction, seed)
    sink_csv(sample, f"{out_dir}/sample_csv", header=True)
    staged = spark.read.option("header", True).schema(sample.schema).csv(f"{out_dir}/sample_csv")
    sink_csv_single_file(staged, f"{out_dir}/sample.csv", header=True)
    return sample


def flight_sample_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_flight_sample(spark, tables_dir, work_dir(spark, "flight_sample_export"))


def flight_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline, over all flights: the short-delay box plot
    (0 < DepDelay/60 < 5 hours) beside the delay-cause totals and shares, as
    one report row."""
    flights = _flights(spark, tables_dir, ["FlightId", "Reporting_Airline", "DepDelay", *CAUSES])
    hours = F.col("DepDelay") / F.lit(60.0)
    short = one_per_flight(flights.where((hours > 0) & (hours < 5))) \
        .select("Reporting_Airline", hours.alias("value"))
    box = box_stats_long(short, ["Reporting_Airline"])
    complete = flights.where(F.col("Reporting_Airline").isNotNull())
    for c in CAUSES:
        complete = complete.where(F.col(c).isNotNull())
    shares = group_share(one_per_flight(complete), "Reporting_Airline", CAUSES, CAUSE_PCT)
    return box.join(shares, "Reporting_Airline", "full")


def flight_monthly_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, cancellations and mean arrival delay per airline and month: as
    first published, from records loaded by the end of the next month, and
    with all records that came later."""
    flights = one_per_flight(_flights(spark, tables_dir, ["Year", "Month", "Reporting_Airline", "LoadedAt", "Cancelled", "ArrDelay"]))
    published = F.add_months(F.make_date("Year", "Month", F.lit(1)), 2)
    first, cancelled = F.col("LoadedAt") < published, F.col("Cancelled") == 1
    return flights.groupBy("Year", "Month", "Reporting_Airline").agg(
        F.count_if(first).alias("flights_first"), F.count(F.lit(1)).alias("flights_final"),
        F.count_if(first & cancelled).alias("cancelled_first"), F.count_if(cancelled).alias("cancelled_final"),
        F.avg(F.when(first, F.col("ArrDelay"))).alias("arr_delay_first"), F.avg("ArrDelay").alias("arr_delay_final"))


MONTHLY_RESTATEMENT_SQL = """
WITH f AS (SELECT DISTINCT ON (FlightId) *,
                  LoadedAt < make_date(Year, Month, 1) + INTERVAL 2 MONTH AS early FROM flight_delays)
SELECT Year, Month, Reporting_Airline, count(*) FILTER (WHERE early) AS flights_first, count(*) AS flights_final,
       count(*) FILTER (WHERE early AND Cancelled = 1) AS cancelled_first,
       count(*) FILTER (WHERE Cancelled = 1) AS cancelled_final,
       avg(ArrDelay) FILTER (WHERE early) AS arr_delay_first, avg(ArrDelay) AS arr_delay_final
FROM f GROUP BY Year, Month, Reporting_Airline
"""


LATE_MINUTES = 15
AIRCRAFT_ORDER = ["Tail_Number", "Year", "Month", "DayofMonth", "CRSDepTime", "FlightId"]


def flight_delay_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of late arrivals of one aircraft, with the delay they add up to.

    Late flights of an aircraft belong together if equally many punctual
    flights lie before them.  These are counted over sorted ranges, so an
    aircraft with any share of the flights is spread over many tasks.
    """
    def minutes(c: str) -> Column:
        return F.nanvl(c, F.lit(None).cast("double"))

    flights = one_per_flight(_flights(spark, tables_dir, [*AIRCRAFT_ORDER[:-1], "Origin", "Dest", "ArrDelay", "LateAircraftDelay"])
                             .where(F.col("Tail_Number").isNotNull()))
    marked = flights.withColumn("punctual", F.when(minutes("ArrDelay") >= LATE_MINUTES, 0).otherwise(1))
    late = running_sums(marked, AIRCRAFT_ORDER, ["punctual"]).where("punctual = 0")
    place = F.struct(*AIRCRAFT_ORDER[1:])
    chains = late.groupBy("Tail_Number", "punctual_before").agg(
        F.min(F.struct(place.alias("at"), "Origin")).alias("first"), F.max(F.struct(place.alias("at"), "Dest")).alias("last"),
        F.count(F.lit(1)).alias("flights"), F.sum("ArrDelay").alias("arr_delay"),
        F.sum(F.coalesce(minutes("LateAircraftDelay"), F.lit(0.0))).alias("late_aircraft_delay"))
    return chains.select(F.col("first.at.FlightId").alias("first_flight_id"), F.col("last.at.FlightId").alias("last_flight_id"),
                         "Tail_Number", "flights", "first.Origin", "last.Dest", "arr_delay", "late_aircraft_delay")


DELAY_CHAINS_SQL = """
WITH f AS (SELECT DISTINCT ON (FlightId) *, coalesce(ArrDelay >= 15 AND ArrDelay::VARCHAR <> 'nan', false) AS late
           FROM flight_delays WHERE Tail_Number IS NOT NULL),
n AS (SELECT *, row_number() OVER a - row_number() OVER (PARTITION BY Tail_Number, late ORDER BY Year, Month, DayofMonth, CRSDepTime, FlightId) AS run,
             row_number() OVER a AS place
      FROM f WINDOW a AS (PARTITION BY Tail_Number ORDER BY Year, Month, DayofMonth, CRSDepTime, FlightId))
SELECT arg_min(FlightId, place) AS first_flight_id, arg_max(FlightId, place) AS last_flight_id, Tail_Number, count(*) AS flights,
       arg_min(Origin, place) AS Origin, arg_max(Dest, place) AS Dest, sum(ArrDelay) AS arr_delay,
       sum(CASE WHEN LateAircraftDelay::VARCHAR <> 'nan' THEN LateAircraftDelay ELSE 0 END) AS late_aircraft_delay
FROM n WHERE late GROUP BY Tail_Number, run
"""


def add_new_flights(store: StageStore, load: DataFrame, month: datetime) -> None:
    """Replace the stored ``flights`` by themselves plus the flights of
    ``load`` that they lack, and note the load in the stored ``loads``.

    A load that fails leaves the stored table as it was; one that runs again
    adds nothing.
    """
    names = store.names()
    held = store.read("flights") if "flights" in names else load.limit(0)
    before = held.count()
    new = one_per_flight(load.join(held.select("FlightId"), "FlightId", "left_anti").select(*load.columns))
    store.write("flights", held.unionByName(new))
    size, received = store.read("flights").count(), load.count()
    log.info("flights loaded in %s: %d received, %d added, %d held", f"{month:%Y-%m}", received, size - before, size)
    entry = store.spark.createDataFrame([(month, received, size - before, size)],
                                        "month timestamp_ntz, received long, added long, held long")
    store.write("loads", store.read("loads").unionByName(entry) if "loads" in names else entry)


def upkeep_flights(spark: SparkSession, flights: DataFrame, out_dir: str) -> DataFrame:
    """Bring ``flights`` into the table stored below ``out_dir``, one calendar
    month of ``LoadedAt`` after the other; returns the table as stored."""
    store = StageStore(spark, out_dir)
    month = F.date_trunc("month", "LoadedAt").cast("timestamp_ntz")
    months = sorted(r[0] for r in flights.select(month).distinct().collect())
    for start in months:
        end = F.lit(start) + F.expr("interval 1 month")
        add_new_flights(store, flights.where((F.col("LoadedAt") >= F.lit(start)) & (F.col("LoadedAt") < end)), start)
    return store.read("flights") if months else flights


def flight_table_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upkeep_flights(spark, read_table(spark, tables_dir, "flight_delays"), work_dir(spark, "flight_table_upkeep"))


TABLE_UPKEEP_SQL = "SELECT DISTINCT ON (FlightId) * FROM flight_delays"
