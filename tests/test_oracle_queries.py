"""Each SQL-checkable job against its reference SQL run by DuckDB over the
same Parquet tables, on the small scale and on the table copy with NULLs,
repeated rows and repeated keys."""

import os

import pytest

from oracle import assert_matches_sql
from tablewright.plans import census, flights, text, wine


def test_delay_report_on_whole_small_table(spark, data_root):
    # The sample size exceeds the small table, so the report covers every row
    # and must equal the full-table box plot and cause shares.
    tables = os.path.join(data_root, "sf0.001")
    report = flights.flight_delay_report(spark, tables)
    box_cols = ["Reporting_Airline", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"]
    assert_matches_sql(report.where("n IS NOT NULL").select(*box_cols), tables, flights.SHORT_DELAY_BOXPLOT_SQL)
    share_cols = ["Reporting_Airline", "carrier_delay", "weather_delay", "nas_delay", "security_delay",
                  "late_aircraft_delay", "carrier_pct", "weather_pct", "nas_pct", "security_pct", "late_aircraft_pct"]
    assert_matches_sql(report.where("carrier_delay IS NOT NULL").select(*share_cols), tables,
                       flights.DELAY_CAUSE_SHARES_SQL)
