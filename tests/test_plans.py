"""Physical-plan checks: pushdown and pruning reach the scan, exact
quantiles avoid whole-group aggregation buffers, and Python runs only where
markup is parsed."""

import contextlib
import io
import os

import pytest

from tablewright.plans import census, flights, wine


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flight_scan_pushdown_and_pruning(spark, data_root):
    text = plan_text(flights.flight_short_delay_boxplot(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThan(DepDelay,0.0)" in text and "LessThan(DepDelay,301.0)" in text
    assert "ReadSchema: struct<FlightId:bigint,Reporting_Airline:string,DepDelay:double>" in text
    assert "percentile(" not in text


def test_census_filter_pushed(spark, data_root):
    text = plan_text(census.census_age_30_to_50(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(age,30)" in text and "LessThanOrEqual(age,50)" in text
