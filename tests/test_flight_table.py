"""Chains of late flights and the stored flight table on small made-up flights."""

from datetime import datetime

import pytest

from tablewright.plans.flights import flight_delay_chains


def test_chains_of_one_busy_aircraft(spark, tmp_out):
    nan = float("nan")
    delays = [20.0, 15.0, 14.9, None, 30.0, nan, 99.0, 16.0]
    rows = [(k, "N1", 2020, 1, 1 + k // 4, 100 * k, f"A{k}", f"A{k + 1}", d, None if k % 2 else nan) for k, d in enumerate(delays)]
    rows += [rows[0], (90, None, 2020, 1, 1, 0, "X", "Y", 50.0, 1.0), (91, "n1", 2020, 1, 2, 0, "X", "Y", 50.0, 7.0)]
    spark.createDataFrame(rows, "FlightId long, Tail_Number string, Year int, Month int, DayofMonth int, CRSDepTime int, Origin string, "
                          "Dest string, ArrDelay double, LateAircraftDelay double").write.parquet(f"{tmp_out}/flight_delays.parquet")
    assert {tuple(r) for r in flight_delay_chains(spark, tmp_out).collect()} == {
        (0, 1, "N1", 2, "A0", "A2", 35.0, 0.0), (4, 4, "N1", 1, "A4", "A5", 30.0, 0.0),
        (6, 7, "N1", 2, "A6", "A8", 115.0, 0.0), (91, 91, "n1", 1, "X", "Y", 50.0, 7.0)}


def flights(spark, rows):
    return spark.createDataFrame([(k, datetime(2020, m, 3), v) for k, m, v in rows], "FlightId long, LoadedAt timestamp_ntz, note string")
