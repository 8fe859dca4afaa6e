"""Jobs without a SQL statement of their result, checked by their laws and
by brute force on the table copy with NULLs, repeated rows and keys."""

import math
import os

import duckdb
import pytest
from tablewright.operators import features as fe
from tablewright.plans import flights, wine


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_chi2_upper_tail_known_values():
    assert fe.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-6)
    assert fe.chi2_sf(5.991464547107979, 2) == pytest.approx(0.05, rel=1e-6)
    assert fe.chi2_sf(18.307038053275146, 10) == pytest.approx(0.05, rel=1e-6)
    assert fe.chi2_sf(0.0, 3) == 1.0 and fe.chi2_sf(500.0, 2) < 1e-100


def test_approx_quantiles_rank_error_on_odd(spark, odd):
    got = flights.flight_delay_approx_quantiles(spark, odd).collect()
    con = duckdb.connect()
    vals = {}
    for carrier, delay in con.execute(
            f"SELECT Reporting_Airline, DepDelay FROM (SELECT DISTINCT ON (FlightId) * FROM "
            f"'{odd}/flight_delays.parquet') WHERE DepDelay IS NOT NULL").fetchall():
        vals.setdefault(carrier, []).append(delay)
    by = {}
    for r in got:
        v = vals[r.Reporting_Airline]
        n = len(v)
        assert sum(x < r.value for x in v) <= (r.prob + 0.01) * n
        assert sum(x <= r.value for x in v) >= (r.prob - 0.01) * n
        by.setdefault(r.Reporting_Airline, []).append((r.prob, r.value))
    for pairs in by.values():
        values = [v for _, v in sorted(pairs)]
        assert values == sorted(values)
