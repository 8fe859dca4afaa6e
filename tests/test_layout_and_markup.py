"""Results that must not depend on file layout, header order or broken markup."""
from tablewright.plans.flights import sample_flights_bernoulli, sample_flights_exact


def test_flight_samples_do_not_depend_on_files(spark, data_root, tmp_out):
    stored = f"{data_root}/sf0.001"
    spark.read.parquet(f"{stored}/flight_delays.parquet").repartition(3).write.parquet(f"{tmp_out}/flight_delays.parquet")
    for draw in (lambda d: sample_flights_exact(spark, d, 200), lambda d: sample_flights_bernoulli(spark, d, 0.1)):
        one, two = (sorted(r.FlightId for r in draw(d).collect()) for d in (stored, tmp_out))
        assert one == two and one
    assert sample_flights_exact(spark, stored, 200).count() == 200
