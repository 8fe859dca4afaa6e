"""Model jobs on the small tables: whole results, and better than a guess."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.plans import cars, census, passengers, wine


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_complete_listing_is_priced(spark, data_root, folder):
    out = cars.car_price_valuation(spark, os.path.join(data_root, folder)).persist()
    listings = cars.parse_listings(cars.car_files(spark, os.path.join(data_root, folder)))
    assert out.count() == listings.dropna(subset=cars.LISTING_COLUMNS).count() > 0
    assert out.where("predicted_price is null").count() == 0
    if folder == "sf0.01":
        error, spread = out.agg(F.sqrt(F.avg((F.col("price") - F.col("predicted_price")) ** 2)), F.stddev("price")).first()
        assert error < spread
    out.unpersist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_income_audit_covers_everyone(spark, data_root, folder):
    people = census.census(spark, os.path.join(data_root, folder))
    out = census.census_income_bias_audit(spark, os.path.join(data_root, folder)).collect()
    totals = {a: (sum(r.people for r in out if r.attribute == a), round(sum(r.people * r.predicted_share for r in out if r.attribute == a)))
              for a in census.AUDITED_COLUMNS}
    assert len(set(totals.values())) == 1 and totals["sex"][0] == census.labelled_people(people).count()
    if folder == "sf0.01":
        sexes = [r for r in out if r.attribute == "sex"]
        positives = sum(r.people * r.actual_share for r in sexes)
        hits = sum(r.people * r.actual_share * r.true_positive_rate for r in sexes if r.true_positive_rate is not None)
        false = sum(r.people * (1 - r.actual_share) * r.false_positive_rate for r in sexes if r.false_positive_rate is not None)
        assert hits / positives > false / (totals["sex"][0] - positives)


def test_forest_depths_of_passengers(spark, sf001):
    rows = passengers.titanic_forest(spark, sf001).collect()
    assert sorted(r.max_depth for r in rows) == [2, 4, 6, 8, 10]
    best = max(rows, key=lambda r: (r.cv_auc, -r.max_depth))
    assert [r for r in rows if r.chosen] == [best] and best.test_auc > 0.5
    assert all(r.test_auc is None for r in rows if r is not best)


def test_wine_classifier_and_its_noise_test(spark, sf001):
    fit = wine.wine_multiclass_fit(spark, sf001).first()
    complete = wine.wine(spark, sf001).dropna()
    n = complete.count()
    assert (fit.n_test, fit.n_train) == (-(-n // 5), n - -(-n // 5))
    assert fit.accuracy > complete.groupBy("Wine").count().agg(F.max("count")).first()[0] / n
    noise = wine.wine_noise_robustness(spark, sf001).first()
    assert noise.trials == 50 and noise.ci_low <= noise.mean_accuracy <= noise.ci_high
    assert noise.ci_high - noise.ci_low == pytest.approx(2 * 1.959964 * noise.std_error) and noise.mean_accuracy < noise.clean_accuracy
