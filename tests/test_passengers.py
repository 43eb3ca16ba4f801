import math

import pytest
from pyspark.sql import functions as F

from tablelearn.plans import passengers as P
from tablelearn.sources.tables import read_records, read_table
from tests.conftest import assert_same_as_sql, scale_dir

CASES = [
    (P.passengers_profile, P.PASSENGERS_PROFILE_SQL),
    (P.passengers_describe, P.PASSENGERS_DESCRIBE_SQL),
    (P.age_stats, P.AGE_STATS_SQL),
    (P.fare_median, P.FARE_MEDIAN_SQL),
    (P.survival_rate_by_value, P.SURVIVAL_RATE_BY_VALUE_SQL),
    (P.fare_by_survival, P.FARE_BY_SURVIVAL_SQL),
    (P.survival_counts_by_embarked, P.SURVIVAL_COUNTS_BY_EMBARKED_SQL),
    (P.age_histogram, P.AGE_HISTOGRAM_SQL),
    (P.fare_histogram, P.FARE_HISTOGRAM_SQL),
    (P.age_density_by_survival, P.AGE_DENSITY_BY_SURVIVAL_SQL),
    (P.survival_rate_by_age, P.SURVIVAL_RATE_BY_AGE_SQL),
    (P.survival_rate_by_person, P.SURVIVAL_RATE_BY_PERSON_SQL),
    (P.embarked_mode_fill, P.EMBARKED_MODE_FILL_SQL),
    (P.fare_median_fill, P.FARE_MEDIAN_FILL_SQL),
    (P.age_random_fill, P.AGE_RANDOM_FILL_SQL),
    (P.passenger_one_hot, P.PASSENGER_ONE_HOT_SQL),
    (P.passenger_one_hot_baseline, P.PASSENGER_ONE_HOT_BASELINE_SQL),
    (P.standardize_age_fare, P.STANDARDIZE_AGE_FARE_SQL),
    (P.passenger_flags, P.PASSENGER_FLAGS_SQL),
    (P.passenger_csv_roundtrip, P.PASSENGER_CSV_ROUNDTRIP_SQL),
    (P.passenger_rule_features, P.PASSENGER_RULE_FEATURES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    data_dir = scale_dir(scale)
    assert_same_as_sql(job(spark, data_dir), sql, data_dir)


def test_folds_are_stratified_and_stable(spark):
    data_dir = scale_dir("sf0.01")
    folds = P.passenger_folds(spark, data_dir)
    again = {r["PassengerId"]: r["fold"] for r in P.passenger_folds(spark, data_dir).collect()}
    assert {r["PassengerId"]: r["fold"] for r in folds.collect()} == again
    labels = read_records(spark, data_dir, "passengers").select("PassengerId", "Survived")
    assert folds.count() == labels.count()
    sizes = folds.join(labels, "PassengerId").groupBy("Survived", "fold").count().collect()
    for label in {r["Survived"] for r in sizes}:
        counts = [r["count"] for r in sizes if r["Survived"] == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_bootstrap_interval_is_near_normal_interval(spark):
    out = P.survival_rate_interval(spark, scale_dir("sf0.01")).collect()
    assert {r["Embarked"] for r in out} <= {"S", "C", "Q"}
    for r in out:
        half = 1.96 * math.sqrt(r["rate"] * (1 - r["rate"]) / r["rows"])
        slack = 0.02 + 0.2 * half
        assert 0 <= r["low"] <= r["rate"] <= r["high"] <= 1
        assert abs(r["low"] - (r["rate"] - half)) <= slack
        assert abs(r["high"] - (r["rate"] + half)) <= slack


def test_random_ages_spread_over_the_range(spark):
    df = P.age_random_fill(spark, scale_dir("sf0.1")).where("filled AND table = 'passengers'")
    ages = [r["Age"] for r in df.collect()]
    train = read_records(spark, scale_dir("sf0.1"), "passengers")
    m, s = train.agg(F.avg("Age"), F.stddev_samp("Age")).first()
    lo, hi = math.trunc(m - 3 * s), math.trunc(m + 3 * s)
    assert all(lo <= a < hi for a in ages)
    # Halves of the range get about the same number of draws.
    mid = (lo + hi) / 2
    below = sum(a < mid for a in ages)
    assert abs(below / len(ages) - 0.5) < 0.1
