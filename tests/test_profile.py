"""Summaries on tables that are empty, all null or full of values on bin edges."""

from pyspark.sql import functions as F

from tablelearn.operators import profile
from tablelearn.operators.impute import fill_value, median_value
from tablelearn.plans.holdout import user_lists


def test_median_of_no_known_values(spark):
    fares = spark.createDataFrame([(1, None), (2, None)], "id int, fare double")
    assert median_value(fares, "fare") is None
    assert [r[0] for r in fares.select(fill_value(F.col("fare"), None)).collect()] == [None, None]


def test_describe_an_empty_table(spark):
    rows = profile.describe_numeric(spark.createDataFrame([], "a int, b double, c string")).collect()
    assert [tuple(r) for r in rows] == [("a", 0, *[None] * 7), ("b", 0, *[None] * 7)]


def test_whole_numbers_on_bin_edges(spark):
    ages = spark.createDataFrame([(float(a),) for a in range(78)], "age double")
    counts = {r["bin"]: r["count"] for r in profile.equal_width_histogram(ages, "age", 70).collect()}
    # 33 opens the bin that covers [33, 34.1), as 77 years make 70 bins of 1.1
    assert counts[31] == 2 and counts[30] == 1
    assert sum(counts.values()) == 78 and len(counts) == 70


def test_approximate_quantiles_without_values(spark):
    rows = profile.approx_quantiles(spark.createDataFrame([(None,)], "x double"), "x", [0.25, 0.5]).collect()
    assert [tuple(r) for r in rows] == [(0.25, 0, None), (0.5, 0, None)]


def test_user_lists_from_own_history(spark):
    # Made-up searches: user 1 clicked 7 twice and booked 8 once, then booked 7 and 9 later; user 2 has no history.
    events = [(1, "2014-01-05", 0, 7), (1, "2014-01-06", 0, 7), (1, "2014-02-01", 1, 8), (1, "2014-09-01", 1, 7),
              (1, "2014-09-02", 1, 9), (2, "2014-10-01", 1, 7), (3, "2014-03-01", 1, 9)]
    searches = spark.createDataFrame(events, "user_id long, day string, is_booking int, hotel_cluster int").withColumn(
        "date_time", F.col("day").cast("timestamp_ntz"))
    rows = {r["user_id"]: r for r in user_lists(searches).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["truth"] == [7, 9] and rows[1]["personal"] == [8, 7] and rows[1]["merged"] == [8, 7, 9]
    assert rows[2]["personal"] == [] and rows[2]["merged"] == [7, 9, 8]
