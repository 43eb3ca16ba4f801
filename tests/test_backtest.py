"""Backtests of the recommender against SQL and a plain replay."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablelearn.plans import backtest
from tablelearn.plans.recommend import EXACT_KEYS
from tests.conftest import assert_same_as_sql, duck_for, scale_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_click_weights_equal_sql(spark, name):
    data_dir = scale_dir(name)
    got = backtest.click_weight_search(spark, data_dir)
    assert_same_as_sql(got, backtest.CLICK_WEIGHT_SEARCH_SQL, data_dir)


def test_click_weights_without_searches(spark):
    empty = spark.createDataFrame([], "srch_destination_id long, hotel_cluster int, date_time timestamp_ntz, is_booking int")
    rows = backtest.click_weights(empty).orderBy("weight_pct").collect()
    assert [tuple(r) for r in rows] == [(w, 0, 0.0, w == 0) for w in range(0, 101, 5)]


def test_click_weights_of_odd_rows(spark):
    # Made-up searches: destination 1 has a tie at 50 %, 2 no history and 3 no later booking; one destination is unknown.
    events = [(1, 7, "2014-01-05", 0), (1, 7, "2014-01-06", 0), (1, 8, "2014-01-07", 1), (1, 9, "2014-01-08", None), (1, 7, "2014-09-01", 1),
              (2, 9, "2014-09-01", 1), (3, 9, "2014-01-05", 1), (None, 3, "2014-01-05", 1), (None, 3, "2014-09-01", 1), (3, 9, "2014-09-01", 0)]
    searches = spark.createDataFrame(events, "srch_destination_id long, hotel_cluster int, day string, is_booking int").withColumn(
        "date_time", F.col("day").cast("timestamp_ntz"))
    weights = backtest.click_weights(searches)
    assert [tuple(r) for r in weights.orderBy("weight_pct").collect()] == [
        (w, 3, (0.5 if w < 50 else 1.0) / 3 + 1 / 3, w == 50) for w in range(0, 101, 5)]
    # rows are repeated for each weight only where they are ranked
    assert not re.search(r"hashpartitioning\(srch_destination_id#\w+, weight_pct", weights._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_completed_lists_equal_sql(spark, name):
    data_dir = scale_dir(name)
    assert_same_as_sql(backtest.thin_destination_top5(spark, data_dir), backtest.THIN_DESTINATION_TOP5_SQL, data_dir)


def replayed(rows):
    """MAP@5 per day and strategy, one booking after the other."""
    by_day = defaultdict(list)
    for r in rows:
        by_day[r["date_time"].date()].append(r)
    scores, exact, overall, result = defaultdict(Counter), defaultdict(set), Counter(), {}

    def best(counts):
        return sorted(counts, key=lambda c: (-counts[c], c))[:5]
    for day in sorted(by_day):
        aps = defaultdict(list)
        popular = best(overall)
        for r in by_day[day]:
            if r["is_booking"] == 1:
                destination = best(scores[r["srch_destination_id"]])
                merged = list(dict.fromkeys([*sorted(exact[tuple(r[k] for k in EXACT_KEYS)]), *destination, *popular]))[:5]
                for name, items in [("popular", popular), ("destination", destination), ("merged", merged)]:
                    aps[name].append(1 / (items.index(r["hotel_cluster"]) + 1) if r["hotel_cluster"] in items else 0)
        for name, values in aps.items():
            result[day, name] = (len(values), sum(values) / len(values))
        for r in by_day[day]:
            scores[r["srch_destination_id"]][r["hotel_cluster"]] += {1: 100, 0: 15}.get(r["is_booking"], 0)
            overall[r["hotel_cluster"]] += 1
            if all(r[k] is not None for k in EXACT_KEYS):
                exact[tuple(r[k] for k in EXACT_KEYS)].add(r["hotel_cluster"])
    return result


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_daily_backtest_equals_a_replay(spark, name):
    data_dir = scale_dir(name)
    rows = duck_for(data_dir).execute("SELECT DISTINCT * FROM searches").to_arrow_table().to_pylist()
    got = {(r["day"], r["strategy"]): (r["bookings"], r["map5"]) for r in backtest.recommender_daily_backtest(spark, data_dir).collect()}
    expected = replayed(rows)
    assert got.keys() == expected.keys()
    assert all(got[key] == pytest.approx(expected[key]) for key in expected)
