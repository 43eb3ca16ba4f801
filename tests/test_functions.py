import pytest
from pyspark.sql import functions as F

from tablelearn.functions import lists, scalars

AP_CASES = [
    ([1], [1, 2, 3], 5, 1.0),
    ([3], [1, 2, 3], 5, 1 / 3),
    ([6], [1, 2, 3, 4, 5, 6], 5, 0.0),
    ([1], [1, 1, 1], 5, 1.0),
    ([1, 2], [1, 3, 2], 5, 5 / 6),
    ([1, 2], [1, 1, 2], 5, 5 / 6),
    ([1, 1], [1], 5, 0.5),
    ([1, 2, 3], [1, 2], 2, 1.0),
    ([], [1], 5, 0.0),
    ([1], [], 5, 0.0),
]


def brute_ap(actual, predicted, k):
    """Ranks at which true items first appear; the j-th of them adds j / rank."""
    first_ranks = {item: rank for rank, item in reversed(list(enumerate(predicted[:k], start=1)))}
    found = sorted(first_ranks[item] for item in set(actual) & set(first_ranks))
    return sum(j / rank for j, rank in enumerate(found, start=1)) / max(1, min(len(actual), k))


@pytest.mark.parametrize("actual,predicted,k,expected", AP_CASES)
def test_average_precision_cases(spark, actual, predicted, k, expected):
    df = spark.createDataFrame([(actual, predicted)], "a array<int>, p array<int>")
    got = df.select(lists.average_precision_at_k(F.col("a"), F.col("p"), k)).first()[0]
    assert got == pytest.approx(expected)
    assert brute_ap(actual, predicted, k) == pytest.approx(expected)


def test_average_precision_random_against_brute_force(spark):
    import random
    rng = random.Random(7)
    rows = [([rng.randrange(6) for _ in range(rng.randrange(4))],
             [rng.randrange(6) for _ in range(rng.randrange(8))]) for _ in range(300)]
    df = spark.createDataFrame(rows, "a array<int>, p array<int>")
    got = [r[0] for r in df.select(lists.average_precision_at_k(F.col("a"), F.col("p"), 5)).collect()]
    assert got == pytest.approx([brute_ap(a, p, 5) for a, p in rows])


def test_dedupe_and_merge(spark):
    df = spark.createDataFrame([([8, 6, 8, 9, 6, 11], [7], [3, 7, 9], [1, 3, 2, 4, 5])],
                               "s array<int>, a array<int>, b array<int>, c array<int>")
    row = df.select(lists.dedupe_list(F.col("s")).alias("d"),
                    lists.dedupe_list(F.col("s"), lambda x: x % 2).alias("parity"),
                    lists.merge_ranked_lists(F.col("a"), F.col("b"), F.col("c")).alias("m"),
                    lists.merge_ranked_lists(F.lit(None).cast("array<int>"), F.col("a")).alias("n"),
                    lists.format_list(F.col("a")).alias("f")).first()
    assert row["d"] == [8, 6, 9, 11]
    assert row["parity"] == [8, 9]
    assert row["m"] == [7, 3, 9, 1, 2]
    assert row["n"] == [7]
    assert row["f"] == "7"


def test_scalars(spark):
    df = spark.createDataFrame([(7.9, 15.0, "male"), (-7.9, 16.0, "male"), (None, None, "female")],
                               "x double, age double, sex string")
    rows = df.select(scalars.truncate_to_int(F.col("x")),
                     scalars.threshold_category(F.col("age"), F.col("sex"))).collect()
    assert [tuple(r) for r in rows] == [(7, "child"), (-7, "male"), (None, None)]


def test_hash_uniform_matches_duckdb(spark):
    import duckdb
    got = [r[0] for r in spark.range(1, 50).select(scalars.hash_uniform(5, F.col("id"))).collect()]
    exp = [r[0] for r in duckdb.sql(
        f"SELECT {scalars.hash_uniform_sql(5, 'range')} FROM range(1, 50) ORDER BY range").fetchall()]
    assert got == pytest.approx(exp)
    assert all(0 <= g < 1 for g in got)
