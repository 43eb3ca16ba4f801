"""Records that were delivered more than once, on made-up rows."""

from tablelearn.sources.tables import distinct_copies


def test_copies_count_once_and_are_held_once(spark):
    rows = spark.createDataFrame([(1, 5, None, "x"), (1, 5, None, "x"), (2, 5, None, "y")], "id long, a int, b double, c string")
    kept = distinct_copies(rows, ["id", "a", "b"])
    assert sorted(map(tuple, kept.collect())) == [(1, 5, None), (2, 5, None)]
    # no column is kept a second time next to the key
    assert "first(" not in kept._jdf.queryExecution().executedPlan().toString()
