import pytest

from tablelearn.operators.profile import exact_quantiles


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    got = exact_quantiles(df, ["x"], [0.0, 0.25, 0.5, 1.0], accuracy=100)
    assert got["x"] == {0.0: 1.0, 0.25: 1.75, 0.5: 2.5, 1.0: 4.0}


def test_exact_quantiles_many_buckets_with_repeats(spark):
    import numpy as np
    values = [float(v % 37) for v in range(1000)] + [1e6]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, ["x"], [0.1, 0.33, 0.9], accuracy=20)
    for q in [0.1, 0.33, 0.9]:
        assert got["x"][q] == pytest.approx(float(np.quantile(values, q)))
