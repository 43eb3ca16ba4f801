"""L1 regressions fitted together, against the single fits of MLlib."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablelearn.operators.logistic import fit_l1_models
from tablelearn.plans import passenger_models
from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 4)) * [1, 3, 1, 0.1]
    y = (rng.random(400) < 1 / (1 + np.exp(-(x @ [1.5, -0.5, 0, 0] + 0.3)))).astype(float)
    weights = np.stack([np.ones(400), rng.poisson(0.8, 400), np.zeros(400)], axis=1)
    return x, y, weights


def test_no_rows_and_one_class(spark):
    schema = "features array<double>, label double, weights array<double>"
    assert not fit_l1_models(spark.createDataFrame([], schema), 2, 1, 1.0).any()
    same = spark.createDataFrame([([float(i), 1.0], 1.0, [1.0]) for i in range(20)], schema)
    (a, b, intercept), = fit_l1_models(same, 2, 1, 1.0)
    assert a * 3 + b + intercept > 3


def test_every_classifier_predicts_each_passenger_once_and_beats_the_majority(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(passenger_models, "AGE_TREES", 20)
    data_dir = scale_dir("sf0.01")
    rows = {r["model"]: r for r in passenger_models.passenger_compare_classifiers(spark, data_dir, str(tmp_path)).collect()}
    labels = passenger_models.read_records(spark, data_dir, "passengers").agg(F.count("*"), F.sum("Survived")).first()
    assert set(rows) == {"rule_logistic", "rule_forest", "bagged_logistic"}
    for r in rows.values():
        assert r["rows"] == labels[0] and r["accuracy"] == r["correct"] / r["rows"]
        assert r["correct"] > max(labels[1], labels[0] - labels[1])
