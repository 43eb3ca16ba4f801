import math

from pyspark.sql import functions as F

from tablelearn.plans import passenger_models as M
from tablelearn.plans.passengers import passenger_folds
from tablelearn.sources.tables import read_records
from tests.conftest import duck_for, scale_dir


def _holdout(spark, data_dir):
    """Rule features of the training passengers split into fold 0 (held out) and the rest."""
    train, _ = M.rule_training_rows(spark, data_dir)
    folds = passenger_folds(spark, data_dir)
    labelled = train.join(folds, "PassengerId")
    return labelled.where("fold <> 0").drop("fold"), labelled.where("fold = 0").drop("fold")


def _accuracy_and_majority(pred, held):
    truth = held.select("PassengerId", F.col("Survived").alias("truth"))
    joined = pred.join(truth, "PassengerId")
    acc = joined.agg(F.avg((F.col("Survived") == F.col("truth")).cast("double"))).first()[0]
    share = truth.agg(F.avg("truth")).first()[0]
    return acc, max(share, 1 - share)


def test_rule_logistic_beats_majority(spark):
    fit_rows, held = _holdout(spark, scale_dir("sf0.01"))
    acc, majority = _accuracy_and_majority(M.rule_logistic_predictions(fit_rows, held), held)
    assert acc > majority + 0.05


def test_rule_forest_beats_majority(spark):
    fit_rows, held = _holdout(spark, scale_dir("sf0.01"))
    acc, majority = _accuracy_and_majority(M.rule_forest_predictions(fit_rows, held, trees=20), held)
    assert acc > majority + 0.05


def test_prediction_file_covers_every_query_passenger(spark, tmp_path):
    data_dir = scale_dir("sf0.001")
    out = M.passenger_rule_logistic(spark, data_dir, str(tmp_path))
    ids = read_records(spark, data_dir, "passenger_queries").select("PassengerId")
    assert out.count() == ids.count() and out.join(ids, "PassengerId").count() == ids.count()
    assert {r["Survived"] for r in out.collect()} <= {0, 1}
    header = next(p for p in (tmp_path).rglob("part-*.csv")).read_text().splitlines()[0]
    assert header == "PassengerId,Survived"


def test_age_model_keeps_known_ages_and_stays_in_range(spark):
    data_dir = scale_dir("sf0.001")
    out = M.passenger_age_model_fill(spark, data_dir)
    con = duck_for(data_dir)
    known = dict(con.execute("SELECT PassengerId, Age FROM passengers WHERE Age IS NOT NULL UNION "
                             "SELECT PassengerId, Age FROM passenger_queries WHERE Age IS NOT NULL").fetchall())
    lo, hi = con.execute("SELECT min(Age), max(Age) FROM passengers").fetchone()
    rows = out.collect()
    assert len(rows) == len({r["PassengerId"] for r in rows})
    for r in rows:
        assert r["Age"] is not None
        if r["imputed"]:
            assert r["PassengerId"] not in known and lo - 1e-9 <= r["Age"] <= hi + 1e-9
        else:
            assert r["Age"] == known[r["PassengerId"]]


# Every imputed feature but the scaled age is fixed by the data alone.
FIXED_FEATURES_SQL = """
WITH p AS (SELECT DISTINCT * FROM passengers),
b AS (SELECT 'train' AS split, PassengerId, SibSp, Parch, Cabin, Embarked, Sex, Pclass, coalesce(Fare, 0) AS Fare FROM p
      UNION ALL SELECT 'test', PassengerId, SibSp, Parch, Cabin, Embarked, Sex, Pclass, coalesce(Fare, 0)
      FROM passenger_queries),
m AS (SELECT split, avg(Fare) AS mf, stddev_pop(Fare) AS sf FROM b GROUP BY split)
SELECT PassengerId, b.split, SibSp, Parch, (Cabin IS NULL)::INT, (Cabin IS NOT NULL)::INT,
       coalesce(Embarked = 'C', false)::INT, coalesce(Embarked = 'Q', false)::INT, coalesce(Embarked = 'S', false)::INT,
       (Sex = 'female')::INT, (Sex = 'male')::INT, (Pclass = 1)::INT, (Pclass = 2)::INT, (Pclass = 3)::INT,
       CASE WHEN sf = 0 THEN 0.0 ELSE (Fare - mf) / sf END
FROM b JOIN m ON m.split = b.split
"""


def test_imputed_features_fixed_columns(spark):
    data_dir = scale_dir("odd")
    got = M.passenger_imputed_features(spark, data_dir).drop("Age_scaled")
    rows = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in got.collect())
    want = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                  for r in duck_for(data_dir).execute(FIXED_FEATURES_SQL).fetchall())
    assert rows == want
    scaled = M.passenger_imputed_features(spark, data_dir).groupBy("split").agg(
        F.avg("Age_scaled").alias("m"), F.stddev_pop("Age_scaled").alias("s")).collect()
    for r in scaled:
        assert abs(r["m"]) < 1e-9 and abs(r["s"] - 1) < 1e-9


def test_l1_coefficients_are_finite_and_named(spark):
    out = M.passenger_l1_coefficients(spark, scale_dir("sf0.001")).collect()
    assert [r["feature"] for r in out] == M.IMPUTED_FEATURES + ["intercept"]
    assert all(math.isfinite(r["coefficient"]) for r in out)


def test_bagged_prediction_needs_every_vote(spark, tmp_path):
    out = M.passenger_bagged_logistic(spark, scale_dir("sf0.001"), str(tmp_path)).collect()
    assert out
    for r in out:
        assert 0.0 <= r["vote_share"] <= 1.0
        assert abs(r["vote_share"] * M.BAGS - round(r["vote_share"] * M.BAGS)) < 1e-9
        assert r["Survived"] == (1 if r["vote_share"] == 1.0 else 0)
