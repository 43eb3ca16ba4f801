from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from tablelearn.functions.scalars import composite_key
from tablelearn.operators.table import accuracy, select_matching
from tablelearn.plans import passenger_models as M
from tests.conftest import scale_dir


def test_select_matching_keeps_table_order_and_case(spark):
    # A made-up row whose column names differ in case.
    df = spark.createDataFrame([(1, 2.0, 3, 4, 5.0)], "PassengerId int, Room_size double, Deck_A int, deck_b int, "
                                                  "Price double")
    out = select_matching(df, "(Room|Deck)_\\w+|Price", keep=["PassengerId"])
    assert out.columns == ["PassengerId", "Room_size", "Deck_A", "Price"]


def test_composite_key_text(spark):
    df = spark.createDataFrame([(1, 2.5, "a"), (3, None, "b")], "x int, y double, z string")
    keys = [r[0] for r in df.select(composite_key(F.col("x"), F.col("y"), F.col("z"))).collect()]
    assert keys == ["1_2.5_a", "3_b"]


def test_accuracy_counts_pairs_only(spark):
    pred = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "id long, p int")
    truth = spark.createDataFrame([(1, 0), (2, 0), (4, 1)], "id long, t int")
    row = accuracy(pred, truth, "id", "p", "t").first()
    assert row["rows"] == 2 and row["accuracy"] == 0.5


def test_saved_forest_predicts_the_same_after_reload(spark, tmp_path):
    data_dir = scale_dir("sf0.001")
    train, test = M.rule_training_rows(spark, data_dir)
    model = M.fit_rule_forest(train, trees=5)
    model.write().save(str(tmp_path / "model"))
    again = RandomForestClassificationModel.load(str(tmp_path / "model"))
    assert sorted(M.rule_predictions(model, test).collect()) == sorted(M.rule_predictions(again, test).collect())
