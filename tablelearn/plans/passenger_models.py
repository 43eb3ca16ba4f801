"""Survival models for passengers.

Two feature sets feed them:

* the nine rule-based features (``passengers.rule_features``) feed an L2
  logistic regression and a 100-tree random forest grown on counted passengers;
* fourteen imputed features -- ages predicted by a random forest regressor,
  one-hot categories and scaled age and fare -- feed an L1 logistic
  regression and a bag of 20 of them fitted on bootstrap weights.

Logistic regressions and forests are MLlib models; only coefficients and trees reach the driver.
Predictions are written as ``PassengerId,Survived`` CSV files.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.scalars import hash_uniform, poisson_draw, presence_flag
from tablelearn.operators.trees import Boosting, Trial, binned, binned_counts, fitted_nodes, forest_means, held_out_scores, quantile_cuts
from tablelearn.operators.classify import (
    assemble,
    fit_logistic,
    linear_vote,
    save_model,
    scored_labels,
    rebalanced,
)
from tablelearn.operators.logistic import fit_l1_models
from tablelearn.operators.voting_forests import fit_voting_forest
from tablelearn.operators.encode import one_hot_named, population_moments, standardized
from tablelearn.plans.passengers import RULE_FEATURES, passenger_folds, rule_features
from tablelearn.session import new_output_dir
from tablelearn.sources.csv import write_and_reload, write_csv
from tablelearn.sources.tables import read_records

LABEL = "Survived"
PENALTY_C = 1.0
L1_TOL = 1e-6
FOREST_TREES = 100
FOREST_SEED = 1912
# MLlib's deepest tree; the forests are meant to grow without a depth limit.
FOREST_MAX_DEPTH = 30
FOREST_BINS = 64
AGE_TREES = 2000
AGE_SEED = 0
AGE_PREDICTORS = ["Fare", "Parch", "SibSp", "Pclass"]
AGE_BINS = 100
BAGS = 20
BAG_SHARE = 0.8
BAG_SEED = 2017

IMPUTED_FEATURES = ["SibSp", "Parch", "Cabin_No", "Cabin_Yes", "Embarked_C", "Embarked_Q", "Embarked_S",
                    "Sex_female", "Sex_male", "Pclass_1", "Pclass_2", "Pclass_3", "Age_scaled", "Fare_scaled"]

PREDICTION_SCHEMA = T.StructType([T.StructField("PassengerId", T.LongType()), T.StructField(LABEL, T.IntegerType())])


def write_survival(spark: SparkSession, predictions: DataFrame, path: str) -> DataFrame:
    """Write PassengerId,Survived CSV and return the rows as read back from the files."""
    return write_and_reload(spark, predictions.select("PassengerId", LABEL), path, PREDICTION_SCHEMA)


# Rule-based features.

def rule_training_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(training features with the label, query features)."""
    train = rule_features(read_records(spark, data_dir, "passengers"), "train", carry=[LABEL])
    test = rule_features(read_records(spark, data_dir, "passenger_queries"), "test")
    return train, test


def _rule_rows(train: DataFrame) -> DataFrame:
    return train.select(F.col(LABEL).cast("double").alias("label"), assemble(train, RULE_FEATURES))


def fit_rule_logistic(train: DataFrame):
    """L2 logistic regression (C = 1) of survival on the nine rule-based features."""
    rows = _rule_rows(train)
    n = rows.count()
    rows = rebalanced(rows).persist()
    try:
        return fit_logistic(rows, PENALTY_C, n, penalty="l2")
    finally:
        rows.unpersist()


def fit_rule_forest(train: DataFrame, trees: int = FOREST_TREES):
    """Random forest of ``trees`` fully grown trees on the nine rule-based features."""
    return fit_voting_forest(train, RULE_FEATURES, LABEL, trees, FOREST_SEED, FOREST_MAX_DEPTH, FOREST_BINS,
                             new_output_dir(train.sparkSession, "rule-forest"))


def rule_predictions(model, test: DataFrame) -> DataFrame:
    """PassengerId, Survived of a fitted rule-feature model (probability above 0.5 or majority vote)."""
    return scored_labels(model, test.select("PassengerId", assemble(test, RULE_FEATURES)), "PassengerId", LABEL)


def rule_logistic_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    return rule_predictions(fit_rule_logistic(train), test)


def rule_forest_predictions(train: DataFrame, test: DataFrame, trees: int = FOREST_TREES) -> DataFrame:
    return rule_predictions(fit_rule_forest(train, trees), test)


def _fit_save_predict(spark: SparkSession, data_dir: str, output_dir: str | None, job: str, fit) -> DataFrame:
    """Fit on the training passengers, save the model, and write and return the query predictions."""
    train, test = rule_training_rows(spark, data_dir)
    base = new_output_dir(spark, job, output_dir)
    model = fit(train)
    save_model(model, f"{base}/model")
    return write_survival(spark, rule_predictions(model, test), f"{base}/predictions")


def passenger_rule_logistic(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _fit_save_predict(spark, data_dir, output_dir, "passenger_rule_logistic", fit_rule_logistic)


def passenger_rule_forest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _fit_save_predict(spark, data_dir, output_dir, "passenger_rule_forest", fit_rule_forest)


# Boosted trees on the rule-based features, tuned over a grid.

GRID_RATES, GRID_DEPTHS, GRID_WEIGHTS, GRID_TREES = (0.05, 0.1, 0.15), (5, 8), (3, 11), (100, 300, 500, 800)
GRID_SEED = 1337
# Age and fare take 32 bins each and the flags two, so a fit reads at most some 100,000 combinations.
GRID_BINS = 32


def grid_scores(train: DataFrame, folds: DataFrame, n_folds: int = 5, trees: Sequence[int] = GRID_TREES) -> tuple[DataFrame, list, list[tuple]]:
    """Held-out accuracy of every setting (a mean over the folds), with the binned records and the cuts."""
    cuts = quantile_cuts(train, RULE_FEATURES, GRID_BINS)
    counts = binned_counts(train.join(folds, "PassengerId"), RULE_FEATURES, cuts, LABEL, F.col("fold")).persist()
    grid = list(product(GRID_RATES, GRID_DEPTHS, GRID_WEIGHTS))
    trials = [Trial(boosting(*setting, max(trees)), fold) for setting in grid for fold in range(n_folds)]
    scores = held_out_scores(counts, trials, trees).where("held > 0").withColumn("setting", F.floor(F.col("trial") / n_folds))
    means = {(r["setting"], r["rounds"]): r["mean"] for r in
             scores.groupBy("setting", "rounds").agg(F.avg(F.col("correct") / F.col("held")).alias("mean")).collect()}
    return counts, cuts, [(*setting, n, means.get((i, n), 0.0)) for i, setting in enumerate(grid) for n in trees]


def boosting(rate: float, depth: int, weight: float, trees: int) -> Boosting:
    return Boosting(rate, depth, weight, trees, row_share=0.9, feature_share=0.5, seed=GRID_SEED)


def passenger_grid_search(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cross-validated accuracy of 48 boosted-tree settings; the best is fitted on all passengers and saved.

    A fit with the most trees also scores the smaller numbers of trees, so 60 fits serve 240 combinations of setting
    and fold.  The saved model is a table of nodes, read by ``BoostedTrees``.
    """
    train = rule_features(read_records(spark, data_dir, "passengers"), "train", carry=[LABEL]).persist()
    counts, cuts, rows = grid_scores(train, passenger_folds(spark, data_dir))
    best = max(rows, key=lambda row: row[-1])  # the first of equals
    fitted_nodes(counts, boosting(*best[:4]), cuts).write.parquet(f"{new_output_dir(spark, 'passenger_grid_search', output_dir)}/model")
    counts.unpersist()
    train.unpersist()
    return spark.createDataFrame([(*row, row is best) for row in rows],
                                 "learning_rate double, max_depth int, min_child_weight int, trees int, mean_accuracy double, best boolean")


# Model-imputed features.

def _age_bins(df: DataFrame, cuts: list[list[float]]) -> Column:
    return binned([F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in AGE_PREDICTORS], cuts)


class AgeModel:
    """Ages that a forest of 2000 trees predicts from fare (null as 0), Parch, SibSp and Pclass.

    The forest learns from the known ages of ``train``.  It is asked once for every combination of the binned
    predictors that occurs in ``tables`` without an age, and its answers are stored.
    """

    def __init__(self, train: DataFrame, tables: Sequence[DataFrame]):
        spark = train.sparkSession
        known = train.where(F.col("Age").isNotNull())
        filled = known.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in AGE_PREDICTORS])
        self.cuts = quantile_cuts(filled, AGE_PREDICTORS, AGE_BINS)
        asked = [t.where(F.col("Age").isNull()).select(_age_bins(t, self.cuts).alias("bins")) for t in tables]
        means = forest_means(known.select(_age_bins(known, self.cuts).alias("bins"), "Age"), reduce(DataFrame.unionByName, asked),
                             "Age", AGE_TREES, AGE_SEED)
        path = new_output_dir(spark, "age-model")
        means.write.parquet(path)
        self.means = spark.read.parquet(path)

    def fill(self, df: DataFrame) -> DataFrame:
        """``df`` with null ages replaced by the model's prediction and an ``imputed`` flag."""
        bins = F.when(F.col("Age").isNull(), _age_bins(df, self.cuts))
        joined = df.withColumn("bins", bins).join(self.means, "bins", "left")
        return joined.select(*[c for c in df.columns if c != "Age"], F.coalesce(F.col("Age").cast("double"), F.col("prediction")).alias("Age"),
                             F.col("Age").isNull().alias("imputed"))


def passenger_age_model_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """PassengerId, Age (known or predicted) and imputed, for both tables."""
    tables = [read_records(spark, data_dir, name) for name in ["passengers", "passenger_queries"]]
    model = AgeModel(tables[0], tables)
    return reduce(DataFrame.unionByName, [model.fill(t).select("PassengerId", "Age", "imputed") for t in tables])


def imputed_features(df: DataFrame, split: str, ages: AgeModel, carry: tuple = ()) -> DataFrame:
    """The fourteen features of one table; ages and fares scaled by that table's own moments."""
    filled = ages.fill(df.withColumn("Fare", F.coalesce(F.col("Fare"), F.lit(0.0))))
    moments = population_moments(filled, ["Age", "Fare"])
    named = one_hot_named(presence_flag(F.col("Cabin")), ["No", "Yes"], "Cabin")
    named.update(one_hot_named(F.col("Embarked"), ["C", "Q", "S"], "Embarked"))
    named.update(one_hot_named(F.col("Sex"), ["female", "male"], "Sex"))
    named.update(one_hot_named(F.col("Pclass"), [1, 2, 3], "Pclass"))
    return filled.select(
        "PassengerId", F.lit(split).alias("split"), "SibSp", "Parch",
        *[named[c].alias(c) for c in IMPUTED_FEATURES if c in named],
        standardized(F.col("Age"), *moments["Age"]).alias("Age_scaled"),
        standardized(F.col("Fare"), *moments["Fare"]).alias("Fare_scaled"), *carry)


def imputed_training_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    train, test = (read_records(spark, data_dir, name) for name in ["passengers", "passenger_queries"])
    model = AgeModel(train, [train, test])
    return imputed_features(train, "train", model, (LABEL,)), imputed_features(test, "test", model)


def passenger_imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = imputed_training_rows(spark, data_dir)
    return train.drop(LABEL).unionByName(test)


def fit_l1_logistic(train: DataFrame, weights: Column | None = None, models: int = 1) -> list[tuple[list[float], float]]:
    """(coefficients, intercept) of each L1 logistic regression (C = 1) on the fourteen features.

    ``weights`` is an array with a row's weight in each of the ``models``; without it, all rows count alike.
    """
    weights = F.array(F.lit(1.0)) if weights is None else weights
    rows = rebalanced(train.select(F.col(LABEL).cast("double").alias("label"), F.array(*[F.col(c).cast("double") for c in IMPUTED_FEATURES]).alias("features"),
                                   weights.cast("array<double>").alias("weights"))).persist()
    try:
        fitted = fit_l1_models(rows, len(IMPUTED_FEATURES), models, PENALTY_C, L1_TOL)
    finally:
        rows.unpersist()
    return [(list(map(float, m[:-1])), float(m[-1])) for m in fitted]


def passenger_l1_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One coefficient per feature and the intercept of an L1 logistic regression (C = 1)."""
    passengers = read_records(spark, data_dir, "passengers")
    [(coefficients, intercept)] = fit_l1_logistic(imputed_features(passengers, "train", AgeModel(passengers, [passengers]), (LABEL,)))
    return spark.createDataFrame([*zip(IMPUTED_FEATURES, coefficients), ("intercept", intercept)], "feature string, coefficient double")


def bag_weights(bags: int = BAGS, seed: int = BAG_SEED) -> Column:
    """How often each bag draws a passenger: Poisson(0.8) counts from a hash of (seed, bag, PassengerId), the distributed
    form of drawing 80% of the rows with replacement."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(bags - 1)), lambda bag: hash_uniform(seed, bag, F.col("PassengerId")))
    return F.transform(draws, lambda u: poisson_draw(u, BAG_SHARE))


def mean_vote(models: Sequence[tuple[list[float], float]]) -> Column:
    """The share of linear ``models`` that vote 1."""
    votes = [linear_vote(coefficients, intercept, IMPUTED_FEATURES) for coefficients, intercept in models]
    return reduce(Column.__add__, votes) / F.lit(float(len(votes)))


def bagged_votes(train: DataFrame, test: DataFrame, bags: int = BAGS, seed: int = BAG_SEED) -> DataFrame:
    """PassengerId, Survived (1 only if every model votes 1) and vote_share of ``bags`` L1 models, fitted together."""
    share = mean_vote(fit_l1_logistic(train, bag_weights(bags, seed), bags)).alias("vote_share")
    return test.select("PassengerId", share).select(
        "PassengerId", F.floor(F.col("vote_share")).cast("int").alias(LABEL), "vote_share")


def passenger_bagged_logistic(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bagged predictions; the CSV holds PassengerId,Survived and the returned table adds vote_share.

    The votes are computed once into a Parquet table; the CSV and the result both read it.
    """
    train, test = imputed_training_rows(spark, data_dir)
    base = new_output_dir(spark, "passenger_bagged_logistic", output_dir)
    bagged_votes(train, test).write.parquet(f"{base}/votes")
    votes = spark.read.parquet(f"{base}/votes")
    write_csv(votes.select("PassengerId", LABEL), f"{base}/predictions")
    return votes


# Which classifier to submit.

def compared_classifiers(rule_rows: DataFrame, imputed_rows: DataFrame, folds: DataFrame, n_folds: int = 5,
                         forest_trees: int = FOREST_TREES, bags: int = BAGS) -> DataFrame:
    """PassengerId, model and whether the model, fitted without the passenger's fold, predicts the passenger's label."""
    rule, imputed = (rebalanced(rows.join(folds, "PassengerId")).persist() for rows in [rule_rows, imputed_rows])
    parts = []
    for name, fit in [("rule_logistic", fit_rule_logistic), ("rule_forest", partial(fit_rule_forest, trees=forest_trees))]:
        with ThreadPoolExecutor(n_folds) as pool:
            models = list(pool.map(lambda fold: fit(rule.where(F.col("fold") != fold)), range(n_folds)))
        for fold, model in enumerate(models):
            held = rule.where(F.col("fold") == fold)
            predicted = rule_predictions(model, held).withColumnRenamed(LABEL, "predicted")
            parts.append(held.join(predicted, "PassengerId", "left").select("PassengerId", F.lit(name).alias("model"), LABEL, "predicted"))
    # the bags of all folds are fitted together; a bag gives the passengers of its own fold no weight
    none = F.array_repeat(F.lit(0), bags)
    weights = F.concat(*[F.when(F.col("fold") != fold, F.col("bags")).otherwise(none) for fold in range(n_folds)])
    models = fit_l1_logistic(imputed.withColumn("bags", bag_weights(bags)), weights, n_folds * bags)
    for fold in range(n_folds):
        vote = F.floor(mean_vote(models[fold * bags:(fold + 1) * bags])).cast("int")
        parts.append(imputed.where(F.col("fold") == fold).select("PassengerId", F.lit("bagged_logistic").alias("model"), LABEL, vote.alias("predicted")))
    return reduce(DataFrame.unionByName, parts).select(
        "PassengerId", "model", F.coalesce(F.col("predicted") == F.col(LABEL), F.lit(False)).alias("correct"))


def passenger_compare_classifiers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cross-validated accuracy of the two rule-based classifiers and the bagged one.

    Every passenger is predicted once by each, from models fitted on the other four folds; the single predictions are stored.
    """
    passengers = read_records(spark, data_dir, "passengers")
    imputed = imputed_features(passengers, "train", AgeModel(passengers, [passengers]), (LABEL,))
    path = new_output_dir(spark, "passenger_compare_classifiers", output_dir)
    compared_classifiers(rule_features(passengers, "train", carry=[LABEL]), imputed, passenger_folds(spark, data_dir)).write.parquet(path)
    names = spark.createDataFrame([("rule_logistic",), ("rule_forest",), ("bagged_logistic",)], "model string")
    counts = spark.read.parquet(path).groupBy("model").agg(F.count("*").alias("rows"), F.count_if("correct").alias("correct"))
    filled = names.join(counts, "model", "left").fillna(0, ["rows", "correct"])
    return filled.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")))
