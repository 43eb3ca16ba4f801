"""Two-class forests of fully grown trees on counted records.

Records in the same bins are counted first.  A tree sees one row a combination of bins, so its time and size are
bounded by the number of these, however many records there are, and the trees of a forest grow side by side in tasks.
Every record is still drawn on its own for each tree's bootstrap sample, from the counts.

The grown trees are stored in the layout in which MLlib saves forests and loaded from there: scoring, saving and
loading are MLlib's.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.operators.trees import binned

# Trees that one task grows.
TASK_TREES = 4

NODES = "tree int, node int, feature int, last int, low int, high int, others double, ones double, gain double"


def value_cuts(df: DataFrame, cols: Sequence[str], bins: int) -> list[list[float]]:
    """Cut points of at most ``bins`` bins a column: between all values if there are no more, else at even quantiles."""
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("double").alias("value")) for i, c in enumerate(cols)]))
    counts = df.select(each.alias("e")).groupBy("e.place", "e.value").agg(F.count("*").alias("n"))
    column = Window.partitionBy("place")
    ordered = column.orderBy("value")
    below = (F.sum("n").over(ordered) - F.col("n")) / F.sum("n").over(column)
    own = F.when(F.count("*").over(column) <= bins, F.row_number().over(ordered)).otherwise(F.floor(below * bins))
    lowest = counts.select("place", "value", own.alias("bin")).groupBy("place", "bin").agg(F.min("value").alias("cut")).collect()
    return [sorted(r["cut"] for r in lowest if r["place"] == i)[1:] for i in range(len(cols))]


def _best_splits(node: np.ndarray, bins: np.ndarray, weight: np.ndarray, ones: np.ndarray, total: np.ndarray, right: np.ndarray,
                 tried: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nodes that a split makes purer, with its feature, its last low bin and its gain.

    ``total`` and ``right`` are the nodes' weights and those of class 1; each node tries its own line of features.
    """
    mixed = (right > 0) & (right < total)
    rows = np.flatnonzero(mixed[node])
    node, bins, weight, ones = node[rows], bins[rows], weight[rows], ones[rows]
    before = [np.cumsum(x * mixed) - x * mixed for x in (total, right)]
    width, found = int(bins.max(initial=0)) + 1, []
    for features in tried.T:
        key = node * width + bins[np.arange(len(node)), features[node]]
        order = np.argsort(key, kind="stable")
        key = key[order]
        ends = np.flatnonzero((key[1:] != key[:-1]) & (key[1:] // width == key[:-1] // width))
        at = key[ends] // width
        low, low_ones = (np.cumsum(x[order])[ends] - start[at] for x, start in zip((weight, ones), before))
        gain = low_ones ** 2 / low + (right[at] - low_ones) ** 2 / (total[at] - low) - right[at] ** 2 / total[at]
        found.append((at, features[at], key[ends] % width, gain))
    at, feature, last, gain = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort([last, feature, -gain, at])
    order = order[np.unique(at[order], return_index=True)[1]]
    order = order[gain[order] > 1e-9]
    return at[order], feature[order], last[order], gain[order]


def grown_tree(bins: np.ndarray, weight: np.ndarray, ones: np.ndarray, tried: int, max_depth: int, rng: np.random.Generator) -> pd.DataFrame:
    """The nodes of a tree, parents first.  Takes each combination of ``bins`` with its weight and that of class 1.

    A node tries ``tried`` features, drawn anew.  Leaves below a node that all predict the same are one leaf.
    """
    rows = np.flatnonzero(weight)
    bins, weight, ones = bins[rows], weight[rows].astype(np.float64), ones[rows].astype(np.float64)
    node, levels, first, count = np.zeros(len(rows), np.int64), [], 0, 1
    for depth in range(max_depth + 1):
        total, right = np.bincount(node, weight, count), np.bincount(node, ones, count)
        level = pd.DataFrame({"feature": -1, "last": 0, "low": -1, "high": -1, "others": total - right, "ones": right, "gain": -1.0})
        levels.append(level)
        if depth == max_depth:
            break
        features = rng.random((count, bins.shape[1])).argsort(axis=1)[:, :tried]
        at, feature, last, gain = _best_splits(node, bins, weight, ones, total, right, features)
        if not len(at):
            break
        low = np.full(count, -1)
        low[at] = 2 * np.arange(len(at))
        first += count
        level.loc[at, ["feature", "last", "low", "high"]] = np.column_stack([feature, last, first + low[at], first + low[at] + 1])
        level.loc[at, "gain"] = gain / total[at]
        rows = np.flatnonzero(low[node] >= 0)
        bins, weight, ones, node = bins[rows], weight[rows], ones[rows], node[rows]
        node = low[node] + (bins[np.arange(len(node)), level["feature"].to_numpy()[node]] > level["last"].to_numpy()[node])
        count = 2 * len(at)
    return _without_idle_splits(levels)


def _without_idle_splits(levels: Sequence[pd.DataFrame]) -> pd.DataFrame:
    """The nodes of all levels, numbered anew without the splits whose leaves all predict the same."""
    nodes = pd.concat(levels, ignore_index=True)
    vote = (nodes["ones"] > nodes["others"]).to_numpy()
    low, high = nodes["low"].to_numpy(), nodes["high"].to_numpy()
    leaf, kept = low < 0, np.zeros(len(nodes), bool)
    parts = [slice(end - len(level), end) for level, end in zip(levels, np.cumsum([len(level) for level in levels]))]
    for part in reversed(parts):
        leaf[part] |= leaf[low[part]] & leaf[high[part]] & (vote[low[part]] == vote[high[part]])
    kept[0] = True
    for part in parts:
        split = kept[part] & ~leaf[part]
        kept[low[part][split]] = kept[high[part][split]] = True
    nodes.loc[leaf, ["feature", "last", "low", "high", "gain"]] = [-1, 0, -1, -1, -1]
    place = np.append(np.cumsum(kept) - 1, -1)  # a leaf's children stay at -1
    return nodes.assign(node=place[:-1], low=place[nodes["low"]], high=place[nodes["high"]])[kept]


def _forest_nodes(records: DataFrame, features: int, trees: int, seed: int, max_depth: int) -> DataFrame:
    """The nodes of all trees, from ``bins`` and ``label`` of each record."""
    counts = records.groupBy("bins").agg(F.count("*").alias("records"), F.sum("label").cast("long").alias("ones"))
    tasks = math.ceil(trees / TASK_TREES)

    def grow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(bins=rows["bins"].map(tuple)).sort_values("bins")  # the same in every run
        bins, ones = np.array(rows["bins"].tolist(), np.int8), rows["ones"].to_numpy()
        others, grown = rows["records"].to_numpy() - ones, []
        for tree in range(key[0], trees, tasks):
            rng = np.random.default_rng([seed, tree])
            drawn = rng.poisson(ones), rng.poisson(others)
            weight = drawn[0] + drawn[1]
            if not weight.any():  # a sample of very few records can be empty
                drawn, weight = (ones, others), ones + others
            grown.append(grown_tree(bins, weight, drawn[0], math.ceil(math.sqrt(features)), max_depth, rng).assign(tree=tree))
        return pd.concat(grown)[[field.split()[0] for field in NODES.split(", ")]]

    every = counts.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    return every.repartitionByRange(tasks, "task").groupBy("task").applyInPandas(grow, NODES)


def _description(kind: str, name: str, spark: SparkSession, settings: dict, **more: int) -> str:
    return json.dumps({"class": f"org.apache.spark.ml.classification.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                       "uid": name, "paramMap": settings, "defaultParamMap": {}, **more})


def fit_voting_forest(train: DataFrame, features: Sequence[str], label: str, trees: int, seed: int, max_depth: int, bins: int,
                      path: str) -> RandomForestClassificationModel:
    """A forest that tells ``label`` 1 from 0 by the columns ``features``, stored at ``path``.

    Each tree learns from a bootstrap sample; each node tries the root of the number of features.  The forest predicts
    the class that most of its trees predict, ties to 0, and its probabilities are shares of the trees.
    """
    spark, cuts = train.sparkSession, value_cuts(train, features, bins)
    nodes = _forest_nodes(train.select(binned([F.col(c) for c in features], cuts).alias("bins"), F.col(label).alias("label")), len(features), trees,
                          seed, max_depth)
    # MLlib sends values up to the threshold to the left, and ours below the cut
    thresholds = F.array(*[F.array(*[F.lit(float(np.nextafter(cut, -np.inf))) for cut in own]).cast("array<double>") for own in cuts])
    weight = F.col("ones") + F.col("others")
    split = F.struct(F.col("feature").alias("featureIndex"),
                     F.when(F.col("feature") >= 0, F.array(thresholds[F.col("feature")][F.col("last")])).otherwise(F.array().cast("array<double>"))
                     .alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    vote = (F.col("ones") > F.col("others")).cast("double")
    # MLlib adds up the class shares of all trees' leaves; with whole votes as shares, the class with most votes wins
    node = F.struct(F.col("node").alias("id"), vote.alias("prediction"), (2 * F.col("ones") * F.col("others") / (weight * weight)).alias("impurity"),
                    F.array(1 - vote, vote).alias("impurityStats"),
                    weight.cast("long").alias("rawCount"), "gain", F.col("low").alias("leftChild"), F.col("high").alias("rightChild"), split.alias("split"))
    nodes.select(F.col("tree").alias("treeID"), node.alias("nodeData")).write.parquet(f"{path}/data")
    settings = {"impurity": "gini", "maxBins": bins, "maxDepth": max_depth, "seed": seed}
    described = [(i, _description("DecisionTreeClassificationModel", f"tree_{i}", spark, settings), 1.0) for i in range(trees)]
    spark.createDataFrame(described, "_1 int, _2 string, _3 double").write.parquet(f"{path}/treesMetadata")
    forest = _description("RandomForestClassificationModel", "voting_forest", spark, settings | {"numTrees": trees}, numFeatures=len(features),
                          numClasses=2, numTrees=trees)
    spark.createDataFrame([(forest,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    return RandomForestClassificationModel.load(path)
