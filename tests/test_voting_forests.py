"""Forests on counted records, on made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from tablelearn.operators import voting_forests as V


def votes(tree, bins):
    """The vote of each row, and its leaf."""
    nodes = tree.set_index("node").to_dict("index")
    found = []
    for row in bins:
        at = 0
        while nodes[at]["feature"] >= 0:
            at = nodes[at]["high" if row[nodes[at]["feature"]] > nodes[at]["last"] else "low"]
        found.append((int(nodes[at]["ones"] > nodes[at]["others"]), at))
    return found


def test_tree_grows_until_its_leaves_are_pure():
    rng = np.random.default_rng(1)
    bins = np.unique(rng.integers(0, 6, (150, 3)), axis=0).astype(np.int8)
    weight, label = rng.integers(1, 9, len(bins)), rng.integers(0, 2, len(bins))
    tree = V.grown_tree(bins, weight, weight * label, 3, 30, np.random.default_rng(2))
    assert tree["node"].tolist() == list(range(len(tree)))
    found = votes(tree, bins)
    assert [vote for vote, _ in found] == label.tolist()
    inner = tree[tree["feature"] >= 0]
    assert (inner["low"] > inner["node"]).all() and {leaf for _, leaf in found} == set(tree["node"]) - set(inner["node"])
    # the first split leaves the purest sides of all
    def purity(part):
        return (weight * label)[part].sum() ** 2 / max(weight[part].sum(), 1)
    best = max(purity(bins[:, f] <= cut) + purity(bins[:, f] > cut) for f in range(3) for cut in range(5))
    low = bins[:, tree["feature"][0]] <= tree["last"][0]
    assert np.isclose(purity(low) + purity(~low), best)


def test_cuts_keep_rare_values_apart(spark):
    rows = spark.range(1000).select((F.col("id") == 7).cast("int").alias("rare"), "id")
    rare, many = V.value_cuts(rows, ["rare", "id"], 10)
    assert rare == [1.0] and many == [100.0 * i for i in range(1, 10)]
