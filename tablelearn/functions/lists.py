"""Ranked-list expressions: deduplication, priority merge, text form, AP@k."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_if_null(items: Column, element_type: str = "int") -> Column:
    """A missing list becomes an empty one, so concatenation never turns null."""
    return F.coalesce(items, F.expr(f"CAST(array() AS array<{element_type}>)"))


def dedupe_list(items: Column, key: Callable[[Column], Column] | None = None) -> Column:
    """Keep the first element of each key, in order.

    Without a key function this is ``array_distinct`` (which keeps first
    occurrences).  With one, an element survives when its key is found first
    at its own position.
    """
    if key is None:
        return F.array_distinct(items)
    keys = F.transform(items, key)
    return F.filter(items, lambda x, i: F.array_position(keys, key(x)) == i + 1)


def merge_ranked_lists(*tiers: Column, k: int = 5, element_type: str = "int") -> Column:
    """Concatenate tiers in priority order, first occurrence wins, cut to ``k``."""
    merged = F.concat(*[empty_if_null(t, element_type) for t in tiers])
    return F.slice(F.array_distinct(merged), 1, k)


def format_list(items: Column, sep: str = " ") -> Column:
    """Items as decimal text joined by ``sep`` (empty text for an empty list)."""
    return F.array_join(F.transform(empty_if_null(items), lambda x: x.cast("string")), sep)


def average_precision_at_k(actual: Column, predicted: Column, k: int = 5) -> Column:
    """Average precision at ``k`` of each row's prediction list.

    The prediction is cut to ``k``; a repeated prediction counts at its first
    position only.  With hit positions r1 < r2 < ..., AP = sum(j / rj) divided
    by min(size(actual), k); an empty truth or prediction gives 0.
    """
    act = empty_if_null(actual)
    pred = F.slice(empty_if_null(predicted), 1, k)
    hits = F.transform(
        pred,
        lambda x, i: F.when(
            F.array_contains(act, x) & ~F.array_contains(F.slice(pred, 1, i), x), F.lit(1)
        ).otherwise(F.lit(0)),
    )
    start = F.struct(F.lit(0).alias("pos"), F.lit(0).alias("hits"), F.lit(0.0).alias("score"))
    total = F.aggregate(
        hits,
        start,
        lambda acc, h: F.struct(
            (acc["pos"] + 1).alias("pos"),
            (acc["hits"] + h).alias("hits"),
            (acc["score"] + F.when(h == 1, (acc["hits"] + 1) / (acc["pos"] + 1)).otherwise(F.lit(0.0))).alias("score"),
        ),
        lambda acc: acc["score"],
    )
    denom = F.least(F.size(act), F.lit(k))
    return F.when(denom > 0, total / denom).otherwise(F.lit(0.0))


def single_truth_precision(truth: Column, predicted: Column, k: int = 5) -> Column:
    """AP@k for a one-item truth: 1/r at the item's first position r <= k, else 0."""
    pos = F.array_position(F.slice(empty_if_null(predicted), 1, k), truth)
    return F.when(pos > 0, F.lit(1.0) / pos).otherwise(F.lit(0.0))
