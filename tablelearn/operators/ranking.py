"""Scoring, top-k and item-set operators behind the recommender.

All of them aggregate before they rank: the wide event table is reduced by a
partial (map-side) aggregation to one row per (key, item) before any shuffle
that depends on the key, so a hot key costs one row per item, not one row per
event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A booking counts 1, a click 0.15; ranks use the exact integer 100*bookings + 15*clicks.
BOOKING_WEIGHT_HUNDREDTHS = 100
CLICK_WEIGHT_HUNDREDTHS = 15


def weighted_item_score(events: DataFrame, keys: Sequence[str], item: str = "hotel_cluster",
                        flag: str = "is_booking") -> DataFrame:
    """Per (keys, item): bookings, clicks, score = bookings + 0.15 x clicks, an exact rank key and rows.

    Rows are counted; any multiplicity column is ignored.  ``rows`` (all rows
    of the group) lets item totals be summed from this table instead of
    aggregating the events again.
    """
    booked = F.col(flag) == 1
    clicked = F.col(flag) == 0
    grouped = events.groupBy(*keys, item).agg(
        F.count(F.when(booked, 1)).alias("bookings"),
        F.count(F.when(clicked, 1)).alias("clicks"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped.select(
        *keys, item, "bookings", "clicks", "rows",
        (F.col("bookings").cast("double") + F.lit(0.15) * F.col("clicks").cast("double")).alias("score"),
        (F.col("bookings") * BOOKING_WEIGHT_HUNDREDTHS + F.col("clicks") * CLICK_WEIGHT_HUNDREDTHS).alias("score_key"),
    )


def top_k_per_group(scored: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 5,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each key, by ``order``; planned as a window group limit."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return scored.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def ranked_lists(ranked: DataFrame, keys: Sequence[str], item: str, rank_col: str = "rank",
                 alias: str = "items") -> DataFrame:
    """Collapse ranked rows into one best-first list per key (at most k entries each)."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(rank_col), F.col(item))))
    return ranked.groupBy(*keys).agg(F.transform(pairs, lambda p: p[item]).alias(alias))


def top_scored_items(scored: DataFrame, keys: Sequence[str], item: str = "hotel_cluster", k: int = 5) -> DataFrame:
    """Best ``k`` rows per key of a :func:`weighted_item_score` table, ties by smaller item, as rank rows."""
    return top_k_per_group(scored, keys, [F.desc("score_key"), F.asc(item)], k)


def top_items_per_key(events: DataFrame, keys: Sequence[str], item: str = "hotel_cluster",
                      k: int = 5) -> DataFrame:
    """Best ``k`` items per key by weighted score, ties by smaller item, as rank rows."""
    return top_scored_items(weighted_item_score(events, keys, item), keys, item, k)


def item_counts(events: DataFrame, item: str = "hotel_cluster") -> DataFrame:
    """Rows per item."""
    return events.groupBy(item).agg(F.count(F.lit(1)).alias("rows"))


def most_frequent_items(events: DataFrame, item: str = "hotel_cluster", k: int = 5) -> DataFrame:
    """The ``k`` items with most rows, ties by smaller item: columns rank, item, rows."""
    counts = item_counts(events, item)
    top = counts.orderBy(F.desc("rows"), F.asc(item)).limit(k)
    w = Window.orderBy(F.desc("rows"), F.asc(item))
    # The window runs over at most k rows that the limit left.
    return top.select(F.row_number().over(w).alias("rank"), item, "rows")


def most_frequent_list(events: DataFrame, item: str = "hotel_cluster", k: int = 5) -> Column:
    """The top-``k`` item list as a scalar subquery, evaluated once and shipped as a constant."""
    return top_list(item_counts(events, item), item, k)


def top_list(counts: DataFrame, item: str = "hotel_cluster", k: int = 5) -> Column:
    """The ``k`` items with most ``rows`` in a table of (item, rows), ties by smaller item, as a scalar list."""
    top = counts.orderBy(F.desc("rows"), F.asc(item)).limit(k)
    pairs = F.array_sort(F.collect_list(F.struct(
        (-F.col("rows")).alias("neg_rows"), F.col(item).alias("item"))))
    return top.agg(F.transform(pairs, lambda p: p["item"]).alias("items")).scalar()


def group_item_set(events: DataFrame, keys: Sequence[str], item: str = "hotel_cluster",
                   alias: str = "items") -> DataFrame:
    """Distinct items per key tuple, ascending; rows with a null key are left out."""
    present = events
    for key in keys:
        present = present.where(F.col(key).isNotNull())
    return present.groupBy(*keys).agg(F.array_sort(F.collect_set(item)).alias(alias))


def lookup_items(queries: DataFrame, lists: DataFrame, keys: Sequence[str], alias: str = "items") -> DataFrame:
    """Attach each key's list to the query rows, an empty list when the key is unknown.

    The join strategy is left to the planner; adaptive execution turns it into a
    broadcast only when the measured list table is small.
    """
    joined = queries.join(lists, list(keys), "left")
    return joined.withColumn(alias, F.coalesce(F.col(alias), F.expr("CAST(array() AS array<int>)")))
