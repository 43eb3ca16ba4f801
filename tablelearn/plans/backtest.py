"""How good the recommender would have been, and how it could be better.

* ``click_weight_search``: what a click should count against a booking in the destination scores.
* ``recommender_daily_backtest``: every day's bookings, recommended for with what was known the day before.
* ``thin_destination_top5``: full lists for destinations with little history, from the destinations most like them.

All of them first reduce the log to counts per destination, cluster and, for the backtest, day.  These tables are bounded by
the number of destinations, clusters and days, however often a destination is searched.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.lists import merge_ranked_lists, single_truth_precision
from tablelearn.operators.neighbors import nearest_neighbors
from tablelearn.operators.ranking import BOOKING_WEIGHT_HUNDREDTHS, CLICK_WEIGHT_HUNDREDTHS, lookup_items, weighted_item_score
from tablelearn.operators.sampling import temporal_part
from tablelearn.plans.holdout import HISTORY_END, HOLDOUT_END, PERIODS, STRATEGIES
from tablelearn.plans.recommend import DESTINATION, EXACT_KEYS, ITEM, TOP_K
from tablelearn.session import new_output_dir
from tablelearn.sources.tables import DESTINATION_FEATURES, read_records, read_table

NEIGHBOURS = 5


# The weight of a click.

def click_weights(searches: DataFrame, weights: Sequence[int] = range(0, 101, 5), k: int = TOP_K) -> DataFrame:
    """weight_pct, queries, map5 and best: MAP@k of the destination lists on later bookings for each click weight.

    ``searches`` holds each event once.  History and later bookings are counted side by side, so the rankings of all
    weights meet the bookings that they are judged by without a join.  Precision is summed in whole parts of a booking.

    The counts of a destination are brought together before they are repeated for each weight, so the repeated rows are
    ranked where they are.  The number of tasks is given, as adaptive execution would size them by the rows before that.
    """
    part, booked = temporal_part(F.col("date_time"), PERIODS), F.col("is_booking") == 1
    counts = searches.groupBy(DESTINATION, ITEM).agg(
        F.count_if(part == "train").alias("rows"), F.count_if((part == "train") & booked).alias("bookings"),
        F.count_if((part == "train") & (F.col("is_booking") == 0)).alias("clicks"), F.count_if((part == "holdout") & booked).alias("later"))
    tasks = int(searches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = F.sum("later").over(Window.partitionBy(DESTINATION))
    judged = counts.repartition(tasks, DESTINATION).withColumn("asked", asked).where(F.col("asked") > 0)
    weighted = judged.withColumn("weight_pct", F.explode(F.array(*[F.lit(w) for w in weights])))
    # null without history, so that these clusters come last
    score = F.when(F.col("rows") > 0, 100 * F.col("bookings") + F.col("weight_pct") * F.col("clicks"))
    scored = weighted.select(DESTINATION, ITEM, "weight_pct", "later", score.alias("score"))
    whole = math.lcm(*range(1, k + 1))
    rank = F.row_number().over(Window.partitionBy(DESTINATION, "weight_pct").orderBy(F.desc_nulls_last("score"), ITEM))
    gain = F.when(F.col("score").isNotNull() & (rank <= k), F.col("later") * F.floor(F.lit(whole) / rank)).otherwise(0)
    sums = scored.select("weight_pct", "later", gain.alias("gain")).groupBy("weight_pct").agg(
        F.sum("later").alias("queries"), F.sum("gain").alias("gain"))
    listed = searches.sparkSession.createDataFrame([(w,) for w in weights], "weight_pct int")
    filled = listed.join(sums, "weight_pct", "left").fillna(0, ["queries", "gain"])
    order = F.row_number().over(Window.orderBy(F.desc("gain"), "weight_pct"))  # over one row per weight
    return filled.select("weight_pct", "queries", F.coalesce(F.try_divide(F.col("gain").cast("double"), (whole * F.col("queries")).cast("double")), F.lit(0.0)).alias("map5"),
                         (order == 1).alias("best"))


def click_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_weights(read_records(spark, data_dir, "searches"))


# Day by day.

def _daily_lists(k: int, key: Sequence[str]):
    """The best ``k`` items before each day with bookings, from one key's scores per day and item."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        days, day = np.unique(rows["day"].to_numpy(), return_inverse=True)
        items, item = np.unique(rows["item"].to_numpy(), return_inverse=True)
        scores, seen = np.zeros((len(days) + 1, len(items)), np.int64), np.zeros((len(days) + 1, len(items)), np.int64)
        np.add.at(scores, (day + 1, item), rows["score"].to_numpy())
        np.add.at(seen, (day + 1, item), 1)
        asked = np.unique(day[rows["bookings"].to_numpy() > 0])
        scores, seen = scores.cumsum(axis=0)[asked], seen.cumsum(axis=0)[asked] > 0
        # unseen items last, then the highest score; a stable sort leaves ties in the order of the items
        order = np.argsort(np.where(seen, -scores, 1), axis=1, kind="stable")[:, :k]
        lists = [items[best[known[best]]].tolist() for best, known in zip(order, seen)]
        return pd.DataFrame({**{c: rows[c].iloc[0] for c in key}, "day": days[asked], "items": pd.Series(lists, dtype=object)})
    return run


def lists_before(daily: DataFrame, key: str, alias: str, k: int = TOP_K) -> DataFrame:
    """``key``, ``day`` and the ``k`` best items of all earlier days, for each day with bookings.

    ``daily`` has one row per key, day and item with its ``score`` and ``bookings``, so a group holds at most days x items rows.
    """
    kind = daily.schema[key].dataType.simpleString()
    lists = daily.groupBy(key).applyInPandas(_daily_lists(k, [key]), f"{key} {kind}, day int, items array<int>")
    return lists.withColumnRenamed("items", alias)


def daily_backtest(searches: DataFrame, k: int = TOP_K) -> DataFrame:
    """day, strategy, bookings and map5 of each strategy on each day's bookings, with the history of all earlier days.

    ``searches`` holds each event once and is read several times.
    """
    log = searches.withColumn("day", F.unix_date(F.col("date_time").cast("date")))
    booked = F.count_if(F.col("is_booking") == 1)
    score = booked * BOOKING_WEIGHT_HUNDREDTHS + F.count_if(F.col("is_booking") == 0) * CLICK_WEIGHT_HUNDREDTHS
    per_destination = log.groupBy(DESTINATION, "day", F.col(ITEM).alias("item")).agg(score.alias("score"), booked.alias("bookings"))
    overall = log.groupBy("day", F.col(ITEM).alias("item")).agg(F.count("*").alias("score"), booked.alias("bookings")).withColumn("all", F.lit(0))
    queries = log.where(F.col("is_booking") == 1).select("search_id", "day", ITEM, DESTINATION, *EXACT_KEYS)
    # an exact match counts from the day after the cluster was first seen with these keys
    wanted = queries.select(*EXACT_KEYS).dropna().distinct()
    first = log.join(wanted, EXACT_KEYS, "left_semi").groupBy(*EXACT_KEYS, ITEM).agg(F.min("day").alias("first"))
    matches = first.groupBy(*EXACT_KEYS).agg(F.array_sort(F.collect_list(F.struct(ITEM, "first"))).alias("matches"))
    asked = queries.join(matches, EXACT_KEYS, "left")
    asked = lookup_items(asked, lists_before(per_destination, DESTINATION, "destination", k), [DESTINATION, "day"], "destination")
    asked = lookup_items(asked, lists_before(overall, "all", "popular", k).drop("all"), ["day"], "popular")
    earlier = F.transform(F.filter("matches", lambda m: m["first"] < F.col("day")), lambda m: m[ITEM])
    exact = F.coalesce(earlier, F.expr("CAST(array() AS array<int>)"))
    merged = asked.withColumn("merged", merge_ranked_lists(exact, F.col("destination"), F.col("popular"), k=k))
    means = merged.groupBy("day").agg(F.count("*").alias("bookings"), *[F.avg(single_truth_precision(F.col(ITEM), F.col(s), k)).alias(s) for s in STRATEGIES])
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("strategy"), F.col(s).alias("map5")) for s in STRATEGIES]))
    return means.select("day", "bookings", each.alias("s")).select(F.date_from_unix_date("day").alias("day"), "s.strategy", "bookings", "s.map5")


def recommender_daily_backtest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    columns = ["search_id", "date_time", "is_booking", ITEM, DESTINATION, *EXACT_KEYS]
    path = new_output_dir(spark, "recommender_daily_backtest", output_dir)
    read_records(spark, data_dir, "searches").select(*columns).write.parquet(path)
    return daily_backtest(spark.read.parquet(path))


# Destinations with little history.

def completed_lists(scored: DataFrame, destinations: DataFrame, features: Sequence[str], k: int = TOP_K, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Destination, rank, cluster and ``own`` for every destination with fewer than ``k`` clusters in its history.

    Its own clusters come first.  The other clusters of the ``neighbours`` destinations most like it follow, by the sum of
    their scores there.  ``scored`` holds the scores per destination and cluster and is read several times.
    """
    rich = scored.groupBy(DESTINATION).agg(F.count("*").alias("clusters")).where(F.col("clusters") >= k).select(DESTINATION)
    vectors = destinations.select(DESTINATION, F.array(*features).alias("features"))
    thin = vectors.join(rich, DESTINATION, "left_anti")
    donors = vectors.join(rich, DESTINATION, "left_semi").withColumnRenamed(DESTINATION, "donor")
    near = nearest_neighbors(thin, donors, DESTINATION, "donor", "features", k=neighbours, decimals=6).select(DESTINATION, "donor")
    lent = near.join(scored.select(F.col(DESTINATION).alias("donor"), ITEM, "score_key"), "donor")
    own = scored.join(thin.select(DESTINATION), DESTINATION, "left_semi")
    both = own.select(DESTINATION, ITEM, "score_key", F.lit(True).alias("own")).unionByName(lent.select(DESTINATION, ITEM, "score_key", F.lit(False).alias("own")))
    totals = both.groupBy(DESTINATION, ITEM).agg(F.max("own").alias("own"), F.sum(F.when(F.col("own"), F.col("score_key"))).alias("here"),
                                                 F.sum("score_key").alias("total"))
    best_first = Window.partitionBy(DESTINATION).orderBy(F.desc("own"), F.desc(F.coalesce("here", "total")), ITEM)
    return totals.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(DESTINATION, "rank", ITEM, "own")


def thin_destination_top5(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    path = new_output_dir(spark, "thin_destination_scores", output_dir)
    weighted_item_score(read_records(spark, data_dir, "searches"), [DESTINATION], ITEM).write.parquet(path)
    return completed_lists(spark.read.parquet(path), read_table(spark, data_dir, "destinations"), DESTINATION_FEATURES)


CLICK_WEIGHT_SEARCH_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM searches),
q AS (SELECT srch_destination_id, hotel_cluster FROM h WHERE is_booking = 1
      AND date_time >= TIMESTAMP '{HISTORY_END}' AND date_time < TIMESTAMP '{HOLDOUT_END}'),
w AS (SELECT CAST(range AS INTEGER) AS weight_pct FROM range(0, 101, 5)),
s AS (SELECT weight_pct, srch_destination_id, hotel_cluster,
             100 * count(*) FILTER (WHERE is_booking = 1) + weight_pct * count(*) FILTER (WHERE is_booking = 0) AS score
      FROM h, w WHERE date_time >= TIMESTAMP '2013-01-01' AND date_time < TIMESTAMP '{HISTORY_END}'
      GROUP BY weight_pct, srch_destination_id, hotel_cluster),
r AS (SELECT *, row_number() OVER (PARTITION BY weight_pct, srch_destination_id ORDER BY score DESC, hotel_cluster) AS rank FROM s),
g AS (SELECT weight_pct, sum(60 // rank) AS gain FROM q JOIN r USING (srch_destination_id, hotel_cluster) WHERE rank <= 5 GROUP BY weight_pct),
a AS (SELECT weight_pct, (SELECT count(*) FROM q) AS queries, coalesce(gain, 0) AS gain FROM w LEFT JOIN g USING (weight_pct))
SELECT weight_pct, queries, CASE WHEN queries = 0 THEN 0.0 ELSE gain::DOUBLE / (60 * queries) END AS map5,
       row_number() OVER (ORDER BY gain DESC, weight_pct) = 1 AS best
FROM a
"""

_DISTANCE_SQL = " + ".join(f"(t.{c} - d.{c}) * (t.{c} - d.{c})" for c in DESTINATION_FEATURES)

THIN_DESTINATION_TOP5_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM searches),
s AS (SELECT srch_destination_id, hotel_cluster,
             100 * count(*) FILTER (WHERE is_booking = 1) + 15 * count(*) FILTER (WHERE is_booking = 0) AS score
      FROM h GROUP BY ALL),
rich AS (SELECT srch_destination_id FROM s GROUP BY ALL HAVING count(*) >= 5),
t AS (SELECT * FROM destinations ANTI JOIN rich USING (srch_destination_id)),
d AS (SELECT * FROM destinations SEMI JOIN rich USING (srch_destination_id)),
n AS (SELECT t.srch_destination_id, d.srch_destination_id AS donor FROM t, d
      QUALIFY row_number() OVER (PARTITION BY t.srch_destination_id ORDER BY round({_DISTANCE_SQL}, 6), d.srch_destination_id) <= 5),
own AS (SELECT srch_destination_id, hotel_cluster, score, true AS own FROM s SEMI JOIN t USING (srch_destination_id)),
lent AS (SELECT n.srch_destination_id, hotel_cluster, sum(score) AS score, false AS own
         FROM n JOIN s ON s.srch_destination_id = donor GROUP BY ALL),
b AS (FROM own UNION ALL FROM lent ANTI JOIN own USING (srch_destination_id, hotel_cluster))
SELECT srch_destination_id, row_number() OVER (PARTITION BY srch_destination_id ORDER BY own DESC, score DESC, hotel_cluster)::INTEGER AS rank,
       hotel_cluster, own
FROM b QUALIFY rank <= 5
"""
