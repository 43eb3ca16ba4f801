"""Offline evaluation of the recommender on a user sample split by date.

A sample of users is drawn; their rows before the cut date are history and
their bookings after it are held-out queries whose truth is the booked
cluster.  Three strategies are scored by average precision at five:
``popular`` (most frequent clusters over the whole log), ``destination``
(the destination tier from history) and ``merged`` (exact, destination and
popular tiers, exact and destination from history).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.lists import average_precision_at_k, merge_ranked_lists, single_truth_precision
from tablelearn.operators.ranking import (
    group_item_set,
    lookup_items,
    most_frequent_list,
    ranked_lists,
    top_scored_items,
    weighted_item_score,
)
from tablelearn.operators.sampling import sample_entities, temporal_part
from tablelearn.functions.scalars import hash_uniform_sql
from tablelearn.plans.recommend import DESTINATION, EXACT_KEYS, ITEM, MERGE_SQL, TOP_K, recommend_lists, tier_join_sql, tier_lists_sql
from tablelearn.session import new_output_dir
from tablelearn.sources.tables import distinct_records, read_records, read_table

SAMPLE_USERS = 10_000
SAMPLE_SEED = 2016
HISTORY_END = "2014-08-01"
HOLDOUT_END = "2015-01-01"
# Training history and holdout as half-open calendar periods.
PERIODS = [("train", "2013-01-01", HISTORY_END), ("holdout", HISTORY_END, HOLDOUT_END)]
STRATEGIES = ["popular", "destination", "merged"]


def sample_users(spark: SparkSession, data_dir: str, n: int = SAMPLE_USERS, seed: int = SAMPLE_SEED) -> DataFrame:
    """Every search row (search_id, user_id) of ``n`` users drawn uniformly without replacement.

    Re-delivered copies share their user, so users are drawn from the log as
    delivered and only the sampled rows are deduplicated.
    """
    raw = read_table(spark, data_dir, "searches").select("search_id", "user_id")
    return distinct_records(sample_entities(raw, "user_id", n, seed), "search_id").select("search_id", "user_id")


def searches_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train', 'holdout' or 'none' per search, by its own event time."""
    searches = read_records(spark, data_dir, "searches")
    return searches.select("search_id", temporal_part(F.col("date_time"), PERIODS).alias("part"))


def holdout_lists(raw: DataFrame, n: int = SAMPLE_USERS, seed: int = SAMPLE_SEED, k: int = TOP_K) -> DataFrame:
    """One row per held-out booking: search_id, its cluster and each strategy's list.

    ``raw`` is the log as delivered.  Users are sampled from it directly and
    only their rows are deduplicated; the popular tier counts every search of
    the whole log once.
    """
    searches = distinct_records(raw.select("search_id", ITEM), "search_id")
    used = raw.select("search_id", "user_id", "date_time", "is_booking", ITEM, DESTINATION, *EXACT_KEYS)
    # written, as history and held-out bookings are read from it several times
    folder = new_output_dir(raw.sparkSession, "holdout_sample")
    distinct_records(sample_entities(used, "user_id", n, seed), "search_id").write.parquet(folder)
    chosen = raw.sparkSession.read.schema(used.schema).parquet(folder)
    history = chosen.where(F.col("date_time") < F.lit(HISTORY_END).cast("timestamp_ntz"))
    holdout = chosen.where(
        (F.col("date_time") >= F.lit(HISTORY_END).cast("timestamp_ntz"))
        & (F.col("date_time") < F.lit(HOLDOUT_END).cast("timestamp_ntz"))
        & (F.col("is_booking") == 1))
    lists = recommend_lists(history, holdout, id_col="search_id", k=k, popular_from=searches)
    truth = holdout.select("search_id", ITEM)
    return lists.join(truth, "search_id").select(
        "search_id", ITEM,
        F.col("popular").alias("popular"),
        F.slice("by_destination", 1, k).alias("destination"),
        F.col("items").alias("merged"),
    )


def _long_precision(lists: DataFrame, k: int = TOP_K) -> DataFrame:
    stacked = lists.select(
        "search_id", ITEM,
        F.explode(F.array(*[
            F.struct(F.lit(s).alias("strategy"), F.slice(F.col(s), 1, k).alias("predicted"))
            for s in STRATEGIES])).alias("s"))
    return stacked.select(
        "s.strategy", "search_id", "s.predicted",
        single_truth_precision(F.col(ITEM), F.col("s.predicted"), k).alias("ap"))


def holdout_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP@5 of every held-out booking under each strategy."""
    return _long_precision(holdout_lists(read_table(spark, data_dir, "searches")))


def recommender_holdout_map5(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP@5 per strategy; a single global aggregate, so every strategy has a row even with no queries."""
    lists = holdout_lists(read_table(spark, data_dir, "searches"))
    aps = [single_truth_precision(F.col(ITEM), F.col(s), TOP_K).alias(s) for s in STRATEGIES]
    scored = lists.select(*aps)
    summary = scored.agg(F.count(F.lit(1)).alias("queries"),
                         *[F.coalesce(F.avg(s), F.lit(0.0)).alias(s) for s in STRATEGIES])
    rows = F.explode(F.array(*[F.struct(F.lit(s).alias("strategy"), F.col(s).alias("map5")) for s in STRATEGIES]))
    return summary.select("queries", rows.alias("r")).select("r.strategy", "queries", "r.map5")


def user_lists(searches: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per user with later bookings: the booked clusters ``truth`` and each strategy's list.

    ``searches`` holds each event once.  ``personal`` ranks the clusters of the user's own history,
    ``popular`` is the same for everyone, and ``merged`` fills the personal list up with it.
    """
    part = temporal_part(F.col("date_time"), PERIODS)
    popular = most_frequent_list(searches, ITEM, k)
    scored = weighted_item_score(searches.where(part == "train"), ["user_id"], ITEM)
    personal = ranked_lists(top_scored_items(scored, ["user_id"], ITEM, k), ["user_id"], ITEM, alias="personal")
    truth = group_item_set(searches.where((part == "holdout") & (F.col("is_booking") == 1)), ["user_id"], ITEM, "truth")
    return lookup_items(truth, personal, ["user_id"], "personal").select(
        "user_id", "truth", popular.alias("popular"), "personal", merge_ranked_lists(F.col("personal"), popular, k=k).alias("merged"))


def user_holdout_map5(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """AP@5 of each strategy for every user, against all clusters the user booked later.

    The rows are written once, and each strategy's mean over its users beside them.
    """
    names = ["popular", "personal", "merged"]
    lists = user_lists(read_records(spark, data_dir, "searches"))
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("strategy"), F.col(s).alias("predicted")) for s in names])).alias("s")
    scores = lists.select("user_id", "truth", each).select(
        "s.strategy", "user_id", F.size("truth").cast("long").alias("truths"), "s.predicted",
        average_precision_at_k(F.col("truth"), F.col("s.predicted"), TOP_K).alias("ap"))
    base = new_output_dir(spark, "user_holdout_map5", output_dir)
    scores.write.parquet(f"{base}/users")
    scores = spark.read.parquet(f"{base}/users")
    scores.groupBy("strategy").agg(F.count(F.lit(1)).alias("users"), F.avg("ap").alias("map5")).write.parquet(f"{base}/summary")
    return scores


_SAMPLE_SQL = f"""h AS (SELECT DISTINCT * FROM searches),
users AS (SELECT user_id FROM (SELECT DISTINCT user_id FROM h WHERE user_id IS NOT NULL)
          ORDER BY {hash_uniform_sql(SAMPLE_SEED, 'user_id')}, user_id LIMIT {SAMPLE_USERS}),
chosen AS (SELECT * FROM h WHERE user_id IN (SELECT user_id FROM users))"""

SAMPLE_USERS_SQL = f"WITH {_SAMPLE_SQL} SELECT search_id, user_id FROM chosen"

SEARCHES_TEMPORAL_SPLIT_SQL = f"""
SELECT DISTINCT search_id,
  CASE WHEN date_time >= TIMESTAMP '2013-01-01' AND date_time < TIMESTAMP '{HISTORY_END}' THEN 'train'
       WHEN date_time >= TIMESTAMP '{HISTORY_END}' AND date_time < TIMESTAMP '{HOLDOUT_END}' THEN 'holdout'
       ELSE 'none' END AS part
FROM searches
"""

HOLDOUT_AVERAGE_PRECISION_SQL = f"""
WITH {_SAMPLE_SQL},
hist AS (SELECT * FROM chosen WHERE date_time < TIMESTAMP '{HISTORY_END}'),
hold AS (SELECT * FROM chosen WHERE date_time >= TIMESTAMP '{HISTORY_END}'
         AND date_time < TIMESTAMP '{HOLDOUT_END}' AND is_booking = 1),{tier_lists_sql('hist', 'h')},
lists AS (SELECT hold.search_id, hold.hotel_cluster,
                 p.items AS popular, coalesce(d.items, []) AS destination, {MERGE_SQL} AS merged
          FROM hold {tier_join_sql('hold')}),
long AS (SELECT 'popular' AS strategy, search_id, hotel_cluster, popular[1:5] AS predicted FROM lists
         UNION ALL SELECT 'destination', search_id, hotel_cluster, destination[1:5] FROM lists
         UNION ALL SELECT 'merged', search_id, hotel_cluster, merged[1:5] FROM lists)
SELECT strategy, search_id, predicted,
       coalesce(1.0 / nullif(list_position(predicted, hotel_cluster), 0), 0.0)::DOUBLE AS ap
FROM long
"""

RECOMMENDER_HOLDOUT_MAP5_SQL = f"""
WITH ap AS ({HOLDOUT_AVERAGE_PRECISION_SQL}),
s AS (SELECT * FROM (VALUES ('popular'), ('destination'), ('merged')) t(strategy))
SELECT s.strategy, (SELECT count(*) FROM ap WHERE ap.strategy = 'merged') AS queries,
       coalesce((SELECT avg(ap.ap) FROM ap WHERE ap.strategy = s.strategy), 0.0)::DOUBLE AS map5
FROM s
"""
