"""Hotel-cluster recommendation from the search log.

Each query gets five clusters: first every cluster seen in history rows that
match the query exactly on user location, hotel market and distance, then the
destination's best clusters by weighted score, then the most frequent clusters
overall.  Everything is aggregate-then-join; no per-query lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.lists import format_list, merge_ranked_lists
from tablelearn.operators.ranking import (
    group_item_set,
    lookup_items,
    most_frequent_items,
    most_frequent_list,
    ranked_lists,
    top_items_per_key,
    top_list,
    top_scored_items,
    weighted_item_score,
)
from tablelearn.session import new_output_dir
from tablelearn.sources.csv import write_and_reload
from tablelearn.sources.tables import distinct_records, read_records, read_table

ITEM = "hotel_cluster"
DESTINATION = "srch_destination_id"
EXACT_KEYS = [
    "user_location_country",
    "user_location_region",
    "user_location_city",
    "hotel_market",
    "orig_destination_distance",
]
TOP_K = 5


def destination_lists(history: DataFrame, k: int = TOP_K, scored: DataFrame | None = None) -> DataFrame:
    """Best ``k`` clusters per destination, best first: srch_destination_id, by_destination.

    ``scored`` may pass the history's destination scores when they are already planned.
    """
    scored = scored if scored is not None else weighted_item_score(history, [DESTINATION], ITEM)
    ranked = top_scored_items(scored, [DESTINATION], ITEM, k)
    return ranked_lists(ranked, [DESTINATION], ITEM, alias="by_destination")


def exact_match_lists(history: DataFrame, queries: DataFrame) -> DataFrame:
    """Distinct clusters per exact key, restricted to keys that some query carries.

    The semi join runs first so only history rows that can match are shuffled
    for the aggregation; when the query keys are few, adaptive execution makes
    it a broadcast and the history is filtered without any shuffle.
    """
    wanted = queries.select(*EXACT_KEYS).dropna().distinct()
    matching = history.select(*EXACT_KEYS, ITEM).join(wanted, EXACT_KEYS, "left_semi")
    return group_item_set(matching, EXACT_KEYS, ITEM, alias="exact")


def answer_queries(queries: DataFrame, exact: DataFrame, by_destination: DataFrame, popular: Column,
                   id_col: str = "id", k: int = TOP_K) -> DataFrame:
    """Look each query up in the prepared tiers: id, exact, by_destination, popular and merged ``items``.

    ``exact`` holds the exact-key item sets, ``by_destination`` the ranked
    lists per destination and ``popular`` the global list as a constant.
    """
    q = queries.select(id_col, DESTINATION, *EXACT_KEYS)
    q = lookup_items(q, exact, EXACT_KEYS, "exact")
    q = lookup_items(q, by_destination, [DESTINATION], "by_destination")
    return q.select(
        id_col,
        "exact",
        "by_destination",
        popular.alias("popular"),
        merge_ranked_lists(F.col("exact"), F.col("by_destination"), popular, k=k).alias("items"),
    )


def recommend_lists(history: DataFrame, queries: DataFrame, id_col: str = "id", k: int = TOP_K,
                    popular_from: DataFrame | None = None, scored: DataFrame | None = None) -> DataFrame:
    """One row per query: the id, the three tiers and the merged list ``items``.

    ``history`` holds each event once.  ``popular_from`` names the events that
    rank the global fallback (default: the history, whose cluster totals are
    then summed from the destination scores).  ``scored`` may give the
    destination scores; the history may then repeat events, as only sets of
    clusters are taken from it.
    """
    scored = scored if scored is not None else weighted_item_score(history, [DESTINATION], ITEM)
    if popular_from is None:
        popular = top_list(scored.groupBy(ITEM).agg(F.sum("rows").alias("rows")), ITEM, k)
    else:
        popular = most_frequent_list(popular_from, ITEM, k)
    exact = exact_match_lists(history, queries)
    return answer_queries(queries, exact, destination_lists(history, k, scored), popular, id_col, k)


RECOMMENDATION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("hotel_cluster", T.StringType(), True),
])


def recommendation_rows(lists: DataFrame, id_col: str = "id") -> DataFrame:
    """The submission layout: id and the list as space-separated text."""
    return lists.select(F.col(id_col).alias("id"), format_list(F.col("items")).alias("hotel_cluster"))


def recommend_hotel_clusters(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Five suggested clusters per search query, written as ``id,hotel_cluster`` CSV."""
    raw = read_table(spark, data_dir, "searches")
    queries = read_records(spark, data_dir, "search_queries")
    # written, as both the destination's and the overall best clusters come from it
    scores = new_output_dir(spark, "destination_scores", output_dir)
    weighted_item_score(distinct_records(raw, "search_id"), [DESTINATION], ITEM).write.parquet(scores)
    rows = recommendation_rows(recommend_lists(raw, queries, scored=spark.read.parquet(scores)))
    path = new_output_dir(spark, "recommend_hotel_clusters", output_dir)
    return write_and_reload(spark, rows, path, RECOMMENDATION_SCHEMA)


def weighted_cluster_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, clicks and bookings + 0.15 x clicks per (destination, cluster)."""
    history = read_records(spark, data_dir, "searches")
    return weighted_item_score(history, [DESTINATION], ITEM).drop("score_key", "rows")


def top5_clusters_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks 1..5 of clusters per destination by weighted score, ties by smaller cluster."""
    history = read_records(spark, data_dir, "searches")
    ranked = top_items_per_key(history, [DESTINATION], ITEM, TOP_K)
    return ranked.select(DESTINATION, F.col("rank").cast("int").alias("rank"), ITEM, "score")


def global_top5_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five clusters in most search rows: rank, hotel_cluster, rows."""
    history = read_records(spark, data_dir, "searches")
    return most_frequent_items(history, ITEM, TOP_K).select(
        F.col("rank").cast("int").alias("rank"), ITEM, "rows")


_DEDUPED = "h AS (SELECT DISTINCT * FROM searches)"

WEIGHTED_CLUSTER_SCORES_SQL = f"""
WITH {_DEDUPED}
SELECT srch_destination_id, hotel_cluster,
       count(*) FILTER (WHERE is_booking = 1) AS bookings,
       count(*) FILTER (WHERE is_booking = 0) AS clicks,
       CAST(count(*) FILTER (WHERE is_booking = 1) AS DOUBLE)
         + 0.15::DOUBLE * CAST(count(*) FILTER (WHERE is_booking = 0) AS DOUBLE) AS score
FROM h GROUP BY srch_destination_id, hotel_cluster
"""

TOP5_CLUSTERS_PER_DESTINATION_SQL = f"""
WITH s AS ({WEIGHTED_CLUSTER_SCORES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY srch_destination_id
                                  ORDER BY 100 * bookings + 15 * clicks DESC, hotel_cluster) AS rank FROM s)
SELECT srch_destination_id, CAST(rank AS INTEGER) AS rank, hotel_cluster, score FROM r WHERE rank <= 5
"""

GLOBAL_TOP5_CLUSTERS_SQL = f"""
WITH {_DEDUPED},
c AS (SELECT hotel_cluster, count(*) AS rows FROM h GROUP BY hotel_cluster),
r AS (SELECT *, row_number() OVER (ORDER BY rows DESC, hotel_cluster) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, hotel_cluster, rows FROM r WHERE rank <= 5
"""


def tier_lists_sql(history: str, popular_source: str) -> str:
    """CTE bodies for the three tiers over a history relation (DuckDB)."""
    keys = ", ".join(EXACT_KEYS)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in EXACT_KEYS)
    return f"""
pop_counts AS (SELECT hotel_cluster, count(*) AS n FROM {popular_source} GROUP BY hotel_cluster),
pop AS (SELECT list(hotel_cluster ORDER BY n DESC, hotel_cluster)[1:5] AS items FROM pop_counts),
dest_scores AS (SELECT srch_destination_id, hotel_cluster,
                       100 * count(*) FILTER (WHERE is_booking = 1) + 15 * count(*) FILTER (WHERE is_booking = 0) AS sk
                FROM {history} GROUP BY srch_destination_id, hotel_cluster),
dest AS (SELECT srch_destination_id, list(hotel_cluster ORDER BY sk DESC, hotel_cluster)[1:5] AS items
         FROM dest_scores GROUP BY srch_destination_id),
exact AS (SELECT {keys}, list(DISTINCT hotel_cluster ORDER BY hotel_cluster) AS items
          FROM {history} WHERE {not_null} GROUP BY {keys})"""


def tier_join_sql(query: str) -> str:
    on = " AND ".join(f"e.{k} = {query}.{k}" for k in EXACT_KEYS)
    return (f"LEFT JOIN exact e ON {on} "
            f"LEFT JOIN dest d ON d.srch_destination_id = {query}.srch_destination_id CROSS JOIN pop p")


MERGE_SQL = ("list_filter(coalesce(e.items, []) || coalesce(d.items, []) || p.items, "
             "lambda x, i: list_position(coalesce(e.items, []) || coalesce(d.items, []) || p.items, x) = i)[1:5]")

RECOMMEND_HOTEL_CLUSTERS_SQL = f"""
WITH {_DEDUPED},{tier_lists_sql('h', 'h')}
SELECT q.id, array_to_string({MERGE_SQL}, ' ') AS hotel_cluster
FROM search_queries q {tier_join_sql('q')}
"""
