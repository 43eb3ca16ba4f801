import pytest
from pyspark.sql import functions as F

from tablelearn.plans import holdout, recommend
from tests.conftest import assert_same_as_sql, scale_dir

CASES = [
    (recommend.weighted_cluster_scores, recommend.WEIGHTED_CLUSTER_SCORES_SQL),
    (recommend.top5_clusters_per_destination, recommend.TOP5_CLUSTERS_PER_DESTINATION_SQL),
    (recommend.global_top5_clusters, recommend.GLOBAL_TOP5_CLUSTERS_SQL),
    (recommend.recommend_hotel_clusters, recommend.RECOMMEND_HOTEL_CLUSTERS_SQL),
    (holdout.sample_users, holdout.SAMPLE_USERS_SQL),
    (holdout.searches_temporal_split, holdout.SEARCHES_TEMPORAL_SPLIT_SQL),
    (holdout.holdout_average_precision, holdout.HOLDOUT_AVERAGE_PRECISION_SQL),
    (holdout.recommender_holdout_map5, holdout.RECOMMENDER_HOLDOUT_MAP5_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    data_dir = scale_dir(scale)
    assert_same_as_sql(job(spark, data_dir), sql, data_dir)


def _history(spark, rows):
    """Made-up search rows for the tests below."""
    cols = ["search_id", "user_location_country", "user_location_region", "user_location_city",
            "hotel_market", "orig_destination_distance", "srch_destination_id", "is_booking", "hotel_cluster"]
    return spark.createDataFrame(rows, cols)


def test_exact_tie_and_fallback(spark):
    # Cluster 1 has 23 clicks, cluster 2 has 3 bookings and 3 clicks: both score 3.45, smaller wins.
    rows = [(i, 1, 1, 1, 1, 5.0, 10, 0, 1) for i in range(23)]
    rows += [(100 + i, 1, 1, 1, 1, 5.0, 10, 1, 2) for i in range(3)]
    rows += [(200 + i, 1, 1, 1, 1, 5.0, 10, 0, 2) for i in range(3)]
    rows += [(300 + i, 2, 2, 2, 2, None, 20, 0, c) for i, c in enumerate([7, 8, 9, 9, 3])]
    history = _history(spark, rows)
    queries = spark.createDataFrame(
        [(1, 1, 1, 1, 1, 5.0, 10), (2, 9, 9, 9, 9, None, 99), (3, 2, 2, 2, 2, None, 20)],
        ["id", "user_location_country", "user_location_region", "user_location_city", "hotel_market",
         "orig_destination_distance", "srch_destination_id"])
    out = {r["id"]: r["items"] for r in recommend.recommend_lists(history, queries).collect()}
    # Popularity: 1 (23 rows), 2 (6), 9 (2), then 3, 7 by smaller cluster.
    assert out[1] == [1, 2, 9, 3, 7]
    assert out[2] == [1, 2, 9, 3, 7]
    # A null distance never matches exactly; the destination tier comes first.
    assert out[3] == [9, 3, 7, 8, 1]


def test_scores_use_exact_arithmetic(spark):
    rows = [(i, 1, 1, 1, 1, 5.0, 10, 0, 1) for i in range(23)]
    rows += [(100 + i, 1, 1, 1, 1, 5.0, 10, 1 if i < 3 else 0, 2) for i in range(6)]
    ranked = recommend.destination_lists(_history(spark, rows)).collect()
    assert ranked[0]["by_destination"] == [1, 2]
