"""Streaming jobs over the search log, search queries and query images.

All three process whatever has arrived, keep their progress in a checkpoint
folder and can be stopped and restarted at any point:

* cluster scores deduplicate events by ``search_id`` in the state store (no
  watermark, so late and re-delivered rows are never dropped) and publish the
  scores that each batch changed;
* recommendations and digit predictions answer each micro-batch against a
  static side prepared once, and write the batch's answers as partition
  ``batch_id`` of the output table, where a replayed batch supersedes its own
  earlier rows.  They rely on unique query ids and keep no state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.vectors import binarize, split_malformed
from tablelearn.operators.ranking import group_item_set, most_frequent_items, weighted_item_score
from tablelearn.plans.digits import PREDICTION_SCHEMA, WIDTH, knn_predictions
from tablelearn.plans.recommend import (
    DESTINATION,
    EXACT_KEYS,
    ITEM,
    RECOMMENDATION_SCHEMA,
    TOP_K,
    answer_queries,
    destination_lists,
    recommendation_rows,
)
from tablelearn.session import new_output_dir
from tablelearn.sources.tables import distinct_records, read_table
from tablelearn.streaming.sources import (
    prepared_table,
    read_batches,
    run_until_caught_up,
    stream_table,
    write_batch,
)

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
COUNT_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def run_with_disk_backed_state(spark: SparkSession, writer) -> None:
    """Run a stream with large keyed state (every id seen so far) in RocksDB on local disk, not in the JVM heap.

    Only the built-in in-memory provider is replaced; a provider chosen by the
    cluster is kept.  RocksDB's running total of its rows, a metric that costs
    one more lookup for each row written, is off unless the session sets it.
    The session's settings are restored for later streams.
    """
    provider, count_rows = spark.conf.get(STATE_PROVIDER_KEY, None), spark.conf.get(COUNT_STATE_ROWS_KEY, None)
    settings = {STATE_PROVIDER_KEY: provider, COUNT_STATE_ROWS_KEY: count_rows}
    try:
        if provider is None or provider.endswith("HDFSBackedStateStoreProvider"):
            spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_STATE)
        if count_rows is None:
            spark.conf.set(COUNT_STATE_ROWS_KEY, "false")
        run_until_caught_up(writer)
    finally:
        for key, value in settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_cluster_scores(spark: SparkSession, source_dir: str, checkpoint: str, table: str,
                       files_per_batch: int | None = None) -> None:
    """Consume the search log under ``source_dir`` and publish per (destination, cluster) scores to ``table``."""
    events = stream_table(spark, source_dir, "searches", files_per_batch) \
        .select("search_id", DESTINATION, ITEM, "is_booking")
    scores = weighted_item_score(events.dropDuplicates(["search_id"]), [DESTINATION], ITEM).drop("score_key", "rows")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    writer = scores.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    run_with_disk_backed_state(spark, writer)


SCORES_SCHEMA = "srch_destination_id bigint, hotel_cluster int, bookings bigint, clicks bigint, score double"


def current_scores(spark: SparkSession, table: str) -> DataFrame:
    """The latest published score of each destination and cluster."""
    changes = read_batches(spark, table, f"{SCORES_SCHEMA}, batch_id int")
    latest = F.max_by(F.struct("bookings", "clicks", "score"), "batch_id").alias("latest")
    return changes.groupBy(DESTINATION, ITEM).agg(latest).select(DESTINATION, ITEM, "latest.*")


def streaming_cluster_scores(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scores per (destination, cluster) after the whole search log has streamed through."""
    base = new_output_dir(spark, "streaming_cluster_scores", output_dir)
    run_cluster_scores(spark, data_dir, f"{base}/checkpoint", f"{base}/scores")
    return current_scores(spark, f"{base}/scores")


#: Folders that the exact-match table is divided into.
EXACT_PARTS = 64


def exact_part() -> Column:
    """The folder of the exact-match table that holds a row's key."""
    return F.pmod(F.xxhash64(*EXACT_KEYS), F.lit(EXACT_PARTS)).cast("int").alias("part")


def prepare_recommendation_tiers(spark: SparkSession, raw: DataFrame, folder: str, k: int = TOP_K):
    """Write the exact-key and destination tiers once and return them with the popular list.

    ``raw`` is the history as delivered: the exact tier is a set of clusters
    and reads it directly, while the counted tiers read it once per event.
    The popular list is ``k`` items, so it travels as a constant; the two tier
    tables are read back from storage by every batch.  The exact tier is
    divided by ``part``, so that a batch reads only the parts it asks for.
    """
    history = distinct_records(raw, "search_id")
    exact = prepared_table(spark, f"{folder}/exact", lambda: group_item_set(raw, EXACT_KEYS, ITEM, alias="exact").select(
        "*", exact_part()).hint("rebalance", F.col("part")), "part")
    by_destination = prepared_table(spark, f"{folder}/destination", lambda: destination_lists(history, k))
    counts = prepared_table(spark, f"{folder}/popular", lambda: most_frequent_items(history, ITEM, k))
    top = [r[ITEM] for r in counts.orderBy("rank").collect()]
    popular = F.array(*[F.lit(int(x)) for x in top]) if top else F.expr("CAST(array() AS array<int>)")
    return exact, by_destination, popular


def run_recommendations(spark: SparkSession, history_dir: str, query_dir: str, base: str,
                        files_per_batch: int | None = None) -> str:
    """Answer search queries arriving under ``query_dir``; returns the answers table path."""
    raw = read_table(spark, history_dir, "searches")
    exact, by_destination, popular = prepare_recommendation_tiers(spark, raw, f"{base}/tiers")
    answers = f"{base}/answers"
    queries = stream_table(spark, query_dir, "search_queries", files_per_batch)

    def answer(batch: DataFrame, batch_id: int) -> None:
        parts = [r["part"] for r in batch.select(exact_part()).distinct().collect()]
        lists = answer_queries(batch, exact.where(F.col("part").isin(parts)).drop("part"), by_destination, popular)
        write_batch(recommendation_rows(lists), answers, batch_id)

    run_until_caught_up(queries.writeStream.foreachBatch(answer).option("checkpointLocation", f"{base}/checkpoint"))
    return answers


def streaming_recommendations(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """id and five suggested clusters for every query, answered as the query table streams in."""
    base = new_output_dir(spark, "streaming_recommendations", output_dir)
    answers = run_recommendations(spark, data_dir, data_dir, base)
    return read_batches(spark, answers, RECOMMENDATION_SCHEMA).select("id", "hotel_cluster")


def run_digit_predictions(spark: SparkSession, train_dir: str, query_dir: str, base: str,
                          files_per_batch: int | None = None) -> str:
    """Classify query images arriving under ``query_dir`` by five-neighbour vote; returns the predictions path."""
    raw = read_table(spark, train_dir, "digit_images")
    valid, malformed = split_malformed(raw, "pixels", WIDTH)
    prepared_table(spark, f"{base}/quarantine_training", lambda: malformed)
    train = prepared_table(spark, f"{base}/training", lambda: valid.select(
        "image_id", "label", binarize(F.col("pixels")).alias("features")))
    predictions, quarantine = f"{base}/predictions", f"{base}/quarantine"
    images = stream_table(spark, query_dir, "digit_queries", files_per_batch)

    def classify(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid, malformed = split_malformed(batch, "pixels", WIDTH)
            write_batch(malformed, quarantine, batch_id)
            queries = valid.select("image_no", binarize(F.col("pixels")).alias("features"))
            write_batch(knn_predictions(train, queries), predictions, batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(images.writeStream.foreachBatch(classify).option("checkpointLocation", f"{base}/checkpoint"))
    return predictions


def streaming_digit_predictions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """ImageId and Label of every valid query image, classified as the query images stream in."""
    base = new_output_dir(spark, "streaming_digit_predictions", output_dir)
    predictions = run_digit_predictions(spark, data_dir, data_dir, base)
    return read_batches(spark, predictions, PREDICTION_SCHEMA).select("ImageId", "Label")
