"""Turn a table of documents into sharded training data, stage by stage.

Each stage takes all documents that the one before kept.  Its result is written as Parquet and read
back, so a later failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.decontamination import WINDOW, find_items
from tablelearn.llm.mixing import mixed_documents
from tablelearn.llm.near_duplicates import near_duplicate_groups
from tablelearn.llm.quality import quality_scores
from tablelearn.llm.sharding import numbered, shard_records
from tablelearn.llm.tables import stored
from tablelearn.llm.words import word_count

SHARDS = 16


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.  Those without an id can't be named, and stay."""
    scores = quality_scores(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.join(scores.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of rows that arrived twice."""
    groups = near_duplicate_groups(docs)
    kept = docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    shared = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(shared, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(shared, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat passages of the benchmark.

    Items shorter than a passage are left out, as their few words also stand in clean documents.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").where(word_count(F.col("text")) >= WINDOW)
    found = find_items(docs, items, name="__found")
    return found.where(F.size("__found.hits") == 0).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the sources' words in proportion to their weights."""
    return mixed_documents(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's ``shard`` and its ``slot`` there."""
    return numbered(shard_records(docs, "doc_id", [1.0] * SHARDS), "shard", ["doc_id", "text"])


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
