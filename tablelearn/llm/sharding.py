"""Spread records over weighted shards by rendezvous hashing.

Every record draws a number per shard from a hash of its key and the shard; the shard with the
best weighted draw takes it.  A shard's share of the keys is its share of the weights.  Adding a
shard can only move records into the new one, and removing one only moves the records it held.
Nothing but the key and the shard list decides, so reruns and later deliveries agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Each shard is numbered in so many independent parts.
SLOT_PARTS = 4096


def _draw(key: Column, shard: int, weight: float) -> Column:
    """Exponential draw over the weight: the smallest of all shards wins with chance weight / total."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / F.lit(2.0 ** 53)
    return -F.log(uniform) / F.lit(float(weight))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard 0 .. len(weights) - 1 of a key.

    Shards of weight 0 take nothing; one weight at least must be positive.  All null keys go to one
    shard.  Equal draws go to the lower shard.
    """
    draws = [F.struct(_draw(key, i, w).alias("draw"), F.lit(i).alias("shard")) for i, w in enumerate(weights) if w > 0]
    if not draws:
        raise ValueError("a shard with a positive weight is needed")
    return F.array_min(F.array(*draws))["shard"]


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large a group is.

    Each group is split by a hash of the ``order`` columns into ``SLOT_PARTS`` parts, which are
    numbered side by side and then shifted by the sizes of the parts before them.  The order within
    a group is that of the hash, so it mixes the rows.  Rows equal in all ``order`` columns get
    neighbouring numbers.  A null group is a group of its own.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(SLOT_PARTS)).cast("int")
    sized = rows.groupBy(F.col(group).alias("__group"), part.alias("__part")).count()
    before = W.partitionBy("__group").orderBy("__part").rowsBetween(W.unboundedPreceding, -1)
    starts = sized.select("__group", "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    own = W.partitionBy(group, "__own").orderBy(*order)
    ranked = rows.withColumn("__own", part).withColumn("__rank", F.row_number().over(own))
    joined = ranked.join(starts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__own") == F.col("__part")))
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], (F.col("__start") + F.col("__rank") - 1).alias(name))


def shard_records(rows: DataFrame, key: str, weights: Sequence[float], name: str = "shard") -> DataFrame:
    """Add the shard of each row as column ``name``, replacing a column of that name."""
    return rows.withColumn(name, rendezvous_shard(F.col(f"`{key}`"), weights))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document over equal shards, and its shard if there were one more.

    ``size`` is the UTF-8 length of the text plus one, ``text_crc32`` its checksum (that of an empty
    text for null).  Slots number each shard's documents from 0 without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = shard_records(docs, "doc_id", [1.0] * shards)
    out = numbered(placed, "shard", ["doc_id", "text_crc32", "size"])
    grown = rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1))
    return out.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"),
                      grown.alias("grown_shard"))
