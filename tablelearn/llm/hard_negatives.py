"""Mine hard negatives: rows of another label that score close to an anchor's positives.

Scores are exact integer inner products.  They are computed in a residue number system: vectors are
multiplied modulo a few small primes with single-precision matrix products, whose sums stay below
2**24 and so lose nothing, and the Chinese remainder theorem puts the signed score together.

Anchors and rows are hashed into blocks, and each pair of blocks meets in one task.  A first round
finds every anchor's positives; a second one selects negatives from the score window that each
positive opens.  Only the best few of a block pair leave its task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: The largest primes below 1024.  Together they tell apart all scores within 64 bits.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
#: Products of so many components, each at most 510, sum to less than 2**24.
EXACT_WIDTH = 64
#: Largest length of a vector, squared, whose scores fit into 64 bits.
MAX_SQUARE = 2.0 ** 62
#: Bytes of the vectors in one block of rows, and anchors in a block.
BLOCK_BYTES = 16 << 20
ANCHORS_PER_BLOCK = 4096
#: Scores held at once.
SLICE_SCORES = 1 << 20

ANCHOR = "id long, label long, vector binary"


def packed_integers(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of each component as packed 32-bit integers.

    Null for a null vector, one with a null or non-finite component, and one too long for 64-bit scores.
    """
    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        def one(values) -> bytes | None:
            if values is None:
                return None
            whole = np.floor(scale * np.asarray(values, np.float64))
            return whole.astype("<i4").tobytes() if np.square(whole).sum() < MAX_SQUARE else None  # false for NaN
        return vectors.map(one)
    return pack(vector.cast("array<double>"))


def _nearest_zero(values: np.ndarray, prime: int) -> np.ndarray:
    """The residue of smallest size."""
    return values - prime * np.rint(values / prime)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the integer rows of ``a`` and ``b`` as 64-bit integers."""
    longest = [math.sqrt(np.square(m.astype(np.float64)).sum(axis=1).max(initial=0)) for m in (a, b)]
    bound = 2 * longest[0] * longest[1] * (1 + 1e-9) + 1
    total, step = np.zeros((len(a), len(b)), np.int64), 1
    digits: list[np.ndarray] = []  # of the score in mixed radix, smallest first
    for k, prime in enumerate(PRIMES):
        residue = np.zeros(total.shape)
        left, right = (_nearest_zero(m.astype(np.float64), prime).astype(np.float32) for m in (a, b))
        for i in range(0, a.shape[1], EXACT_WIDTH):
            residue += left[:, i:i + EXACT_WIDTH] @ right[:, i:i + EXACT_WIDTH].T
        for known, digit in zip(PRIMES[:k], digits):
            residue = _nearest_zero((residue - digit) * pow(known, -1, prime), prime)
        digits.append(_nearest_zero(residue, prime))
        total += digits[-1].astype(np.int64) * np.int64(step)
        step *= prime
        if step > bound:
            break
    return total


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties by place."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.argsort(-scores[near], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")


def _vectors(rows: pd.DataFrame, width: int) -> np.ndarray:
    """Packed vectors as a matrix; shorter ones end in zeros."""
    return np.frombuffer(b"".join(v.ljust(4 * width, b"\0") for v in rows["vector"]), "<i4").reshape(len(rows), width)


def _scored(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, pd.DataFrame]]:
    """Each anchor's place and its scores with all rows, which come sorted by id."""
    width = max(len(v) for side in (anchors, rows) for v in side["vector"]) // 4
    a, b = _vectors(anchors, width), _vectors(rows, width)
    step = max(1, SLICE_SCORES // len(rows))
    for i in range(0, len(a), step):
        yield from enumerate(exact_products(a[i:i + step], b), i)


def _distinct(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values(["id", "label", "vector"]).drop_duplicates("id").reset_index(drop=True)


def _positives(count: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def select(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            anchors, rows = _distinct(anchors), _distinct(rows)
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            for i, scores in _scored(anchors, rows):
                same = np.flatnonzero((labels == anchors["label"][i]) & (ids != anchors["id"][i]))
                for j in same[best(scores[same], count)]:
                    found.append((anchors["id"][i], anchors["label"][i], anchors["vector"][i], ids[j], scores[j]))
        return pd.DataFrame(found, columns=["id", "label", "vector", "positive_id", "positive_score"])
    return select


def _negatives(count: int, low: int, high: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def select(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            rows = _distinct(rows)
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            for i, scores in _scored(anchors, rows):
                windows = [(p["id"], int(p["score"]), -(-low * int(p["score"]) // 100), high * int(p["score"]) // 100)
                           for p in anchors["positives"][i]]
                near = np.flatnonzero((labels != anchors["label"][i]) & (scores >= min(w[2] for w in windows))
                                      & (scores <= max(w[3] for w in windows)))
                near = near[np.argsort(-scores[near], kind="stable")]
                falling = -scores[near]
                for positive, score, least, most in windows:
                    first, end = np.searchsorted(falling, -most), np.searchsorted(falling, -least, "right")
                    for j in near[first:min(end, first + count)]:
                        found.append((anchors["id"][i], positive, ids[j], score, scores[j]))
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    return select


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    Both tables hold ``id`` and ``label`` (long) and ``vector`` from :func:`packed_integers`; anchors
    are usually some of the rows.  An anchor's positives are the ``positives`` other rows of its label
    that score highest with it.  Negatives are the ``negatives`` highest-scoring rows of other labels
    among those that score ``low`` to ``high`` percent of the positive.  Ties go to the smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.  Rows
    with a null id, label or vector take no part.  Rows that share an id count once, with the smallest
    label and vector.  A shorter vector counts as ending in zeros.
    """
    rows, anchors = (side.select("id", "label", "vector").dropna() for side in (rows, anchors))
    size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("vector")), F.lit(0))).first()
    anchor_blocks = max(1, math.ceil(anchors.count() / ANCHORS_PER_BLOCK))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(1, math.ceil(size[1] / BLOCK_BYTES), min(math.ceil(2 * cores / anchor_blocks), size[0] // 1024))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt = rows.withColumn("row_block", block(row_blocks)).withColumn("anchor_block", every(anchor_blocks))

    def against_rows(side: DataFrame, select: Callable, schema: str) -> DataFrame:
        dealt_side = side.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(row_blocks))
        return (dealt_side.groupBy("anchor_block", "row_block").cogroup(dealt.groupBy("anchor_block", "row_block"))
                .applyInPandas(select, schema))

    candidates = against_rows(anchors, _positives(positives), f"{ANCHOR}, positive_id long, positive_score long")
    nearest = W.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (candidates.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= positives)
              .groupBy("id").agg(F.first("label").alias("label"), F.first("vector").alias("vector"),
                                 F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")))
    found = against_rows(chosen, _negatives(negatives, low, high),
                         "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    hardest = W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Every seventh embedding has its label moved on by one of ten, as noise that the miner has to bear.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long").alias("label"),
        packed_integers(F.col("embedding"), 256.0).alias("vector"))
    return hard_negatives(rows, rows.where(F.col("id") % 100 == 0))
