"""Group near-duplicate documents by fast similarity sketches.

A document is the set of its runs of ``SHINGLE`` words.  Its sketch has ``BINS`` coordinates.  In
each round, every shingle is thrown into one bin by a hash, and a bin keeps the smallest value of
the first round that reached it.  Sets of usual size fill all bins in a round or two; after
``BINS`` rounds, the rest visit each bin in turn, so every coordinate fills.  The share of equal
coordinates estimates the similarity of two sets as closely as independent hash functions would, at
the cost of about one.

Bands of ``BAND`` coordinates are hashed.  All documents that share a band are compared on their
full sets, in tasks that report a link or two per document instead of every pair.  At the threshold
similarity of 0.75, a pair escapes all bands with a chance of 5 in a million.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.tables import stored
from tablelearn.llm.words import mixed, text_words, window_hashes

SHINGLE = 5
SIMILARITY_PERCENT = 75
BINS = 128
BAND = 4
#: Documents compared with one another in one task.
GROUP = 1024
#: Shingles that a task looks up for a whole group at once.
SLICE = 1024

_ROUND_BITS = np.uint64(8)  # 2 * BINS rounds


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes.  Fewer than ``SHINGLE`` words make one shingle, none make none."""
    words = text_words(text, lower=True)
    size = min(SHINGLE, len(words))
    return np.unique(window_hashes(words, size) ^ np.uint64(SHINGLE - size)) if size else words


def similarity_sketch(items: np.ndarray) -> np.ndarray:
    """The ``BINS`` coordinates of a set that isn't empty."""
    best = np.full(BINS, np.iinfo(np.uint64).max)
    rounds_at_once = max(1, min(BINS, 4 * BINS // len(items)))
    for first in range(0, 2 * BINS, rounds_at_once):
        rounds = np.arange(first, min(first + rounds_at_once, 2 * BINS), dtype=np.uint64)[:, None]
        drawn = mixed(items[None, :] ^ mixed(rounds + np.uint64(1)))
        bins = np.where(rounds < BINS, drawn % np.uint64(BINS), rounds % np.uint64(BINS))
        values = (rounds << (np.uint64(64) - _ROUND_BITS)) | (mixed(drawn) >> _ROUND_BITS)
        np.minimum.at(best, bins.ravel().astype(np.int64), values.ravel())
        if best.max() < np.iinfo(np.uint64).max:
            break
    return best


def _signature(text: str | None) -> tuple:
    items = shingles(text)
    if not len(items):
        return 0, None, None
    bands = window_hashes(similarity_sketch(items), BAND)[::BAND] ^ mixed(np.arange(1, BINS // BAND + 1, dtype=np.uint64))
    return len(items), hashlib.blake2b(items.tobytes(), digest_size=16).digest(), bands.view(np.int64)


def _signatures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_signature(t) for t in texts], columns=["n_shingles", "content", "bands"])


def _shingle_bytes(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: shingles(t).tobytes())


def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets reach the similarity, as a symmetric matrix."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    of_shared = shared[item]
    owner, item = owner[of_shared], number[item[of_shared]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    common = np.zeros((len(sets), len(sets)), np.int32)
    for first in range(0, int(shared.sum()), SLICE):
        i, j = np.searchsorted(item, [first, first + SLICE])
        present = np.zeros((len(sets), SLICE), np.float32)
        present[owner[i:j], item[i:j] - first] = 1
        np.add(common, present @ present.T, out=common, casting="unsafe")
    np.fill_diagonal(common, sizes)
    # row by row, as whole matrices of wide numbers would take most of the task's memory
    return np.stack([100 * row.astype(np.int64) >= SIMILARITY_PERCENT * (size + sizes - row) for size, row in zip(sizes, common)])


def _roots(rows: pd.DataFrame) -> pd.DataFrame:
    """Connect a group's members; each names the first member it is connected with.

    Members that came with the same root stay connected.
    """
    rows = rows.drop_duplicates("id").sort_values("id")
    linked = _similar([np.frombuffer(s, np.uint64) for s in rows["items"]])
    roots = rows["root"].to_numpy()
    linked |= roots[:, None] == roots[None, :]
    place, before = np.arange(len(rows)), None
    while before is None or (place != before).any():
        before = place
        place = np.array([before[row].min() for row in linked])
    return rows[["centre", "part", "id"]].assign(root=rows["id"].to_numpy()[place])


def _linked(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``_roots`` of each (centre, part, other) group of members."""
    return members.join(sets, "id").groupBy("centre", "part", "other").applyInPandas(
        _roots, "centre long, part int, id long, root long")


def similar_pairs(bands: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar documents among those that share a band.

    ``bands`` has a row (id, band) for each band of a document, ``texts`` the texts by id.
    Documents meet in a group around the smallest id of each band.  A group of more than ``GROUP``
    is split into parts.  Parts are compared with each other only where some document isn't yet
    connected with the group's centre, so copies of one text cost no more than their number.
    """
    centres = bands.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    members = stored(bands.join(centres, "band").select("centre", "id").distinct(), "members")
    parts = members.groupBy("centre").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    wanted = texts.join(members.select("id").distinct(), "id", "left_semi")
    sets = stored(wanted.select("id", F.pandas_udf(_shingle_bytes, "binary")("text").alias("items")), "shingles")
    dealt = members.join(parts, "centre").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    # the centre goes to every part
    everywhere = parts.select("centre", F.col("centre").alias("id"), "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    rows = dealt.where("id <> centre").unionByName(everywhere)
    found = stored(_linked(rows.select("centre", "part", F.col("part").alias("other"), "id", F.col("id").alias("root")), sets), "near-links")
    links = found.select(F.col("id").alias("a"), F.col("root").alias("b"))

    split = parts.where("parts > 1")
    apart = found.join(split, "centre").where("root <> centre").select("centre", "parts", "part").distinct()
    if apart.isEmpty():
        return links
    # each part with an unconnected document meets every other part once
    pairs = (apart.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("with <> part")
             .select("centre", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high")).distinct())
    sides = pairs.select("centre", "low", "high", F.explode(F.array("low", "high")).alias("part"))
    meeting = sides.join(found, ["centre", "part"]).select("centre", F.col("low").alias("part"), F.col("high").alias("other"), "id", "root")
    return links.unionByName(_linked(meeting, sets).select(F.col("id").alias("a"), F.col("root").alias("b")))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The near-duplicate group of each document: ``n_shingles``, ``component_id``, ``kept``.

    ``docs`` needs an integer key.  Two documents are linked if their shingle sets have a similarity
    of 0.75 or more; ``component_id`` is the smallest key that a document reaches over links, and
    ``kept`` marks the document that has it.  Documents without words are linked with nothing.
    Equal sets are linked without a comparison and take part as one.  A document with a null key is
    compared with none: it has no component and is kept.
    """
    signed = stored(docs.select(F.col(key).cast("long").alias("id"), F.pandas_udf(
        _signatures, "n_shingles long, content binary, bands array<long>")(text).alias("s")).select("id", "s.*"), "signatures")
    named = signed.where("id is not null and n_shingles > 0")
    first = stored(named.groupBy("content").agg(F.min("id").alias("first")), "contents")
    bands = named.join(first.select(F.col("first").alias("id")), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    groups = connected_components(similar_pairs(bands, texts)).withColumnRenamed("id", "first")
    contents = first.join(groups, "first", "left").select("content", F.coalesce("component", "first").alias("component"))
    rows = signed.drop("bands").join(contents, "content", "left").withColumn("component", F.coalesce("component", "id"))
    return rows.select(F.col("id").alias(key), "n_shingles", F.col("component").alias("component_id"),
                       F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
