"""Audit replicas of web archives with Merkle trees.

An archive is a file of WARC records.  Its tree hashes each record, then the records that begin in
each range of ``RANGE_BYTES``, then each ``FANOUT`` ranges, up to one root.  A replica's records are
hashed under the offsets at which the archive's index has them, so one missing record doesn't move all
others.  Replicas with equal roots hold equal records.  Where roots differ, only the children of differing nodes are compared, level
by level, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tablelearn.llm.tables import stored

RANGE_BYTES = 1 << 16
FANOUT = 16


def warc_record(identifier: Column, url: Column, content: Column, date: str) -> Column:
    """A WARC 1.1 resource record as text; null content is empty and a null URL is left out.

    ``date`` is when the content was fetched, such as 2024-05-31T12:00:00Z.
    """
    body = F.coalesce(content, F.lit(""))
    target = F.coalesce(F.concat(F.lit("WARC-Target-URI: "), url, F.lit("\r\n")), F.lit(""))
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(identifier.cast("string"), F.lit("")),
                    F.lit(f">\r\nWARC-Date: {date}\r\n"), target, F.lit("Content-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def record_index(records: DataFrame) -> DataFrame:
    """Digest and place of each record: (archive, id, record) to (archive, id, offset, length, digest).

    Records lie in their archive in the order of their ids.  Texts are hashed where they are read.
    """
    hashed = records.select("archive", "id", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))
    before = W.partitionBy("archive").orderBy("id", "digest").rowsBetween(W.unboundedPreceding, -1)
    return hashed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def _parents(nodes: DataFrame, place: Column) -> DataFrame:
    """Hash the children at each ``place``, in order."""
    children = F.array_sort(F.collect_list(F.struct("at", F.col("id").cast("string").alias("id"), "digest")))
    text = F.transform(children, lambda c: F.concat_ws(":", c["at"].cast("string"), c["id"], c["digest"]))
    return (nodes.groupBy("archive", place.cast("long").alias("__at")).agg(F.sha2(F.array_join(text, "\n"), 256).alias("digest"))
            .select("archive", F.col("__at").alias("at"), F.lit(None).cast("long").alias("id"), "digest"))


def hash_tree(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes (archive, at, id, digest) of each level, from records up to ``levels`` levels of ranges."""
    tree = [leaves]
    for level in range(levels):
        tree.append(stored(_parents(tree[-1], F.floor(F.col("at") / (FANOUT if level else RANGE_BYTES))), "hash-tree"))
    return tree


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    """Nodes (archive, at, id) whose digests differ or that only one side has."""
    sides = a.withColumn("side", F.lit(1)).unionByName(b.withColumn("side", F.lit(2)))
    return sides.groupBy("archive", "at", "id").agg(
        F.count_if(F.col("side") == 1).alias("first"), F.count_if(F.col("side") == 2).alias("second"),
        F.min("digest").alias("low"), F.max("digest").alias("high")).where("first <> second or low <> high").select("archive", "at", "id")


def audit(index: DataFrame, replica: DataFrame) -> DataFrame:
    """The records (archive, id, offset) in which a replica differs from an archive.

    ``index`` comes from :func:`record_index`; of the replica, ``archive``, ``id`` and ``digest`` of the records that it
    holds are enough.  A record that differs, is missing or shouldn't be there counts as a difference; the last has
    offset -1.  Equal replicas and empty tables give no rows.  Null archives are compared as one archive.
    """
    places = index.groupBy(F.col("archive").alias("__archive"), F.col("id").alias("__id")).agg(F.min("offset").alias("at"))
    known = F.col("archive").eqNullSafe(F.col("__archive")) & (F.col("id") == F.col("__id"))
    own, found = (side.join(places, known, "left").select("archive", F.coalesce("at", F.lit(-1)).alias("at"), "id", "digest")
                  for side in (index, replica))
    end = places.agg(F.max("at")).first()[0] or 0
    levels, reach = 1, RANGE_BYTES
    while reach <= end:
        levels, reach = levels + 1, reach * FANOUT
    ours, theirs = (hash_tree(stored(side, "placed-records"), levels) for side in (own, found))
    wrong = _differing(ours[-1], theirs[-1])
    for level in range(levels - 1, -1, -1):
        parent = F.floor(F.col("at") / (FANOUT if level else RANGE_BYTES))
        above = wrong.select(F.col("archive").alias("__archive"), F.col("at").alias("__at"))
        inside = F.col("archive").eqNullSafe(F.col("__archive")) & (parent == F.col("__at"))
        wrong = stored(_differing(ours[level].join(above, inside, "left_semi"), theirs[level].join(above, inside, "left_semi")), "differences")
    return wrong.withColumnRenamed("at", "offset")
