"""Remove passages that documents share, keeping each passage where it comes first.

A window is a run of ``WINDOW`` words.  Comparing every window of the corpus would ship a hash per
word, so shared passages are found by their anchors.  Anchors are shorter runs of words that begin
at certain positions modulo ``PERIOD``.  These positions form a difference cover: for any two
positions, some step below ``PERIOD`` takes both onto the cover.  So two equal windows, wherever
they lie in their documents, contain an equal anchor at the same place.  Only windows around
anchors found twice are then compared in full, which extends each match to its true length.

Documents are dealt into chunks.  A chunk reports each hash once, however often it occurs, so a
passage that a third of all documents share costs one entry per chunk.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.words import covered, window_hashes, word_bounds, word_hashes

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
#: Text in one chunk; each is handled by one task at a time.
CHUNK_BYTES = 16 << 20

_REPORT = "bucket int, chunk int, hashes binary, owners binary"
_ANSWER = "chunk int, bucket int, hashes binary"


class _Chunk:
    """The words of a chunk's documents, end to end."""

    def __init__(self, rows: pd.DataFrame):
        self.owners = rows["owner"].to_numpy(np.int64)
        raw = [t.encode() for t in rows["text"]]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b" ".join(raw), np.uint8)
        starts, ends = word_bounds(data)
        self.words = word_hashes(data, starts, ends)
        document = np.searchsorted(np.cumsum(lengths + 1), starts, "right")
        self.first = np.searchsorted(document, np.arange(len(raw) + 1))
        self.document = document

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the window at each word, and whether it lies in one document."""
        hashes = window_hashes(self.words, size)
        return hashes, self.document[:len(hashes)] == self.document[size - 1:]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of the anchors."""
        hashes, whole = self.windows(ANCHOR)
        position = np.arange(len(hashes)) - self.first[self.document[:len(hashes)]]
        at = np.flatnonzero(whole & np.isin(position % PERIOD, COVER))
        return at, hashes[at]


def _bucket_edges(buckets: int) -> np.ndarray:
    return np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)


def _short(hashes: np.ndarray) -> np.ndarray:
    """32 bits of each hash.  Few of a bucket's hashes share them, and the next step tells those apart."""
    return (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _found(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _first_owner(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct hash, sorted, with its smallest owner."""
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    return hashes[new], owners[new]


def _report(chunk: int, hashes: np.ndarray, owners: np.ndarray | None, buckets: int, short: bool) -> pd.DataFrame:
    """Sorted distinct hashes, cut into buckets of equal hash ranges."""
    cuts = [0, *np.searchsorted(hashes, _bucket_edges(buckets)), len(hashes)]
    rows = [(b, chunk, (_short(hashes[i:j]) if short else hashes[i:j]).tobytes(),
             None if owners is None else owners[i:j].tobytes()) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
    return pd.DataFrame(rows, columns=["bucket", "chunk", "hashes", "owners"])


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the words that lie in a window found in a document of smaller key.

    ``docs`` needs an integer key.  Windows are judged on the input, not on what is left of it.
    Returns the key, ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by
    spaces.  Null texts have no words.  A null key counts as larger than all others; documents that
    share a key, or have none, don't take from each other.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = buckets = max(1, -(-size // CHUNK_BYTES))
    dealt = docs.select(
        F.pmod(F.xxhash64(key), F.lit(chunks)).cast("int").alias("chunk"), F.col(key).isNull().alias("unnamed"),
        F.coalesce(F.col(key).cast("long"), F.lit(2 ** 63 - 1)).alias("owner"), F.coalesce(text, F.lit("")).alias("text"),
    ).repartition(chunks, "chunk")

    def report_anchors(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = np.unique(_Chunk(rows).anchors()[1])
        return _report(int(rows["chunk"].iloc[0]), hashes, None, buckets, short=True)

    def found_twice(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.unique(np.frombuffer(h, np.uint32)) for h in rows["hashes"]]
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        twice = values[counts > 1]
        return pd.DataFrame([(c, b, p[_found(p, twice)].tobytes()) for c, b, p in zip(rows["chunk"], rows["bucket"], parts)],
                            columns=["chunk", "bucket", "hashes"])

    def report_windows(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=["bucket", "chunk", "hashes", "owners"])
        chunk = _Chunk(rows)
        at, anchors = chunk.anchors()
        values, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        shared = counts > 1
        cuts = [0, *np.searchsorted(values, _bucket_edges(buckets)), len(values)]
        for bucket, hashes in zip(answers["bucket"], answers["hashes"]):
            i, j = cuts[bucket], cuts[bucket + 1]
            shared[i:j] |= _found(_short(values[i:j]), np.frombuffer(hashes, np.uint32))
        windows, whole = chunk.windows(WINDOW)
        hit = np.zeros(len(chunk.words) + PERIOD, bool)
        hit[at[shared[inverse]]] = True
        # a window holds the anchors that begin at its first PERIOD words
        reached = np.logical_or.reduce([hit[step:step + len(windows)] for step in range(PERIOD)])
        wanted = whole & reached
        hashes, owners = _first_owner(windows[wanted], chunk.owners[chunk.document[:len(windows)][wanted]])
        return _report(int(rows["chunk"].iloc[0]), hashes, owners, buckets, short=False)

    def found_earlier(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = [np.frombuffer(h, np.uint64) for h in rows["hashes"]]
        owners = [np.frombuffer(o, np.int64) for o in rows["owners"]]
        values, first = _first_owner(np.concatenate(hashes), np.concatenate(owners))
        return pd.DataFrame([(c, b, h[first[np.searchsorted(values, h)] < o].tobytes())
                             for c, b, h, o in zip(rows["chunk"], rows["bucket"], hashes, owners)],
                            columns=["chunk", "bucket", "hashes"])

    def remove(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        names = ["owner", "unnamed", "n_words", "n_removed", "kept_text"]
        if rows.empty:
            return pd.DataFrame(columns=names)
        chunk = _Chunk(rows)
        windows, whole = chunk.windows(WINDOW)
        owners = chunk.owners[chunk.document[:len(windows)]]
        values, first = _first_owner(windows[whole], owners[whole])
        earlier = np.sort(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(h, np.uint64) for h in answers["hashes"])]))
        repeated = whole & _found(windows, earlier)
        if len(values):
            repeated |= whole & (first[np.minimum(np.searchsorted(values, windows), len(values) - 1)] < owners)
        kept = ~covered(repeated, WINDOW, len(chunk.words))
        out = []
        for text, i, j in zip(rows["text"], chunk.first, chunk.first[1:]):
            words = text.encode().split()
            out.append((j - i, j - i - int(kept[i:j].sum()), b" ".join(compress(words, kept[i:j].tolist())).decode()))
        return pd.DataFrame(out, columns=names[2:]).assign(owner=chunk.owners, unnamed=rows["unnamed"].to_numpy())[names]

    by_chunk = dealt.groupBy("chunk")
    anchors = by_chunk.applyInPandas(report_anchors, _REPORT).groupBy("bucket").applyInPandas(found_twice, _ANSWER)
    windows = by_chunk.cogroup(anchors.groupBy("chunk")).applyInPandas(report_windows, _REPORT)
    earlier = windows.groupBy("bucket").applyInPandas(found_earlier, _ANSWER)
    rows = by_chunk.cogroup(earlier.groupBy("chunk")).applyInPandas(
        remove, "owner long, unnamed boolean, n_words long, n_removed long, kept_text string")
    return rows.select(F.when(~F.col("unnamed"), F.col("owner")).alias(key), "n_words", "n_removed", "kept_text")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeats of earlier ones, and the hash of what is left."""
    rows = without_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
