"""Ranked search by words: the best documents for each of a set of queries.

A document's score adds up, over the query's terms, the term's weight (high for rare terms) times its
impact (high where it is frequent in a short document).  Documents are indexed in chunks that fit into
memory.  In a chunk, each term has a list of documents with falling impact, and a query reads its lists
side by side from the top without random access (NRA: Fagin, Lotem and Naor, 2001).  What has been read
bounds each document's score from below and from above.  Reading goes on until nothing is open: which
documents are the best, how ties end, and their exact scores.

Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from tablelearn.llm.tables import stored
from tablelearn.llm.words import search_words

#: Query text answered in one pass over the documents; more queries take several passes.
BLOCK_BYTES = 8 << 20
#: Entries of the lists that a task holds at once.
CHUNK_POSTINGS = 2_000_000
#: Entries read from each list at first; every further read is as long as all before it.
FIRST_READ = 64


def counted_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, ``n`` (all terms of the text, with repeats) and the known terms with their counts."""
    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        def one(text: str | None) -> tuple[int, list[int], list[int]]:
            words = search_words(text)
            counts = Counter(w for w in words if w in vocabulary)
            return len(words), [vocabulary[w] for w in counts], list(counts.values())
        return pd.DataFrame([one(t) for t in texts], columns=["n", "terms", "counts"])
    return docs.select("id", count("text").alias("found")).select("id", "found.*")


class ImpactLists:
    """The documents of one chunk by term, with falling impact."""

    def __init__(self, docs: pd.DataFrame, documents: int, length: int):
        docs = docs.sort_values("id", kind="stable")  # so that ties go by place
        self.ids = docs["id"].to_numpy()
        sizes = docs["terms"].map(len).to_numpy()
        terms, tf = (np.concatenate([*docs[c], np.empty(0, np.int32)]).astype(np.int64) for c in ("terms", "counts"))
        # integer arithmetic throughout, so that every run and every machine agrees on ties
        spread = 25 + 75 * docs["n"].to_numpy() * documents // max(length, 1)
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(spread, sizes))
        order = np.lexsort((-impact, terms))
        self.terms, self.impact = terms[order], impact[order]
        self.places = np.repeat(np.arange(len(docs)), sizes)[order]

    def read(self, term: int, weight: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents that hold a term, and what it adds to their scores."""
        own = slice(*np.searchsorted(self.terms, [term, term + 1]))
        return self.places[own], weight * self.impact[own]


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the ``k`` best documents with a score of ``floor`` or more.

    Each list holds (places, gains) with falling gains.  Equal scores go to the lower place.
    """
    low = np.zeros(documents, np.int64)
    met = np.zeros((len(lists), documents), bool)
    open_ = np.arange(documents)  # documents that may still be among the best
    start, end = 0, FIRST_READ
    while True:
        ahead = np.zeros(len(lists), np.int64)  # the most that a list can still add
        for i, (places, gains) in enumerate(lists):
            low[places[start:end]] += gains[start:end]
            met[i, places[start:end]] = True
            if end < len(gains):
                ahead[i] = gains[end]
        known = low[open_]
        high = known + ahead.sum() - ahead @ met[:, open_]
        if len(open_) > k:
            floor = max(floor, int(np.partition(known, len(known) - k)[len(known) - k]))
        stays = high >= floor
        open_, closed = open_[stays], (high == known)[stays].all()
        if closed:
            best = open_[np.argsort(-low[open_], kind="stable")[:k]]
            return best, low[best]
        start, end = end, 2 * end


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch["terms"].map(len).sum())
        if size >= CHUNK_POSTINGS:
            yield pd.concat(held)
            held, size = [], 0
    if held:
        yield pd.concat(held)


def _answers(index: DataFrame, queries: dict, weights: dict[int, int], documents: int, length: int, k: int, query_type: T.DataType) -> DataFrame:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {query: (np.empty(0, np.int64), np.empty(0, np.int64)) for query in queries}
        for chunk in _chunks(batches):
            lists = ImpactLists(chunk, documents, length)
            for query, terms in queries.items():
                ids, scores = found[query]
                floor = int(scores[-1]) if len(scores) == k else 1
                read = [lists.read(t, n * weights[t]) for t, n in terms.items() if weights.get(t)]
                places, more = best_documents(read, len(chunk), k, floor)
                ids, scores = np.concatenate([ids, lists.ids[places]]), np.concatenate([scores, more])
                order = np.lexsort((ids, -scores))[:k]
                found[query] = ids[order], scores[order]
        for query, (ids, scores) in found.items():
            yield pd.DataFrame({"item_id": [query] * len(ids), "doc_id": ids, "score": scores})

    schema = T.StructType([T.StructField("item_id", query_type), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    return index.where("id is not null").mapInPandas(search, schema)


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents with a score above 0 for each query: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id (long) and text, ``queries`` item_id and text.  Equal scores go to the smaller
    doc_id.  Documents without an id count for the statistics but are not returned.  Each row of ``docs``
    is a document, also if ids repeat.  Queries that share an id are one query with all their words; equal
    ones count once, and those without an id or text are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    queries = queries.select("item_id", "text").dropna().distinct()
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-size // BLOCK_BYTES))
    found, documents, length = [], 0, 0
    for k_pass in range(passes):
        asked: dict = {}
        for item, text in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k_pass).collect():
            asked.setdefault(item, Counter()).update(search_words(text))
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
        index = stored(counted_terms(docs, vocabulary), "term-counts")
        if not k_pass:
            documents, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held_by = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        weights = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for term, n in held_by}
        numbered = {item: {vocabulary[t]: n for t, n in terms.items()} for item, terms in asked.items()}
        found.append(_answers(index, numbered, weights, documents, length, k, queries.schema["item_id"].dataType))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    order = W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return ranked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
