"""Find benchmark passages in documents by Wu-Manber search over words.

All windows of the benchmark items are sought at once.  A table over pairs of words says how far
the search may skip when it meets them; most pairs occur in no window, so it reads about every
ninth word.  A pair that ends a window leads to the windows with that ending, and a direct
comparison confirms or refuses them.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.tables import stored
from tablelearn.llm.words import search_words

WINDOW = 10
#: Item text searched for in one pass; a larger benchmark takes several passes over the documents.
#: The search tables take some 15 times as much in every Python worker.
BLOCK_BYTES = 8 << 20
#: Longer items are searched for in overlapping parts of so many windows.
PART_WINDOWS = 100_000

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPREAD = 0x9E3779B1


class WindowSearch:
    """Search tables for all windows of ``length`` words in a list of texts.

    The texts stand in one array of word numbers, and a window is its first place there.
    """

    def __init__(self, texts: Sequence[list[bytes]], length: int):
        self.length, self.block = length, min(2, length)
        self.known: dict[bytes, int] = {}
        numbers = np.array([self.known.setdefault(w, len(self.known)) for text in texts for w in text], np.int64)
        sizes = np.array([len(text) for text in texts])
        ends = np.cumsum(sizes)
        windows = np.concatenate([np.arange(end - size, end - length + 1) for end, size in zip(ends, sizes)]).astype(np.int32)
        self.text_ends, self.numbers = ends, np.lib.stride_tricks.sliding_window_view(numbers.astype(np.int32), length)
        self.mask = (1 << max(8, int(2 * len(numbers)).bit_length())) - 1
        pairs = self._place(numbers[:len(numbers) - self.block + 1], numbers[self.block - 1:])
        shift = np.full(self.mask + 1, length - self.block + 1, np.uint8)
        for left in range(length - self.block, -1, -1):  # words of the window after the pair, the fewest last
            shift[pairs[windows + (length - self.block - left)]] = left
        self.shift = shift.tobytes()
        ending = pairs[windows + length - self.block]
        order = np.argsort(ending, kind="stable")
        self.endings, self.windows = ending[order].astype(np.int32), windows[order]

    def _place(self, first, second):
        """Place of a pair of words in the tables; other pairs may share it."""
        return (first * _SPREAD + second * 31) & self.mask

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
        """First word of each window found, and the texts that have it."""
        end, n, block, shift, known = self.length, len(words), self.block, self.shift, self.known.get
        skip = self.length - block + 1
        while end <= n:
            first, second = known(words[end - block]), known(words[end - 1])
            if first is None or second is None:
                end += skip
                continue
            place = self._place(first, second)
            if step := shift[place]:
                end += step
                continue
            wanted = [known(word, -1) for word in words[end - self.length:end]]
            same = self.windows[slice(*np.searchsorted(self.endings, [place, place + 1]))]
            same = same[(self.numbers[same] == wanted).all(axis=1)]
            if len(same):
                yield end - self.length, np.unique(np.searchsorted(self.text_ends, same, "right"))
            end += 1


def window_searches(texts: Sequence[list[bytes]]) -> Iterator[tuple[WindowSearch, np.ndarray]]:
    """A search for the windows of ``WINDOW`` words and one for each length of shorter texts, with the texts' places."""
    lengths = np.array([min(WINDOW, len(text)) for text in texts])
    for length in sorted(set(lengths) - {0}):
        own = np.flatnonzero(lengths == length)
        yield WindowSearch([texts[i] for i in own], int(length)), own


def _searched(docs: DataFrame, text: str, items: list[tuple[str, str]], name: str) -> DataFrame:
    @F.pandas_udf("n_words long, hits array<int>, items array<string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        searches = list(window_searches([search_words(item) for _, item in items]))

        def one(value: str | None) -> tuple[int, list[int], list[str]]:
            words, hits, names = search_words(value), set(), set()
            for search, own in searches:
                for start, texts in search.occurrences(words):
                    hits.update(range(start, start + search.length))
                    names.update(items[i][0] for i in own[texts])
            return len(words), sorted(hits), sorted(names)

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["n_words", "hits", "items"])

    return docs.withColumn(name, found(text))


def _parts(items: DataFrame) -> DataFrame:
    """Items as (item, part, text), long ones in parts that overlap so that each window lies in one."""
    words = F.array_remove(F.split("text", _BETWEEN_WORDS), "")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)), F.lit(PART_WINDOWS))
    return items.withColumn("words", words).select("item", "words", F.explode(starts).alias("part")).select(
        "item", "part", F.array_join(F.slice("words", F.col("part") + 1, PART_WINDOWS + WINDOW - 1), " ").alias("text"))


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", name: str = "found") -> DataFrame:
    """Add to each document where it repeats benchmark items, as struct ``name``.

    ``n_words``: words of the document; ``hits``: positions of words inside an occurrence;
    ``items``: ids of the items found, as sorted strings.  Null or blank documents and items match
    nothing; an item with a null id is ignored.  Equal items are all reported.
    """
    parts = _parts(items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).dropna())
    size = parts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-size // BLOCK_BYTES))

    def block(k: int) -> list[tuple[str, str]]:
        return [(r["item"], r["text"]) for r in parts.where(F.pmod(F.xxhash64("item", "part"), F.lit(passes)) == k).collect()]

    if passes == 1:
        return _searched(docs, text, block(0), name)
    # The documents are written once, with a number each; a pass only writes what it found.
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    found = [stored(_searched(rows.select("__row", text), text, block(k), "__found").select("__row", "__found.*"), "benchmark-items") for k in range(passes)]
    together = found[0]
    for more in found[1:]:
        together = together.unionByName(more)
    merged = together.groupBy("__row").agg(F.struct(
        F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).alias(name))
    return rows.drop(name).join(merged, "__row").drop("__row")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which.

    ``items_sha256`` is the hash of the comma-joined ids of the items found.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rows = find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hits = F.size("found.hits").cast("long")
    return rows.select("doc_id", "found.n_words", hits.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))
