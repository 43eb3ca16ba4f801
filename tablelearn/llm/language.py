"""Identify languages by compression.

Each language has a dictionary of its own words.  A text is encoded with zstandard once per
dictionary, used as raw content, and belongs to the language that makes it smallest.  A narrow
margin to the next language marks the answer as unsure.

Texts are reduced to their words in lower case, so that digits, markup and capitals don't count.  Every word
takes part, as often as the text has it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

UNDETERMINED = "und"
#: Bytes of each language's dictionary; longer ones slow encoding and hardly help.
DICTIONARY_BYTES = 32_000
#: Texts read at most for each language's dictionary.
SAMPLE_TEXTS = 400
#: Texts are encoded in pieces of so many bytes, each with the fresh dictionary.
PIECE_BYTES = 4_000
LEVEL = 7
#: Smallest saving over the second-best language, as a share of its size, for a sure answer.
MIN_MARGIN = 0.02

_LETTERS = regex.compile(r"\p{L}+")


def letters(text: str | None) -> list[str]:
    """The words of a text, lower-cased; none if it has no letter."""
    return _LETTERS.findall((text or "").lower())


def excerpt(words: list[str], place: float, size: int) -> bytes:
    """Whole words of ``size`` bytes at most, from ``place`` (0 to 1) of a text on, or all its words if they are fewer."""
    lengths = np.cumsum([len(word.encode()) + 1 for word in words])
    if not words or lengths[-1] <= size:
        return " ".join(words).encode()
    first = int(np.searchsorted(lengths, place * (lengths[-1] - size)))
    last = int(np.searchsorted(lengths, (lengths[first - 1] if first else 0) + size, "right"))
    return " ".join(words[first:last]).encode()


def learn_dictionaries(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary per language from labelled texts; rows without text or language teach nothing.

    Takes ``SAMPLE_TEXTS`` texts of each language at most, chosen by a hash of their key, and from each an equal
    share of the dictionary, from a place that the hash chooses too.  So what reaches the driver is bounded by the
    number of languages.  No labelled text gives no dictionary.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    # twice the rows wanted have a hash this low, so one language's rows don't meet in one task
    counts = rows.groupBy(F.col(lang).alias("__lang")).agg(F.count("*").alias("__n"))
    draw = F.xxhash64(key) / 2.0 ** 64 + 0.5
    low = (rows.select(key, lang).join(F.broadcast(counts), F.col(lang) == F.col("__lang"))  # a row for each dictionary
           .where(draw * F.col("__n") <= 2 * SAMPLE_TEXTS))
    order = W.partitionBy(lang).orderBy(F.xxhash64(key), key)
    picked = low.withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") <= SAMPLE_TEXTS).select(key, lang).collect()
    shares = {name: DICTIONARY_BYTES // n for name, n in Counter(r[1] for r in picked).items()}
    sample = rows.where(F.col(key).isin([r[0] for r in picked])).select(lang, text, key)

    @F.pandas_udf("binary")
    def words(texts: pd.Series, languages: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([excerpt(letters(t), place, shares[name]) for t, name, place in zip(texts, languages, places)], dtype=object)

    place = F.xxhash64(key, F.lit("place")) / 2.0 ** 64 + 0.5
    found: dict[str, list[bytes]] = {}
    for row in sample.select(lang, words(text, lang, place).alias("words")).orderBy(lang, F.xxhash64(key), key).toLocalIterator():
        found.setdefault(row[0], []).append(bytes(row["words"]))
    joined = {name: b" ".join(parts) for name, parts in found.items()}
    return {name: content for name, content in joined.items() if len(content) >= 8}  # zstandard's least


def identify_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``sure`` for each text.

    A text that is null or has no letter is ``und`` with score 0, as is every text when there are
    no dictionaries.  The score is the size saved against the second-best language, as a share of
    that language's size, tripled and cut at 1.  Equal sizes go to the first language by name.
    """
    names = sorted(dictionaries)

    def encoder(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)

    @F.pandas_udf("lang string, score double, sure boolean")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders = [encoder(dictionaries[name]) for name in names]

        def best(value: str | None) -> tuple[str, float, bool]:
            words = " ".join(letters(value)).encode()
            if not words or not names:
                return UNDETERMINED, 0.0, False
            pieces = [words[i:i + PIECE_BYTES] for i in range(0, len(words), PIECE_BYTES)]
            sizes = [sum(len(e.compress(p)) for p in pieces) for e in encoders]
            first, *rest = sorted(sizes)
            margin = (rest[0] - first) / rest[0] if rest else 1.0
            return names[sizes.index(first)], min(1.0, 3 * margin), margin >= MIN_MARGIN

        for texts in batches:
            yield pd.DataFrame([best(t) for t in texts], columns=["lang", "score", "sure"])

    return identified(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of those with a known language.

    The remaining third, chosen by a checksum of the id, is held out (``held_out``) to measure
    accuracy on.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    dictionaries = learn_dictionaries(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), dictionaries).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.sure")
