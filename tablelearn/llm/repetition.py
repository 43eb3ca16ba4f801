"""Quality rules on repetition: how much of a text lies in repeated word sequences and lines.

Rolling hashes of several window lengths find every word sequence that a text repeats; the measure
is the share of its characters inside them.  Texts are whole and independent, so one pass without a
shuffle does.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.words import covered, window_hashes, word_bounds, word_hashes

#: Lengths in words of the sequences looked for.
SEQUENCES = (5, 7, 10)
#: Largest share of word characters that repeat earlier sequences of one length, or earlier lines.
#: A heading or notice that comes twice in a short text stays below it.
MAX_REPEATED = 0.20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "dup_line_share double, " + ", ".join(f"repeated_{n} double" for n in SEQUENCES))


def _repeated(hashes: np.ndarray, first_too: bool = False) -> np.ndarray:
    """Which values occurred before, or with ``first_too`` which occur more than once."""
    out = np.zeros(len(hashes), bool)
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    out[order[same + 1]] = True
    if first_too:
        out[order[same]] = True
    return out


def _measure(text: str | None) -> tuple:
    raw = (text or "").encode()
    data = np.frombuffer(raw, np.uint8)
    starts, ends = word_bounds(data)
    n = len(starts)
    if not n:
        return (0, 0, int(_SYMBOL[data].sum()), 0, 0, 0.0, *[0.0] * len(SEQUENCES))
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    lengths = chars[ends] - chars[starts]
    total = int(lengths.sum())
    seen, n_lines, line_chars = set(), 0, 0
    for line in raw.split(b"\n"):
        if words := line.split():
            if line in seen:
                n_lines += 1
                line_chars += sum(len(w.decode()) for w in words)
            seen.add(line)
    words = word_hashes(data, starts, ends)
    triples = covered(_repeated(window_hashes(words, 3), first_too=True), 3, n)
    n_triples = int(triples.sum())
    # a repeated longer sequence repeats its triples
    shares = [float(lengths[covered(_repeated(window_hashes(words, size)), size, n)].sum()) / total if n_triples >= size else 0.0
              for size in SEQUENCES]
    return (n, total, int(_SYMBOL[data].sum()), n_lines, n_triples, line_chars / total, *shares)


def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_measure(t) for t in texts], columns=[part.split()[0] for part in MEASURES.split(",")])


def repetition(text: Column) -> Column:
    """Struct of the ``MEASURES`` of each text; null and blank texts have zero words and shares."""
    return F.pandas_udf(_measures, MEASURES)(text)


def passes_repetition(measures: Column) -> Column:
    """Whether repeated sequences and lines cover no more of the text than allowed."""
    verdict = measures["dup_line_share"] <= MAX_REPEATED
    for size in SEQUENCES:
        verdict &= measures[f"repeated_{size}"] <= MAX_REPEATED
    return verdict


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated three-word
    sequences, the first included.  ``kept``: neither that nor too much that repeats earlier text.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = docs.select("doc_id", repetition(F.col("text")).alias("m"))
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    return rows.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                       failed.alias("base_failed"), (~failed & passes_repetition(F.col("m"))).alias("kept"),
                       "m.dup_line_share", *[f"m.repeated_{n}" for n in SEQUENCES])
