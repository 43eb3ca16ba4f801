"""Classify document quality from the text and from where it was published.

A logistic model judges each text by itself.  Its verdicts are then averaged per host and per path
on the host.  Hierarchical empirical Bayes shrinks these averages, paths towards their host and
hosts towards the whole, by as much as their spread over the corpus warrants: a site with three
documents says little, one with a million much.  The site's average replaces the model's base rate,
so an unclear text is judged by its neighbours and a clear one by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.tables import stored

#: Documents with a probability of good quality below this are rejected.
MIN_QUALITY = 0.5
#: Keeps log-odds finite.
_EDGE = 1e-6


def _classes() -> np.ndarray:
    out = np.zeros(256, np.int64)
    for group, characters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:'\"()-"), 1):
        out[list(characters)] = group
    return out


_CLASS = _classes()


def _evidence(text: str | None) -> list[float]:
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * 8
    counts = np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=6)[1:] / len(words)
    repeats = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    return [*np.minimum(counts, 10.0).tolist(), repeats, len(set(words)) / len(words), float(np.log(len(words)))]


def text_evidence(text: Column) -> Column:
    """Features of a text: per word, its capitals, digits, symbols, exclamations and punctuation, the
    share of words that repeat the one before and of distinct words, and the log of their number.
    All are 0 for a null or blank text."""
    return F.pandas_udf(lambda texts: pd.Series([_evidence(t) for t in texts]), "array<double>")(text)


def _log_odds(p: Column) -> Column:
    inside = F.least(F.greatest(p, F.lit(_EDGE)), F.lit(1 - _EDGE))
    return F.log(inside / (1 - inside))


def _prior_strength(groups: DataFrame, mean: Column, parent: Column) -> float:
    """Documents that a group needs to weigh as much as its parent.

    Compares how far group averages lie from their parents with what chance alone would give.
    """
    chance = F.sum(parent * (1 - parent))
    spread = F.sum(F.col("n") * (mean - parent) ** 2)
    row = groups.agg(chance.alias("chance"), spread.alias("spread"), F.sum("n").alias("n"),
                     F.sum(F.col("n") * parent * (1 - parent)).alias("within")).first()
    if not row["n"]:
        return 1.0
    between = max(row["spread"] - row["chance"], 1e-4 * row["within"], _EDGE)
    return float(min(max(row["within"] / between, 1.0), 1e6))


def site_priors(judged: DataFrame) -> DataFrame:
    """Shrunken share of good documents per (host, path), from rows (host, path, good).

    A null host or path is a site of its own.
    """
    paths = stored(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("good").alias("good")), "sites")
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0] or 0.0
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    k = _prior_strength(hosts, F.col("good") / F.col("n"), F.lit(total))
    hosts = hosts.select(F.col("host").alias("__host"), ((F.col("good") + k * total) / (F.col("n") + k)).alias("host_share"))
    joined = paths.join(hosts, F.col("host").eqNullSafe(F.col("__host"))).drop("__host")
    k = _prior_strength(joined, F.col("good") / F.col("n"), F.col("host_share"))
    return joined.select("host", "path", ((F.col("good") + k * F.col("host_share")) / (F.col("n") + k)).alias("site_share"))


def quality_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   host: str = "source", path: str = "lang", label: str = "quality") -> DataFrame:
    """Probability that each document is good, and whether it is ``kept``.

    ``labels`` has the key and 1 for good or 0 for bad documents; null labels are ignored.  Without
    labels of both kinds there is nothing to learn, and every document is kept.  Returns the key,
    ``text_quality`` (by the text alone), ``site_share`` (of good documents on its site),
    ``quality`` and ``kept``.
    """
    rows = stored(docs.select(F.col(key).alias("id"), F.col(host).alias("host"), F.col(path).alias("path"),
                              text_evidence(F.col(text)).alias("evidence")), "evidence")
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.max(label).cast("double").alias("label"))
    sample = stored(rows.join(known, "id").select("label", array_to_vector("evidence").alias("features")), "labelled")
    base = sample.agg(F.avg("label")).first()[0]
    if base is None or base in (0.0, 1.0):
        return rows.select(F.col("id").alias(key), *[F.lit(None).cast("double").alias(c) for c in ("text_quality", "site_share", "quality")],
                           F.lit(True).alias("kept"))
    model = LogisticRegression(labelCol="label", regParam=1e-3, maxIter=100).fit(sample)
    odds = F.lit(float(model.intercept))
    for i, weight in enumerate(model.coefficients.toArray().tolist()):
        odds = odds + F.col("evidence")[i] * weight
    judged = rows.withColumn("odds", odds).withColumn("good", 1 / (1 + F.exp(-F.col("odds"))))
    sites = site_priors(judged).withColumnsRenamed({"host": "__host", "path": "__path"})
    placed = judged.join(sites, F.col("host").eqNullSafe(F.col("__host")) & F.col("path").eqNullSafe(F.col("__path")))
    shifted = F.col("odds") - _log_odds(F.lit(base)) + _log_odds(F.col("site_share"))
    return placed.withColumn("quality", 1 / (1 + F.exp(-shifted))).select(
        F.col("id").alias(key), F.col("good").alias("text_quality"), "site_share", "quality", (F.col("quality") >= MIN_QUALITY).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its text, source and language, learned from the labelled ones."""
    return quality_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
