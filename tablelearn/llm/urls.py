"""Filter URLs by rules and, where none fits, by boosted trees on how they are written.

The trees see length, depth, digit share, entropy, parameters and how often labelled URLs with the
same host suffix are blocked.  All of it is column expressions; nothing fetches a page.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.tables import stored

#: Labelled URLs that the trees are fitted on at most, chosen by hash.
SAMPLE_URLS = 50_000
#: Host labels in a suffix, as in ``shop.example.com``.
SUFFIX_LABELS = 3
#: Words in host names that mark the URLs to learn from as blocked.
BLOCKED_TERMS = ("ads", "adult", "bets", "casino", "pills", "spam")

FEATURES = ("length", "host_length", "depth", "digit_share", "entropy", "parameters", "hyphens", "suffix_blocked")


class Rule(NamedTuple):
    """Block or allow the URLs of a host and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased; empty if the URL is null or has no ``://``."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of the longest rule that fits (``rule``, ``verdict``), or null.

    Of rules equally long, the first one listed wins.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def _occurrences(text: Column, character: str) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(character), F.lit("")))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    length = F.char_length(text)

    def bits(total: Column, character: Column) -> Column:
        share = (length - F.char_length(F.replace(text, character, F.lit("")))) / length
        return total - share * F.log2(share)

    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    return F.aggregate(characters, F.lit(0.0), bits)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features of ``url``, ``host`` and ``path``, without the suffix statistic, and ``suffix``.

    A null or empty URL has zeros.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.char_length(url)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumns({
        "length": length.cast("double"), "host_length": F.char_length("host").cast("double"),
        "depth": _occurrences(F.col("path"), "/").cast("double"),
        "digit_share": F.when(length > 0, F.char_length(F.regexp_replace(url, "[^0-9]", "")) / length).otherwise(0.0),
        "entropy": F.when(length > 0, _entropy(url)).otherwise(0.0),
        "parameters": F.when(query == "", 0.0).otherwise(_occurrences(query, "&") + 1.0),
        "hyphens": _occurrences(F.col("host"), "-").cast("double"),
        "suffix": F.substring_index("host", ".", -SUFFIX_LABELS)})


def judged_urls(urls: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_score`` to rows with a ``url``.

    ``urls`` also has ``blocked``, 1 or 0 for labelled URLs and null for others.  A fitting rule
    decides; else the trees do, by a score of 0.5 or more.  Without labels of both kinds, everything
    that no rule blocks is allowed.  A null URL fits no rule and is judged by the trees.
    """
    rows = lexical_features(urls.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url"))))
    known = rows.where("blocked is not null")
    totals = stored(known.groupBy("suffix").agg(F.count("*").alias("__n"), F.sum("blocked").alias("__blocked")), "suffixes")
    share = totals.agg(F.sum("__blocked") / F.sum("__n")).first()[0]
    found = matching_rule(F.col("host"), F.col("path"), rules)
    if not share or share == 1:
        scored = rows.withColumn("blocked_score", F.lit(0.0))
    else:
        # a labelled URL's own label stays out of its suffix statistic
        own = F.coalesce(F.col("blocked"), F.lit(0))
        others = F.coalesce(F.col("__n"), F.lit(0)) - F.when(F.col("blocked").isNull(), 0).otherwise(1)
        statistic = (F.coalesce(F.col("__blocked"), F.lit(0)) - own + share) / (others + 1)
        rows = rows.join(totals, "suffix", "left").withColumn("suffix_blocked", statistic)
        assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="__features")
        n = totals.agg(F.sum("__n")).first()[0]
        picked = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE_URLS / n))
        sample = stored(assemble.transform(rows.where(F.col("blocked").isNotNull() & picked)).select("__features", "blocked"), "labelled-urls")
        model = GBTClassifier(featuresCol="__features", labelCol="blocked", predictionCol="__prediction", maxIter=20, maxDepth=4,
                              seed=7).setProbabilityCol("__probability").setRawPredictionCol("__raw").fit(sample)
        scored = model.transform(assemble.transform(rows)).withColumn("blocked_score", vector_to_array("__probability")[1])
    verdict = F.coalesce(found["verdict"], F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow"))
    return scored.select(*[F.col(f"`{c}`") for c in urls.columns], "host", "path", found["rule"].alias("rule"), verdict.alias("verdict"), "blocked_score")


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page, learned from host names with a known bad word."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    bad = url_host(F.col("url")).rlike(rf"(^|[.-])({'|'.join(BLOCKED_TERMS)})([.-]|$)")
    return judged_urls(pages.withColumn("blocked", bad.cast("int"))).select("page_id", "host", "path", "rule", "verdict", "blocked_score")
