"""Find licence notices in texts.

Known notices are indexed by word and position.  A text looks up only its rarest licence words, rare
by the number of texts that hold them.  Each lookup says where a notice would have to begin; where two
rare words agree on a place, the notice's key phrases are checked around it.  So a notice is found with
other names, years or line breaks in it, and common words cost nothing.

A few short phrases count as notices of their own wherever their words stand next to each other.

Words are runs of letters a-z, digits and non-ASCII characters, after A-Z were lower-cased.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.tables import stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Shorter words of a notice are too common to tell anything, but for those in its key phrases.
TELLING = 4
#: The rarest words of a notice, under which it is indexed.
INDEXED = 4
#: The rarest indexed words that a text looks up.
LOOKUPS = 12
#: Rare words that have to agree on the place of a notice.
AGREEING = 2
#: Words that a text may have put between the start of a notice and a key phrase, beyond the notice's own.
SLACK = 8

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Notice(NamedTuple):
    label: str
    text: str
    key_phrases: Sequence[str]


# Opening or customary sentences of public licences, with the phrases that no variant leaves out.
NOTICES = (
    Notice("agpl-3", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
           "either version 3 of the License", ["affero general public license"]),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ["apache license version 2 0"]),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met", ["binary forms", "conditions"]),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc"]),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa"]),
    Notice("cc0", "has waived all copyright and related or neighboring rights to this work", ["waived all copyright"]),
    Notice("gpl-2", "licensed under the GNU General Public License, version 2", ["general public license version 2"]),
    Notice("gpl-3", "licensed under the GNU General Public License, version 3", ["general public license version 3"]),
    Notice("gpl-3", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
           "the Free Software Foundation, either version 3 of the License", ["gnu general public license", "version 3"]),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
           ["lesser general public license"]),
    Notice("mit", "Released under the MIT License", ["mit license"]),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files", ["hereby granted free", "software"]),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license"]),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ["unencumbered software"]),
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _split(text: str) -> list[str]:
    return [word for word in re.split(BETWEEN_WORDS, text.lower()) if word]


def _telling(notice: Notice) -> dict[int, str]:
    """The words of a notice by position, without short ones outside its key phrases."""
    kept = {word for phrase in notice.key_phrases for word in _split(phrase)}
    return {i: word for i, word in enumerate(_split(notice.text)) if len(word) >= TELLING or word in kept}


def _strings(words: Sequence[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _phrase_starts(hits: Column, words: Sequence[str]) -> Column:
    """Positions at which the words of a phrase follow each other."""
    def here(hit: Column, i: Column) -> Column:
        found = hit["word"] == words[0]
        for k, word in enumerate(words[1:], 1):
            after = F.get(hits, i + k)
            found = found & F.coalesce((after["word"] == word) & (after["at"] == hit["at"] + k), F.lit(False))
        return found
    return F.transform(F.filter(hits, here), lambda hit: hit["at"])


def licence_hits(text: Column, vocabulary: Sequence[str]) -> Column:
    """Struct of ``n_words`` and ``hits``, the known words with their positions from 0."""
    words = F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")
    placed = F.transform(words, lambda word, i: F.when(word.isin(*vocabulary), F.struct(word.alias("word"), i.alias("at"))))
    return F.struct(F.size(words).cast("long").alias("n_words"), F.filter(placed, lambda hit: hit.isNotNull()).alias("hits"))


def _notice_places(hits: Column, ranked: Sequence[str], notices: Sequence[Notice]) -> Column:
    """Where notices begin: structs of ``notice`` (its number) and ``start``, each backed by ``AGREEING`` rare words."""
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, notice in enumerate(notices):
        words = _telling(notice)
        for rare in sorted(set(words.values()), key=ranked.index)[:INDEXED]:
            postings.setdefault(rare, []).extend((number, position) for position, word in words.items() if word == rare)
    indexed = sorted(postings, key=ranked.index)
    index = F.array(*[F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(p).alias("at")) for n, p in postings[w]]) for w in indexed])
    known = _strings(indexed)  # rarest first, and an intersection keeps that order
    rarest = F.slice(F.array_intersect(known, F.transform(hits, lambda hit: hit["word"])), 1, LOOKUPS)

    def begins(hit: Column) -> Column:
        """Where each notice with this word would begin."""
        own = F.element_at(index, F.array_position(known, hit["word"]).cast("int"))
        return F.transform(own, lambda place: F.struct(place["notice"].alias("notice"), (hit["at"] - place["at"]).alias("start")))

    looked_up = _let(rarest, lambda words: F.filter(hits, lambda hit: F.array_contains(words, hit["word"])))
    # equal votes are neighbours once sorted
    return _let(F.array_sort(F.flatten(F.transform(looked_up, begins))), lambda votes: F.array_distinct(F.filter(
        votes, lambda vote, i: F.coalesce(F.get(votes, i + (AGREEING - 1)) == vote, F.lit(False)))))


def _confirmed(number: int, notice: Notice, places: Column, hits: Column) -> Column:
    """Struct of ``share`` and ``label`` if a notice's key phrases stand near one of its places, else null.

    ``share`` is the part of the notice's telling words that stand exactly where they should.
    """
    words, length = _telling(notice), len(_split(notice.text))
    starts = F.transform(F.filter(places, lambda place: place["notice"] == number), lambda place: place["start"])
    for phrase in notice.key_phrases:
        starts = _let(_phrase_starts(hits, _split(phrase)), lambda own: F.filter(
            starts, lambda s: F.exists(own, lambda at: (at >= s - SLACK) & (at < s + length + SLACK))))
    expected = F.array(*[F.lit(words.get(i, "")) for i in range(length)])

    def in_place(start: Column) -> Column:
        return F.size(F.filter(hits, lambda hit: F.coalesce(F.get(expected, hit["at"] - start) == hit["word"], F.lit(False))))

    return F.when(F.size(starts) > 0, F.struct((F.array_max(F.transform(starts, in_place)) / len(words)).alias("share"),
                                               F.lit(notice.label).alias("label")))


def _present(values: Sequence[Column]) -> Column:
    return F.filter(F.array(*values), lambda value: value.isNotNull())


def licence_notices(texts: DataFrame, text: str = "text", name: str = "licence", notices: Sequence[Notice] = NOTICES,
                    phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Which licences each text names, as struct ``name`` in place of the text; the other columns stay.

    ``n_words``: words of the text; ``starts``: where each phrase begins, in order; ``base_labels``: labels of the
    phrases found; ``labels``: these and the labels of the notices found; ``score``: 1 with a phrase, else the
    largest share of a notice's words found in place, 0 without any.  Null and blank texts have no words.
    """
    listed = {word for notice in notices for word in _telling(notice).values()}
    vocabulary = sorted(listed.union(*[_split(phrase) for phrase in phrases]))
    others = [F.col(f"`{c}`") for c in texts.columns if c not in (text, name)]
    words = stored(texts.select(*others, licence_hits(F.col(f"`{text}`"), vocabulary).alias("__words")), "licence-words")
    held_by = dict(words.select(F.explode(F.array_distinct(F.transform("__words.hits", lambda hit: hit["word"]))).alias("word"))
                   .groupBy("word").count().collect())
    ranked = sorted(listed, key=lambda word: (held_by.get(word, 0), word))
    # Each step's results are columns of their own, so that the next one reads them instead of repeating them.
    hits = F.col("__words.hits")
    by_phrase = {f"__phrase_{i}": _phrase_starts(hits, _split(phrase)) for i, phrase in enumerate(phrases)}
    placed = words.withColumns(by_phrase | {"__places": _notice_places(hits, ranked, notices)})
    confirmed = placed.withColumn("__found", F.when(F.size("__places") > 0, _present(
        [_confirmed(i, notice, F.col("__places"), hits) for i, notice in enumerate(notices)])))
    base = F.array_sort(F.array_distinct(_present([F.when(F.size(c) > 0, F.lit(label)) for c, label in zip(by_phrase, phrases.values())])))
    more = F.coalesce(F.transform("__found", lambda notice: notice["label"]), F.array().cast("array<string>"))
    share = F.coalesce(F.array_max("__found")["share"], F.lit(0.0))
    return confirmed.withColumn("__base", base).select(*others, F.struct(
        "__words.n_words", F.array_sort(F.concat(*by_phrase)).alias("starts"), F.col("__base").alias("base_labels"),
        F.array_sort(F.array_union("__base", more)).alias("labels"),
        F.when(F.size("__base") > 0, 1.0).otherwise(share).alias("score")).alias(name))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document: labels, where the fixed phrases stand and how many there are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = licence_notices(docs, name="found")
    starts = F.col("found.starts")
    return found.select(
        "doc_id", "found.n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"), F.array_join("found.base_labels", ",").alias("base_labels"),
        F.array_join("found.labels", ",").alias("labels"), "found.score")
