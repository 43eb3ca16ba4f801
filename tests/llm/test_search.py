"""Searches over vectors and words and licence notices, against brute force on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.llm import hard_negatives, licences, ranked_search


def test_products_are_exact_up_to_64_bits():
    rng = np.random.default_rng(1)
    for reach in (3, 300, 2 ** 27):
        a, b = rng.integers(-reach, reach, (5, 130)), rng.integers(-reach, reach, (7, 130))
        assert (hard_negatives.exact_products(a, b) == a @ b.T).all()


def plain_negatives(rows):
    kept = {}
    for i, vector, label in sorted(rows, key=lambda r: (r[0], r[2] or 0)):
        if vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept.setdefault(i, ((label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * x) for x in vector]))
    out = []
    for anchor in [i for i in kept if i % 100 == 0]:
        own, vector = kept[anchor]
        scores = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in kept.items()}
        ranked = sorted(kept, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if kept[i][0] == own and i != anchor][:5]:
            fitting = [i for i in ranked if kept[i][0] != own and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            out += [(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(fitting[:10], 1)]
    return sorted(out)


def test_hard_negatives_against_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 2)
    rng = random.Random(2)
    # few different values, so that many scores tie; a third of the rows share a label
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3]) for _ in range(6)], rng.choice([1, 1, 1, 2, 3, 4])) for i in range(600)]
    rows += [rows[3], rows[100], (601, None, 1), (602, [0.1] * 6, None), (603, [None, *[0.1] * 5], 1), (604, [math.nan] * 6, 2), (605, [math.inf] * 6, 2)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, id string")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    plain = plain_negatives([(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows])
    assert sorted(tuple(r) for r in hard_negatives.embedding_negatives(spark, str(tmp_path)).collect()) == plain
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert hard_negatives.embedding_negatives(spark, f"{tmp_path}/none").count() == 0


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("chunk,block", [(2_000_000, 8 << 20), (50, 40)])
def test_ranked_documents_against_brute_force(spark, monkeypatch, chunk, block):
    monkeypatch.setattr(ranked_search, "CHUNK_POSTINGS", chunk)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(40)] + ["Über", "É"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 60]))) for _ in range(150)] + [None, "", "?!", "w1 " * 9000, "W1, w2; w3", "w1 w2 w3"]
    queries = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([1, 4, 12, 30])] + [(9, "unknown"), (10, None), (None, "w1"), (11, "w1 w1 w2"), (11, "w1 w1 w2")]
    counts = [Counter(terms(t)) for t in texts]
    n, total = sum(bool(c) for c in counts), sum(sum(c.values()) for c in counts)
    expected = []
    for item, text in dict(q for q in queries if None not in q).items():
        scores = Counter()
        for term in terms(text):
            held = [i for i, c in enumerate(counts) if term in c]
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(held) + 1)))
            for i in held:
                tf, m = counts[i][term], 25 + 75 * sum(counts[i].values()) * n // total
                scores[i] += weight * (10 ** 9 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    found = ranked_search.ranked_documents(docs, spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert ranked_search.ranked_documents(docs.limit(0), spark.createDataFrame(queries, "item_id long, text string")).count() == 0


def test_phrases_of_licences_against_brute_force(spark, tmp_path):
    rng = random.Random(5)
    words = ["CC", "by", "all", "rights", "reserved", "General", "public", "license", "é", "x1"]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(20)] + [None, "", "...", "cc-by", "Cc\nBY cc by", "all rights  reserved." * 3, "x " * 30_000 + "cc by"]
    spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, found string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in licences.document_licences(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        own = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        places = [(at, label) for phrase, label in licences.PHRASES.items() for at in range(len(own)) if own[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        labels = sorted({label for _, label in places})
        assert tuple(rows[i])[:6] == (i, len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(rows[i]["labels"].split(",")) | {""} and rows[i]["score"] <= 1


def test_notices_are_found_with_other_words_in_them(spark):
    # Each notice between other words, then with its key phrases gone.
    texts = [f"Copyright 1999 Someone.\n{n.text.replace(' and ', ' And, ')} -- more text" for n in licences.NOTICES]
    texts += [" ".join(reversed(n.text.split())) for n in licences.NOTICES] + ["The license of the software under version two"]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = [r["licence"]["labels"] for r in licences.licence_notices(table).orderBy("id").collect()]
    for notice, labels in zip(licences.NOTICES, found):
        assert notice.label in labels
    assert found[len(licences.NOTICES):] == [[]] * (len(licences.NOTICES) + 1)
