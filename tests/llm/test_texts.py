"""Operators that judge or search each text, against plain Python on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from tablelearn.llm import decontamination, language, quality, repetition, urls, words

ODD_TEXTS = [None, "", " \t\n", "one", "a b", "Été ça\u00a0va\u2003bien", "x" * 50_000, "tab\x0bfeed\x0cend\x1cnot", "a b c " * 3000]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_word_hashes_follow_words_and_not_places():
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["a", "ab", "ba", "Ab", "é"]) for _ in range(200)), *filter(None, ODD_TEXTS)]
    seen = {}
    for text in texts:
        expected = text.encode().split()
        hashes = words.text_words(text).tolist()
        assert len(hashes) == len(expected)
        for word, value in zip(expected, hashes):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 13])
def test_window_hashes_follow_windows(size):
    rng = random.Random(size)
    text = [rng.choice("ab") for _ in range(300)]
    windows = [tuple(text[i:i + size]) for i in range(300 - size + 1)]
    hashes = words.window_hashes(words.text_words(" ".join(text)), size).tolist()
    assert len(dict(zip(windows, hashes))) == len(set(hashes)) == len(set(zip(windows, hashes)))
    assert len(words.window_hashes(words.text_words("a"), 2)) == 0


def test_repetition_measures(spark):
    texts = ["a b c a b c", "x y\nx y\n\nx y", "# $5 é", *ODD_TEXTS]
    rows = frame(spark, texts).select(repetition.repetition(F.col("text")).alias("m")).select("m.*").collect()
    for text, row in zip(texts, rows):
        parts = (text or "").encode().split()
        triples = [tuple(parts[i:i + 3]) for i in range(len(parts) - 2)]
        repeated = {i + j for i, t in enumerate(triples) if triples.count(t) > 1 for j in range(3)} if len(parts) < 5000 else set(range(9000))
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        assert (row["n_words"], row["word_chars"]) == (len(parts), sum(len(p.decode()) for p in parts))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
    assert rows[-1]["repeated_10"] > 0.99 and rows[1]["dup_line_share"] == pytest.approx(2 / 3)


def test_benchmark_search_against_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["red", "Blue", "1x", "é", "of"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(n))) for i, n in enumerate([12, 10, 3, 1, 25, 10])] + [(6, None), (7, "?!"), (None, "red")]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(20)] + [f"so, {t} . end" for _, t in items if t] + ODD_TEXTS
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 25, 60):  # in one pass, then in several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        rows = decontamination.find_items(frame(spark, texts).withColumn("item_id", F.lit("clash")), benchmark).orderBy("doc_id").collect()
        for text, row in zip(texts, rows):
            own, hits, found = decontamination.search_words(text), set(), set()
            for item, content in items:
                sought = decontamination.search_words(content) if item is not None else []
                size = min(10, len(sought))
                for window in [sought[i:i + size] for i in range(len(sought) - size + 1)] if size else []:
                    for at in [i for i in range(len(own) - size + 1) if own[i:i + size] == window] if len(own) < 5000 else []:
                        hits.update(range(at, at + size))
                        found.add(str(item))
            assert (row["found"]["n_words"], row["found"]["hits"], row["found"]["items"]) == (len(own), sorted(hits), sorted(found))


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ver", "ung"]}  # made-up languages
    def text(name, n):
        return " ".join("".join(rng.choice(parts[name]) for _ in range(rng.randint(1, 3))) for _ in range(n))
    rows = [(i, text(n, 60), n) for i, n in enumerate(["aa", "bb"] * 60)]
    learned = language.learn_dictionaries(spark.createDataFrame([*rows[:80], (900, None, "aa"), (901, "zz", None)], "doc_id long, text string, lang string"))
    assert set(learned) == {"aa", "bb"}
    held = spark.createDataFrame(rows[80:], "doc_id long, text string, lang string")
    found = held.select("lang", language.identify_language(F.col("text"), learned).alias("f")).collect()
    assert sum(r["lang"] == r["f"]["lang"] for r in found) >= 38
    for dictionaries in (learned, {}):
        odd = frame(spark, [None, "", "12 !?"]).select(language.identify_language(F.col("text"), dictionaries).alias("f")).collect()
        assert all(r["f"]["lang"] == "und" and r["f"]["score"] == 0 for r in odd)


def test_url_parts_and_rules(spark):
    cases = [("http://A.Example.NET/en/x?y#z", "a.example.net", "/en/x", "example.net/en/", "allow"), ("x://b.net/en/", "b.net", "/en/", "net/", "block"),
             ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"), ("http://net?a=/", "net", "", None, "allow"),
             ("a://notexample.com/de/://x", "notexample.com", "/de/://x", None, "allow"), ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow")]
    rows = urls.judged_urls(spark.createDataFrame([(c[0], None) for c in cases], "url string, blocked int")).collect()
    assert {(r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == set(cases)


def test_trees_learn_blocked_hosts(spark):
    rng = random.Random(2)
    made = [(f"http://{'win-' + str(rng.randint(1, 9)) if i % 4 == 0 else 'site' + str(rng.randint(1, 40))}.example.com/p/{rng.randint(1, 99)}", int(i % 4 == 0))
            for i in range(400)]  # made-up addresses
    table = spark.createDataFrame([(u, b if i < 300 else None) for i, (u, b) in enumerate(made)] + [(None, None)], "url string, blocked int")
    verdicts = {r["url"]: r["verdict"] for r in urls.judged_urls(table).collect()}
    assert sum((verdicts[u] == "block") == bool(b) for u, b in made[300:]) >= 95


def test_quality_learns_from_text_and_site(spark):
    rng = random.Random(4)
    docs = [(i, ("BUY!! " * 20 if i % 3 == 0 else " ".join(rng.choice(["calm", "words", "about", "rivers"]) for _ in range(30))), f"s{i % 5}", None)
            for i in range(90)]
    table = spark.createDataFrame([*docs, (90, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(45)] + [(50, None)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in quality.quality_scores(table, labels).collect()}
    assert len(rows) == 91 and all(rows[i]["kept"] == (i % 3 != 0) for i in range(90))
    assert all(r["kept"] for r in quality.quality_scores(table, labels.where("quality = 1")).collect())
    assert quality.quality_scores(table.limit(0), labels).count() == 0


def test_sparse_sites_are_drawn_to_their_host(spark):
    judged = [("big", "good", 1.0)] * 300 + [("big", "bad", 0.0)] * 300 + [("big", "new", 1.0)] + [("low", "x", 0.1)] * 300
    shares = {(r["host"], r["path"]): r["site_share"] for r in quality.site_priors(spark.createDataFrame(judged, "host string, path string, good double")).collect()}
    assert shares["big", "good"] > 0.95 and shares["big", "bad"] < 0.05 and 0.4 < shares["big", "new"] < 0.95
