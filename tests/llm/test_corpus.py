"""Operators that compare or arrange documents, against brute force on small made-up rows."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablelearn.llm import fixity, mixing, near_duplicates, passages, sharding
from tablelearn.llm.components import connected_components


def texts_with_copies(seed, n=60):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(n):
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split()
            for _ in range(rng.randint(0, 6)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = [rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 14, 60, 150]))]
        texts.append(" ".join(words))
    return texts + [None, "", " ", texts[0].upper(), "one two"]


def test_shards_take_their_weight_and_move_little(spark):
    rows = spark.range(20_000).withColumn("shard", F.lit("clash"))
    before = {r["id"]: r["shard"] for r in sharding.shard_records(rows, "id", [1, 2, 0, 1]).collect()}
    after = {r["id"]: r["shard"] for r in sharding.shard_records(rows, "id", [1, 2, 0, 1, 1]).collect()}
    sizes = [list(before.values()).count(s) for s in range(4)]
    assert sizes[2] == 0 and sizes[1] == pytest.approx(10_000, rel=0.05) and sizes[0] == pytest.approx(5_000, rel=0.05)
    assert all(after[i] in (before[i], 4) for i in before)
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("id"), [0, 0])


def test_numbers_have_no_gaps(spark):
    rows = spark.createDataFrame([(i % 50 if i % 7 else None, "a" if i % 3 else None) for i in range(500)], "id long, g string")
    found = {}
    for r in sharding.numbered(rows, "g", ["id"]).collect():
        found.setdefault(r["g"], []).append(r["slot"])
    assert {g: sorted(s) == list(range(len(s))) for g, s in found.items()} == {"a": True, None: True}


@pytest.mark.parametrize("chunk_bytes", [1 << 24, 900])
def test_passages_against_brute_force(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(passages, "CHUNK_BYTES", chunk_bytes)
    texts = texts_with_copies(7)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, owner string")
    got = {r["doc_id"]: r for r in passages.without_repeated_passages(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[j:j + 13]) for j in range(len(words) - 12)]
        gone = {j + k for j, w in enumerate(windows) if w in seen for k in range(13)}
        seen.update(windows)
        assert (got[i]["n_removed"], got[i]["kept_text"]) == (len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    assert passages.without_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("group", [1024, 4])
def test_near_duplicates_against_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(near_duplicates, "GROUP", group)
    texts = texts_with_copies(11)
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    rows = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert rows.pop(None)["kept"]
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in rows.items()} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_every_sketch_coordinate_fills():
    import numpy as np
    for n in (1, 2, 100, 5000):
        assert near_duplicates.similarity_sketch(np.arange(n, dtype=np.uint64)).max() < np.iinfo(np.uint64).max


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 199), (199, 200)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100), 199: 199, 200: 199}


def test_permutations_are_one_to_one(spark):
    for n in (1, 2, 97, 1000):
        got = [r[0] for r in spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit("seed"))).collect()]
        assert sorted(got) == list(range(n)) and (n < 97 or got != sorted(got))


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 100, 2), ("c", 1000, 3), (None, 0, 1)], "source string, source_size long, weight long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 30, "b": 300, "c": 780, None: 0}


def test_mix_meets_its_targets(spark, tmp_path):
    rng = random.Random(9)
    docs = [(i, " ".join("w" * rng.randint(1, 9) for _ in range(rng.choice([0, 5, 400, 900]))), rng.choice(["a", "a", "a", "b", "c", None]), None) for i in range(400)]
    docs.append((400, None, "b", None))
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    rows = mixing.document_mix(spark, str(tmp_path)).collect()
    assert len(rows) == 401 and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=3 * mixing.BLOCK_WORDS)
    taken = {}
    for r in mixing.mixed_documents(table).collect():
        assert r["n_chars"] == len(r["text"])
        taken[r["doc_id"]] = taken.get(r["doc_id"], 0) + len(r["text"].split())
    assert taken == {r["doc_id"]: r["taken"] for r in rows if r["taken"]}


def test_mix_tells_documents_without_an_own_id_apart(spark, tmp_path):
    docs = [(None, "a b c", "s"), (None, "d e", "s"), (None, None, "s"), (None, None, "s"), (1, "f", "s"), (1, "g h i j", "s"), (1, "g h i j", "s")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(r["taken"] for r in mixing.document_mix(spark, str(tmp_path)).collect()) == [0, 0, 1, 2, 3, 4, 4]
    assert sorted(r["text"] for r in mixing.mixed_documents(table).collect()) == ["a b c", "d e", "f", "g h i j", "g h i j"]


def test_audit_finds_exactly_the_damage(spark):
    # Made-up records, some of them empty; the replica has a changed, a missing and an added one.
    records = spark.range(3000).select(F.floor(F.col("id") / 1000).alias("archive"), "id", F.repeat(F.lit("x"), (F.col("id") % 400).cast("int")).alias("record"))
    index = fixity.record_index(records)
    added = spark.createDataFrame([(0, 7000, "new")], "archive long, id long, record string")
    damaged = records.withColumn("record", F.when(F.col("id") == 1234, "damaged").otherwise(F.col("record")))
    replica = fixity.record_index(damaged.where("id <> 2500").unionByName(added))
    places = {r["id"]: r["offset"] for r in index.where("id in (1234, 2500)").collect()}
    found = {(r["archive"], r["id"], r["offset"]) for r in fixity.audit(index, replica).collect()}
    assert found == {(1, 1234, places[1234]), (2, 2500, places[2500]), (0, 7000, -1)}
    assert fixity.audit(index, index).count() == 0
    assert fixity.audit(index.limit(0), index.limit(0)).count() == 0
