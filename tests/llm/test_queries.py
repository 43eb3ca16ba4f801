"""The jobs over whole tables, against plain Python, on small tables with odd rows that the test makes up."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tablelearn.llm import decontamination, near_duplicates, passages, repetition, sharding

PLAIN = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """(folder, documents, benchmark items): copies, near copies, shared passages, repeated lines, nulls and blanks."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)] + ["Ärger", "#", "$x|", "naïve-ish", "日本"]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]
    shared, asked, line = prose(60), prose(25), " ".join(prose(40))
    texts = [" ".join(prose(rng.randint(1, 160))) for _ in range(60)]
    texts += [" ".join(prose(40) + shared + prose(20)) for _ in range(4)]
    texts += [" ".join(prose(30)) + "\n" + " ".join(asked[:12]).upper() + " " + " ".join(prose(9)), " ".join(asked)]
    texts += [texts[3], texts[3], " ".join([*texts[60].split()[:-2], "changed", "end"])]
    texts += [None, "", " \t\n", "one", "\n".join([line, " ".join(prose(90)), line, "", ""]), "a b c " * 40]
    documents = list(enumerate(texts, 100))
    items = [("q2", " ".join(asked)), ("q10", " ".join(asked[:10])), ("short", "日本 w7"), ("none", None), ("blank", "?"), ("absent", " ".join(["zz"] * 11))]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(documents, "doc_id long, text string").repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, documents, items


def by_id(df, *columns):
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in rows}


def test_shards_keep_sizes_and_grow_into_the_new_one(spark, tables):
    folder, documents, _ = tables
    rows = sharding.document_shards(spark, folder).collect()
    texts = {i: (text or "").encode() for i, text in documents}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repetition_counts_and_verdicts(spark, tables):
    folder, documents, _ = tables
    expected = {}
    for i, text in documents:
        words, earlier, n_lines = PLAIN.findall(text or ""), set(), 0
        for part in (text or "").split("\n"):
            n_lines += bool(PLAIN.search(part)) and part in earlier
            earlier.add(part)
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j in range(len(words) - 2) if triples[tuple(words[j:j + 3])] > 1 for k in range(3)}
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", "".join(words))), n_lines, len(repeated),
                       len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    rows = repetition.document_repetition(spark, folder)
    assert by_id(rows, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    kept = {i: kept for i, (kept,) in by_id(rows, "kept").items()}
    assert not any(kept[i] for i in expected if expected[i][-1])
    # the text with one long repeated line passes the basic limits, but too many of its characters repeat earlier ones
    (lines,) = [i for i, text in documents if text and text.endswith("\n\n")]
    assert not expected[lines][-1] and not kept[lines]


def test_groups_of_near_copies(spark, tables):
    folder, documents, _ = tables
    sets = {}
    for i, text in documents:
        words = PLAIN.findall(lower(text))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:  # until no smaller id arrives
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    assert by_id(near_duplicates.document_groups(spark, folder), "n_shingles", "component_id", "kept") == \
        {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_passages_of_earlier_documents_go(spark, tables):
    folder, documents, _ = tables
    first, expected = {}, {}
    for i, text in documents:
        words = PLAIN.findall(text or "")
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j:j + 13]), i)
    for i, text in documents:
        words = PLAIN.findall(text or "")
        gone = {j + k for j in range(len(words) - 12) if first[tuple(words[j:j + 13])] < i for k in range(13)}
        expected[i] = (len(words), len(gone), sha(" ".join(w for j, w in enumerate(words) if j not in gone)))
    assert by_id(passages.document_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == expected


def test_benchmark_passages_in_documents(spark, tables):
    folder, documents, items = tables
    expected = {}
    for i, text in documents:
        words, hit, found = LETTERS.findall(lower(text)), set(), set()
        for item, asked in items:
            asked = LETTERS.findall(lower(asked))
            windows = {tuple(asked[j:j + 10]) for j in range(max(len(asked) - 9, 1))} if asked else set()
            for window in windows:
                places = [j for j in range(len(words) - len(window) + 1) if tuple(words[j:j + len(window)]) == window]
                hit |= {j + k for j in places for k in range(len(window))}
                found |= {item} if places else set()
        expected[i] = (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    assert any(e[2] > 1 for e in expected.values())
    assert by_id(decontamination.contaminated_documents(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
