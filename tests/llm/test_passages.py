"""Near-duplicates, repeated passages, benchmark hits and fingerprints against brute force.

All texts are random words made up for the tests.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from geotally.llm.components import connected_components
from geotally.llm.decontamination import benchmark_hits, without_benchmark_passages
from geotally.llm.fingerprints import GRAM, WINDOW, fingerprints_after_edit, likeness, winnow, _points
from geotally.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from geotally.llm.repeated_passages import without_repeated_passages

SCHEMA = "doc_id long, text string"
ODD = [None, "", "   ", "\n\t", "one", "ONE", "a b c", "é è ÉÈ ñ", "x" * 5000]


def texts():
    """Documents that share passages, copies with edits, repeated texts and odd ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(60)]
    passage = rng.choices(vocabulary, k=45)
    made = []
    for i in range(70):
        words = rng.choices(vocabulary, k=rng.randint(1, 120))
        if i % 3 == 0:
            words[len(words) // 2 : len(words) // 2] = passage[rng.randint(0, 10) : rng.randint(20, 45)]
        if i % 4 == 1 and made:
            words = (rng.choice(made) or "x").split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        made.append(rng.choice([" ", "\n", "  "]).join(w.title() if rng.random() < 0.1 else w for w in words))
    return made + made[:5] + ODD


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(3 * i - 20, t) for i, t in enumerate(texts())], SCHEMA).persist()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(row.text))
        sets[row.doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, width=4).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_near_duplicates_keep_columns_rows_without_id_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b", 1), (None, "a b", 2), (1, "a b", 3), (2, "A  b", 4)], "doc_id long, text string, component_id int")
    kept = without_near_duplicates(rows)
    assert kept.columns == rows.columns and sorted(r.component_id for r in kept.collect()) == [1, 2, 3]
    assert near_duplicate_groups(rows.limit(0)).count() == 0


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (500, 501), (501, 500), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {500: 500, 501: 500}


@pytest.mark.parametrize("length", [8, 20])
def test_repeated_passages_equal_brute_force(docs, length):
    seen, expected = set(), {}
    for row in sorted(docs.collect()):
        words = (row.text or "").encode().split()
        removed = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                removed.update(range(i, i + length))
            seen.add(window)
        expected[row.doc_id] = (len(words), len(removed), [w.decode() for i, w in enumerate(words) if i not in removed])
    got = without_repeated_passages(docs, length).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, [w.decode() for w in r.text.encode().split()]) for r in got} == expected


def test_repeated_rows_and_ids_of_passages(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(1, text, "a"), (1, text, "b"), (2, text + " end", "c"), (None, None, "d")]
    got = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 0, 0), (1, 25, 0), (1, 25, 0), (2, 26, 25)]


def test_columns_named_like_inner_ones_stay(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    names = ["_place", "_tag", "_STARTS", "_counts", "_hit_id", "_hit_text", "place", "tag"]
    rows = spark.createDataFrame([(1, passage), (2, passage), (3, "else")], SCHEMA).select("*", *(F.lit(n).alias(n) for n in names))
    cut = without_repeated_passages(rows, 20).orderBy("doc_id")
    assert [r.n_removed for r in cut.collect()] == [0, 25, 0]
    assert cut.select(*names).distinct().collect() == [tuple(names)]
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    clean = without_benchmark_passages(rows, items)
    assert clean.columns == rows.columns and [tuple(r) for r in clean.collect()] == [(3, "else", *names)]


def test_benchmark_hits_equal_brute_force(spark, docs):
    rows = docs.collect()
    items = [(1, rows[0].text), (2, rows[3].text[:90]), (2, rows[3].text[:90]), (30, "one"), (4, None), (5, "--"), (None, "a, b. c")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = pattern.findall(lower(text))
        for i in range(max(0, len(words) - 10) + bool(words)):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    expected = {}
    for row in rows:
        words, hit, found = pattern.findall(lower(row.text)), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if (window := tuple(words[i : i + length])) in windows:
                    hit.update(range(i, i + length))
                    found |= {str(x) for x in windows[window] if x is not None}
        expected[row.doc_id] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_hits(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected
    clean = {i for i, (_, n_hit, _) in expected.items() if not n_hit}
    assert {r.doc_id for r in without_benchmark_passages(docs, benchmark).collect()} == clean
    assert benchmark_hits(docs, benchmark.limit(0)).where(F.col("n_hit") > 0).count() == 0


def test_edits_and_fingerprints(docs):
    rows = sorted(docs.collect())
    got = {r.doc_id: r for r in fingerprints_after_edit(docs).collect()}
    assert len(got) == len(rows)
    for row, after in zip(rows, rows[1:] + rows[:1]):
        text, cut = row.text or "", len(row.text or "") // 4
        edited = text[: len(text) - cut] + (after.text or "")[:cut]
        found = got[row.doc_id]
        assert (found.n_chars, found.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (found.near_edited == 1) if edited == text else True
    by_text = {}
    for row in rows:
        assert by_text.setdefault(row.text or "", got[row.doc_id].fingerprint) == got[row.doc_id].fingerprint


def test_texts_that_share_a_long_passage_share_a_hash():
    rng = random.Random(3)
    draw = lambda n: "".join(rng.choices("abcdefgh ", k=n)).encode()
    for _ in range(50):
        shared = draw(GRAM + WINDOW - 1)
        first, second = (winnow(_points(draw(rng.randint(0, 300)) + shared + draw(rng.randint(0, 300))))[0] for _ in range(2))
        assert set(first.tolist()) & set(second.tolist())


def test_short_texts_keep_a_hash_when_their_last_quarter_changes():
    rng = random.Random(5)
    draw = lambda n: "".join(rng.choices("abcdefgh ", k=n)).encode()
    for size in [*range(4, 80)] * 5:
        text, cut = draw(size), size // 4
        before, after = (winnow(_points(t))[0] for t in (text, text[: size - cut] + draw(cut).upper()))
        assert likeness(before, after) > 0, size
