"""Repeated passages, near duplicates and contamination against brute force on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from barsmith.llm import near_duplicates as near
from barsmith.llm.components import connected_components
from barsmith.llm.decontamination import find_contamination
from barsmith.llm.near_duplicates import near_duplicates
from barsmith.llm.repeated_passages import COVERS, remove_repeated_passages

SCHEMA = "doc_id long, text string, chunk string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int = 5) -> list[tuple]:
    """Texts with shared passages, exact and near copies, and odd rows; extra columns have clashing names."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(4)) for _ in range(400)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, base = words(60), words(120)
    texts = [None, "", " \n\t", "one", "one", "Two words", "x" * 5000, " ".join(words(35)), " ".join(["same"] * 90)]
    texts += [" ".join(words(rng.randrange(50)) + passage[rng.randrange(30):] + words(20)) for _ in range(12)]
    for edits in [0, 0, 1, 1, 2, 3, 4, 5, 6, 8, 12] * 3:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append("\n".join([" ".join(copy[:50]), " ".join(copy[50:])]))
    return [(i, t, "c", "w") for i, t in enumerate(texts)]


@pytest.mark.parametrize("period", sorted(COVERS))
def test_covers_align_any_two_places(period):
    cover = COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("min_words", [4, 35])
def test_repeated_passages_equal_brute_force(spark, min_words):
    rows = invented()
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), min_words).collect()}
    split = {i: WORD.findall(t or "") for i, t, *_ in rows}
    seen = Counter(tuple(w[i:i + min_words]) for w in split.values() for i in range(len(w) - min_words + 1))
    for i, words in split.items():
        gone = set()
        for at in range(len(words) - min_words + 1):
            if seen[tuple(words[at:at + min_words])] > 1:
                gone |= set(range(at, at + min_words))
        assert (got[i].n_words, got[i].n_removed, got[i].chunk) == (len(words), len(gone), "c")
        assert WORD.findall(got[i].text or "") == [w for at, w in enumerate(words) if at not in gone]
    assert got[0].text is None and got[1].text == ""


def _groups(rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[a:a + size]) for a in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and 100 * common >= percent * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {i: (len(sets[i]), least[i], least[i] == i) for i in sets}


@pytest.mark.parametrize("block", [128, 4])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_CLASSES", block)
    rows = invented()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == _groups(rows, 3, 85)


def test_many_near_copies_propose_few_links(spark, monkeypatch):
    # Made-up copies of one text, each with another last word.
    rows = [(i, " ".join([*(f"w{k}" for k in range(150)), f"end{i}"])) for i in range(300)]
    proposed = []

    def counted(spark, links):
        proposed.append(links.count())
        return connected_components(spark, links)

    monkeypatch.setattr(near, "connected_components", counted)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}
    assert max(proposed) < 2 * len(rows)


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 4
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(7, 3, False), (3, 3, True), (None, None, True)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(200, 260)]
    got = connected_components(spark, spark.createDataFrame(links, "a long, b long")).groupBy("component").count().collect()
    assert {tuple(r) for r in got} == {(100, 41), (5, 61)}


def test_contamination_equals_brute_force(spark):
    rows = invented()
    items = [(i, " ".join(WORD.findall(rows[k][1].upper() if i == 2 else rows[k][1])[a:b])) for i, (k, a, b) in enumerate([(10, 0, 40), (12, 5, 12), (30, 3, 30), (3, 0, 1)])]
    items += [(9, None), (10, ""), (None, "Two words"), (11, "not there at all")]
    got = find_contamination(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id int, text string"))
    between = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = lambda t: between.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = fold(text)
        for at in range(max(1, len(words) - 9)) if words else ():
            windows[tuple(words[at:at + 10])].add(item)
    expected = {}
    for i, text, *_ in rows:
        words, hit, found = fold(text), set(), set()
        for window, ids in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= ids - {None}
        expected[i] = (len(words), len(hit), sorted(map(str, found)), bool(hit))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()} == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert remove_repeated_passages(none).count() == near_duplicates(none).count() == find_contamination(none, items).count() == 0
    assert find_contamination(one, items).where(~F.col("contaminated")).count() == 1
