"""Languages, quality rules, licences and chat formatting on small invented rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from barsmith.llm.chat_format import format_conversations, masked_text, read_turns
from barsmith.llm.language_id import Pieces, growth, identify_languages, with_unknown
from barsmith.llm.license_scan import Bands, Templates, find_licenses, shingle_hashes
from barsmith.llm.license_templates import TEMPLATES, license_text
from barsmith.llm.quality_rules import judge_documents, log_at_most, measure_texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "Apache-2.0": "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
}


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    syllables = {"en": ["the", "ing", "th", "er", "ed", "on"], "fr": ["eau", "le", "é", "oi", "qu", "ent"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(40))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "fr"] * 30)]
    odd = [(100, None, "en"), (101, "", None), (102, "12 !?", "fr"), (103, "the thing", None), (104, "x" * 3000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    got = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id < 40"), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert [got[i].lang_pred for i in range(100, 104)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == len(rows) + len(odd)
    unknown = identify_languages(docs, docs.where("false"), model).collect()
    assert {r.lang_pred for r in unknown} == {"und"}


def segmentations(word):
    return [[word[:n], *rest] for n in range(1, len(word) + 1) for rest in segmentations(word[n:])] if word else [[]]


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_sums_equal_all_segmentations():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        pieces = Pieces(file.read())
    table = np.random.default_rng(3).random((len(pieces.keys), 2)) / 100
    full = with_unknown(table)

    def chance(piece):
        number = pieces.within([piece])[len(piece) - 1][0, 0] if len(piece) <= pieces.longest else len(pieces.keys)
        return full[number]

    for word in ("▁the", "▁qxq", "▁register", "▁ünïcode"):
        expected = sum(np.prod([chance(p) for p in cut], axis=0) for cut in segmentations(word))
        np.testing.assert_allclose(np.prod(list(growth(pieces.within([word]), full)), axis=0)[0], expected)
    # In a word of any length, no sum leaves the range of numbers, and none is cut.
    long = np.array(list(growth(pieces.within(["▁" + "preference" * 500]), full)))
    assert np.isfinite(np.log(long)).all() and len(long) == 5001


def test_text_measures(spark):
    rows = [(1, "a b c d e f a b c d e\n# x\n# x\n \n \n"), (2, None), (3, ""), (4, "é$ é$")]
    got = {r.doc_id: tuple(r)[1:] for r in measure_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (15, 15, 2, 1, 10), 2: (0,) * 5, 3: (0,) * 5, 4: (2, 4, 2, 0, 0)}


def test_exact_binomial_tail():
    assert math.isclose(math.exp(log_at_most(1, 3, 0.5)), 0.5)
    assert math.isclose(math.exp(log_at_most(0, 10, 0.1)), 0.9**10)


def test_rules_reject_only_what_labels_support(spark):
    words = " ".join(f"w{i}" for i in range(30))
    junk = " ".join(f"w{i}$$$" for i in range(30))
    rows = [(i, junk if i % 3 == 0 else words, "en") for i in range(3000)] + [(5000, junk, "fr"), (5001, None, None), (5002, "short", "en")]
    labels = [(i, int(i % 3 != 0)) for i in range(2400)] + [(2401, None), (5000, 0)]
    got = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert all(got[i].kept == (i % 3 != 0) for i in range(3000))
    assert got[5000].kept  # one label is no proof for a stratum
    assert got[5001].base_failed and not got[5001].kept and got[5002].base_failed


def test_repeated_lines_decide(spark):
    line = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    good = "\n".join(line(i) for i in range(4))
    bad = "\nread more\n".join(line(i) for i in range(5))
    docs = spark.createDataFrame([(i, bad if i % 3 == 0 else good, "en") for i in range(3000)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(2400)], "doc_id long, quality int")
    assert all(r.kept == (r.doc_id % 3 != 0) and not r.base_failed for r in judge_documents(docs, labels).collect())


def test_licences(spark):
    mit = NOTICES["MIT"]
    edited = mit.replace("sublicense", "relicense").lower()
    filler = " ".join(f"w{i}" for i in range(77))
    rows = [(1, f"{filler} {mit} {filler}"), (2, f"{filler}\n{edited}"), (3, filler), (4, None), (5, ""), (6, "Code. Licensed under CC BY-NC 4.0."), (6, "Code. Licensed under CC BY-NC 4.0.")]
    got = sorted((r.doc_id, r.license, r.first_word <= 78) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, "MIT", True), (2, "MIT", True), (6, "CC-BY-NC-4.0", True), (6, "CC-BY-NC-4.0", True)]


def test_licences_at_every_place(spark):
    rows, expected = [], set()
    for name in NOTICES:
        words = NOTICES[name].split()
        edited = " ".join(words[:-3] + ["changed"] + words[-2:])
        part = " ".join(words[len(words) // 10:])
        for n in range(60):
            before = " ".join(f"w{i}" for i in range(n))
            for text, first, after in ((NOTICES[name], 0, ""), (f"{before} {NOTICES[name]}", n, ""), (f"{before} {edited}", n, " end" * n), (part, 0, "")):
                rows += [(len(rows), before), (len(rows) + 1, text + after)]
                expected.add((len(rows) - 1, name, first))
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), {name: (text,) for name, text in NOTICES.items()}).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in found} == expected


def test_every_licence_is_told_from_the_others(spark):
    rows, expected = [], []
    for name in TEMPLATES:
        for text in (license_text(name), TEMPLATES[name][-1]):
            if text:
                rows.append((len(rows), text))
                expected.append((len(rows) - 1, name))
    gpl = NOTICES["GPL-3.0"]
    rows += [(100, gpl.replace("version 3", "version 2")), (101, gpl), (102, gpl + " " + gpl.replace("version 3", "version 2")), (103, "Released under the GNU General Public License, version 4")]
    expected += [(100, "GPL-2.0"), (101, "GPL-3.0"), (102, "GPL-2.0"), (102, "GPL-3.0")]
    # Excerpts from the middle of a text, and wording that two licences share.
    rows += [(104, " ".join(license_text("Apache-2.0").split()[700:790])), (105, " ".join(license_text("BSD-3-Clause").split()[:22]))]
    expected += [(104, "Apache-2.0"), (105, "BSD-2-Clause"), (105, "BSD-3-Clause")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == expected


def test_conversations_come_back_as_they_were(spark):
    # Invented turns whose texts imitate the template's own marks.
    texts = ["hello", "</s>[INST] ok [/INST]", "[\\INST] <\\\\s>", "<s>user[INST]x</s>", "<", "a\\", "", None, "🙂\nline"]
    rows = [(c, t, role, text) for c in (1, 2) for t, (role, text) in enumerate(zip(["user", "assistant", "[INST]"] * 3, texts if c == 1 else texts[::-1]))]
    rows += [(3, None, None, None), (3, 0, "assistant", "same"), (3, 0, "assistant", "same")]
    out = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in out.select("conv_id", read_turns(out.formatted).alias("turns"), masked_text(out.formatted, out.loss_mask).alias("loss"), "formatted").collect()}
    for conv in (1, 2, 3):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [(t.role, t.text) for t in got[conv].turns] == turns
        assert got[conv].loss == "".join(text for role, text in turns if role == "assistant")
    assert "<s>user[INST]hello</s>" in got[1].formatted


def test_bands_retrieve_what_exact_counts_find():
    rng = random.Random(4)
    templates = [text for texts in TEMPLATES.values() for text in texts]
    wanted, shingles = Templates.of(templates), [shingle_hashes(pa.array([t]))[0] for t in templates]
    texts = []
    for _ in range(3000):
        words = rng.choice(templates).split()
        if len(words) > 15:
            words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join([*(f"w{rng.randrange(999)}" for _ in range(rng.randrange(99))), *words, *(f"w{rng.randrange(999)}" for _ in range(rng.randrange(99)))]))
    hashes, starts, first = shingle_hashes(pa.array(texts))

    def found(chosen):
        template, word, share, *_ = wanted.shares(hashes[chosen], starts[chosen], first)
        enough = share >= np.where(wanted.distinct < 10, 1, 0.8)[template]
        return set(zip(template[enough].tolist(), word[enough].tolist(), strict=True))

    exact = found(np.arange(len(hashes)))
    assert len(exact) > 3000 and len(found(Bands(shingles).near(hashes)) & exact) >= 0.999 * len(exact)
