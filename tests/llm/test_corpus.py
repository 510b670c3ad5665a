"""Stages of the corpus pipeline on small invented rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("lang", ["en", None])
def test_language_stage_drops_only_texts_without_letters(spark, lang):
    rows = [(1, "the first text", lang), (None, "a text without an id", lang), (None, "another one", None), (2, "12 !?", lang), (3, None, lang), (4, "", lang), (5, "same id", lang), (5, "- 5 -", lang)]
    docs = spark.createDataFrame([(*r, "web", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    expected = {(i, text, lang or "und", "web", len(text)) for i, text, _ in (rows[0], rows[1], rows[2], rows[6])}
    assert {tuple(r) for r in kept.collect()} == expected and kept.count() == 4


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_rows_with_null_and_repeated_ids(spark, scratch_dir):
    def text(seed, words=80):
        return " ".join(f"w{seed}x{i}" for i in range(words))

    item, shared = "the answer to this question of the benchmark is forty two", text("shared", 60)
    rows = [
        (1, text(1)), (1, text(1)), (None, text(2)), (None, text(2)), (3, text(3)), (None, text(3)),  # copies
        (4, text(4) + " " + item), (4, text(5)), (None, text(6) + " " + item), (None, text(7)),  # contaminated ones share ids with clean ones
        (8, text(8) + " " + shared), (8, text(9) + " " + shared), (None, "12 !?"), (9, None), (10, ""),
    ]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    for name, step in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stage(spark, step(spark, docs, scratch_dir), name)
        assert kept.columns == docs.columns
        docs = kept
    assert sorted(r.text.strip() for r in docs.collect()) == sorted(text(i) for i in (1, 2, 3, 5, 7, 8, 9))
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert packed.count() == 7 and packed.select("sequence_id").distinct().count() == 2


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_language_found_in_texts_decides_what_is_packed_together(spark, scratch_dir):
    # Made-up texts; the label of the last one is missing and that of the one before is wrong.
    english = ["the house and the garden are old", "where is the garden of this house", "this old house is where the garden was"]
    german = ["das Haus und der Garten sind alt", "wo ist der Garten von diesem Haus", "dieses alte Haus ist wo der Garten war"]
    rows = [(i, text, lang) for i, (text, lang) in enumerate([(t, "en") for t in english * 4] + [(t, "de") for t in german * 4])]
    rows += [(100, "the old garden of the house", "de"), (101, "der alte Garten und das Haus", None)]
    docs = spark.createDataFrame([(*r, "web", len(r[1])) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    known = corpus_pipeline.stage(spark, corpus_pipeline.keep_known_languages(spark, docs, scratch_dir), "known")
    packed = corpus_pipeline.pack_documents(spark, known, scratch_dir).collect()
    sequences = {r.doc_id: r.sequence_id for r in packed}
    assert len(packed) == len(rows) and len(set(sequences.values())) == 2
    assert sequences[100] == sequences[0] != sequences[12] == sequences[101]
    assert {r.doc_id: r.lang for r in packed}[100] == "en"
