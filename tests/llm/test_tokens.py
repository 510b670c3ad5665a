"""Token counts, ids, files and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from barsmith.llm.packing import best_fit, document_pieces, pack_pieces
from barsmith.llm.token_counts import count_tokens
from barsmith.llm.token_files import read_documents, token_digests, write_token_files
from barsmith.llm.tokens import Encoder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def invented(n: int = 400) -> list[str | None]:
    rng = random.Random(3)
    signs = "    \n\t▁aeinsthe<>/s.,!é中ａ\x00\x1c\x85\xa0́ΣİÅ🙂01'"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(n)]
    return [None, "", "a<|endoftext|> b", "</s><s>", "<0x0A>", "a" * 3000, " " * 700, "word, word.\nWord\n\nword  it's", *texts]


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    texts = invented()
    got = {r.doc_id: r for r in count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, limit=50).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts):
        n = len(library.encode(text or ""))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 50)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, name)
    with open(path, "rb") as file:
        encoder = Encoder(file.read())
    texts = invented(5000)
    library = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    for _ in range(2):  # the second time, all words are remembered
        assert encoder.encode(texts) == [np.array(e.ids, "<i4").tobytes() for e in library]


def test_token_files_give_back_the_ids(spark, scratch_dir):
    from tokenizers import Tokenizer

    path, out = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(scratch_dir, "ids")
    texts = invented(60)
    write_token_files(spark.createDataFrame([(9 * i, t) for i, t in enumerate(texts)][::-1], "doc_id long, text string"), out, path, end_id=2)
    got = {r.doc_id: r for r in token_digests(spark, out).collect()}
    start, library = 0, Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[9 * i].start, got[9 * i].n_tokens, got[9 * i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [r.token_ids for r in read_documents(spark, out, [0]).collect()] == [[2]]


def test_best_fit_takes_the_fullest_sequence_with_room():
    assert best_fit(np.array([6, 5, 4, 5, 10]), 10).tolist() == [1, 2, 1, 2, 0]


def test_packing_is_gapless_and_tight(spark):
    texts = [t for t in invented(300)] + ["word " * 900]
    pieces = document_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), os.path.join(FOLDER, "word_bpe_49k.json"), end_id=0, capacity=128)
    rows = pack_pieces(pieces, 128).collect()
    assert sorted((r.doc_id, r.piece, r.length, r.ids_crc32) for r in rows) == sorted((r.doc_id, r.piece, r.length, r.ids_crc32) for r in pieces.collect())
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert len(sequences) <= sum(r.length for r in rows) / 128 * 1.02 + 1


def test_packing_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(document_pieces(none, os.path.join(FOLDER, "word_bpe_49k.json"), 0, 128), 128).count() == 0
