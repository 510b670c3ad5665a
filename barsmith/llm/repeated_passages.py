"""Removal of passages that occur more than once in a corpus.

A word goes if any window of ``min_words`` words over it occurs elsewhere,
in another document or in its own. Comparing every window of a corpus would
shuffle a row per word, so the search has two steps:

1. *Anchors.* Only windows at certain places are hashed: those whose word
   number modulo a period lies in a difference cover. For any two places there
   is a shift below the period that brings both into the cover, so two equal
   passages of ``min_words`` words always share an aligned anchor of
   ``min_words - period + 1`` words.
2. *Extension.* Windows of full length are hashed only around anchors that
   occur more than once, and compared by their hashes.

Documents are dealt out in chunks of a few megabytes. A chunk sends each hash
at most twice, so a passage that a third of all documents share weighs no more
than its number of chunks, and hears back which of its hashes occur again.
Hashes have 64 bits besides the bucket they are dealt to, which an independent
hash chooses, so chance matches stay rare as the corpus and the buckets grow.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barsmith.llm.words import Words, in_slices, split_words, window_hashes

#: Perfect difference sets: each non-zero residue is the difference of two members exactly once.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
CHUNK_BYTES, BUCKET_BYTES = 8 << 20, 32 << 20
_SENT = "chunk long, bucket long, hashes binary"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of name_, name__, ... that is no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _period(min_words: int) -> int:
    return max(p for p in COVERS if p <= max(1, min_words - min_words // 3))


def _anchors(words: Words, hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, int]:
    period = _period(min_words)
    size = min_words - period + 1
    starts = words.windows(size)
    place = (starts - words.first[:-1][words.text_of()[starts]]) % period
    return starts[np.isin(place, COVERS[period])], size


def _near(words: Words, anchors: np.ndarray, min_words: int) -> np.ndarray:
    """Starts of the full windows that hold one of the anchors."""
    edge = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edge, np.maximum(anchors - _period(min_words) + 1, words.first[:-1][words.text_of()[anchors]]), 1)
    np.add.at(edge, anchors + 1, -1)
    starts = words.windows(min_words)
    return starts[np.cumsum(edge)[starts] > 0]


def _send(chunk: int, found: list[tuple[np.ndarray, np.ndarray]], buckets: int) -> pa.Table:
    """One row per bucket with the chunk's hashes for it: each once, or twice if it occurs again in the chunk."""
    keys = np.concatenate([k for k, _ in found] or [np.zeros(0, np.uint64)])
    bucket = np.concatenate([b for _, b in found] or [np.zeros(0, np.uint64)]) % np.uint64(buckets)
    order = np.lexsort((keys, bucket))
    keys, bucket = keys[order], bucket[order]
    same = np.zeros(len(keys) + 2, bool)
    same[1:-1][1:] = (keys[1:] == keys[:-1]) & (bucket[1:] == bucket[:-1])
    third = same[1:-1] & same[:-2]
    keys, bucket = keys[~third], bucket[~third]
    cuts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
    return pa.table({
        "chunk": pa.array([chunk] * len(cuts), pa.int64()),
        "bucket": pa.array(bucket[cuts].astype(np.int64)),
        "hashes": pa.array([x.tobytes() for x in np.split(keys, cuts[1:])] if len(cuts) else [], pa.binary()),
    })


def _occur_again(sent: pa.Table) -> pa.Table:
    """For each chunk, which of the hashes it sent to this bucket the bucket got twice or more."""
    parts = [np.frombuffer(x, np.uint64) for x in sent["hashes"].to_pylist()]
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    again = values[counts > 1]
    back = [np.unique(x[_among(x, again)]).tobytes() for x in parts]
    return pa.table({"chunk": sent["chunk"], "bucket": sent["bucket"], "hashes": pa.array(back, pa.binary())})


def _known(table: pa.Table) -> np.ndarray:
    parts = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values the sorted array ``known`` holds."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _without(words: Words, gone: np.ndarray) -> list[bytes]:
    """The texts without the marked words and the white space after each."""
    texts = []
    for t in range(len(words.offsets) - 1):
        lo, hi = words.first[t], words.first[t + 1]
        at, end = words.offsets[t], words.offsets[t + 1]
        edges = np.flatnonzero(np.diff(gone[lo:hi].astype(np.int8), prepend=0, append=0)) + lo
        kept = []
        for a, b in edges.reshape(-1, 2):
            kept.append(words.data[at:words.starts[a]].tobytes())
            at = words.starts[b] if b < hi else end
        texts.append(b"".join([*kept, words.data[at:end].tobytes()]))
    return texts


def remove_repeated_passages(docs: DataFrame, min_words: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the texts, and the columns n_words and n_removed.

    All windows are judged on the texts as they come in, so every copy of a
    passage goes. Kept words and the white space between them stay as they are.
    A null text stays null and has no words; an empty text stays empty. Rows are
    documents of their own even if their ids repeat (``id_col`` only deals them
    out). Existing columns n_words and n_removed are replaced.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks, buckets = math.ceil((total + 1) / CHUNK_BYTES), math.ceil((total + 1) / BUCKET_BYTES)
    docs = docs.drop("n_words", "n_removed")
    chunk = free_name(docs, "chunk")
    dealt = docs.withColumn(chunk, F.pmod(F.xxhash64(id_col, text_col), F.lit(chunks)))

    def anchors(rows: pa.Table) -> pa.Table:
        found = []
        for part in in_slices(rows, text_col):
            words = split_words(part[text_col])
            hashes = words.hashes()
            starts, size = _anchors(words, hashes, min_words)
            found.append((window_hashes(hashes, starts, size), window_hashes(hashes, starts, size, second=True)))
        return _send(rows[chunk][0].as_py(), found, buckets)

    def windows(rows: pa.Table, repeated: pa.Table) -> pa.Table:
        found, known = [], _known(repeated)
        for part in in_slices(rows, text_col) if len(known) else ():
            words = split_words(part[text_col])
            hashes = words.hashes()
            starts, size = _anchors(words, hashes, min_words)
            starts = _near(words, starts[_among(window_hashes(hashes, starts, size), known)], min_words)
            found.append((window_hashes(hashes, starts, min_words), window_hashes(hashes, starts, min_words, second=True)))
        return _send(rows[chunk][0].as_py() if len(rows) else 0, found, buckets)

    def cut(rows: pa.Table, repeated: pa.Table) -> pa.Table:
        known, out = _known(repeated), []
        for part in in_slices(rows, text_col):
            words = split_words(part[text_col])
            starts = words.windows(min_words) if len(known) else np.zeros(0, np.int64)
            starts = starts[_among(window_hashes(words.hashes(), starts, min_words), known)] if len(starts) else starts
            edge = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + min_words, -1)
            gone = np.cumsum(edge[:-1]) > 0
            sums = np.concatenate([[0], np.cumsum(gone)])
            part = part.drop_columns([chunk])
            if len(starts):
                texts = pa.array(_without(words, gone), pa.binary(), mask=part[text_col].is_null().to_numpy()).cast(pa.string())
                part = part.set_column(part.schema.get_field_index(text_col), text_col, texts)
            part = part.append_column("n_words", pa.array(np.diff(words.first)))
            out.append(part.append_column("n_removed", pa.array(np.diff(sums[words.first]))))
        return pa.concat_tables(out) if out else pa.table({f.name: pa.array([], f.type) for f in rows.schema if f.name != chunk} | {"n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})

    def again(sent: DataFrame) -> DataFrame:
        return sent.groupBy("bucket").applyInArrow(_occur_again, _SENT)

    by_chunk = dealt.groupBy(chunk)
    candidates = again(by_chunk.applyInArrow(anchors, _SENT))
    repeated = again(by_chunk.cogroup(candidates.groupBy("chunk")).applyInArrow(windows, _SENT))
    schema = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return by_chunk.cogroup(repeated.groupBy("chunk")).applyInArrow(cut, schema)
