"""Packing of tokenized documents into training sequences, as full as can be.

Each task packs its pieces by best fit: longest first, each into the fullest
sequence that still has room. Sequences with less room than the shortest piece
needs are done. The others travel on as items of their own to fewer tasks, which pack them again,
until one task has seen all that is left or a round no longer helps.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tokens import encoder, read_bytes
from barsmith.llm.words import in_slices
from barsmith.sinks.workspace import stage

#: Items that one task packs, and how many tasks of a round give theirs to one of the next.
TASK_ITEMS, MERGED_TASKS = 50_000, 8
_PIECE = "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint>"
_BINS = f"fill long, pieces array<{_PIECE}>, group string"


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The number of the sequence that each item goes to."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room
    rooms = 0  # bit r: there is a sequence with room r
    out, used = np.empty(len(lengths), np.int64), 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        out[item] = chosen
        if room > length:
            open_bins[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return out


def best_fit_by_group(lengths: np.ndarray, groups: pa.Array, capacity: int) -> np.ndarray:
    """As :func:`best_fit`, but items of different groups never go to the same sequence."""
    codes = groups.dictionary_encode(null_encoding="encode").indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    out, used = np.empty(len(lengths), np.int64), 0
    for at in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
        out[at] = used + best_fit(lengths[at], capacity)
        used = int(out[at].max()) + 1
    return out


def document_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text",
                    group_col: str | None = None) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length, ids_crc32 and, if given, the text column ``group_col``.

    A document is its token ids and ``end_id``; only one of more than
    ``capacity`` ids is cut. A null or empty text is just the end id.
    """
    tokenizer = read_bytes(tokenizer_path)
    end, step = np.array([end_id], "<i4").tobytes(), 4 * capacity

    def encode(batches):
        for batch in batches:
            for part in in_slices(batch, "text"):
                rows = []
                for doc_id, group, ids in zip(part["doc_id"].to_pylist(), part["group"].to_pylist(), encoder(tokenizer).encode(part["text"].to_pylist()), strict=True):
                    ids += end
                    rows += [(doc_id, i // step, i // 4, min(step, len(ids) - i) // 4, zlib.crc32(ids[i:i + step]), group) for i in range(0, len(ids), step)]
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32", "group"])

    group = F.lit(None) if group_col is None else F.col(group_col)
    pieces = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), group.cast("string").alias("group")).mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long, group string")
    return pieces.drop("group") if group_col is None else pieces.withColumnRenamed("group", group_col)


def pack_pieces(pieces: DataFrame, capacity: int, group_col: str | None = None) -> DataFrame:
    """``pieces`` with sequence_id and offset: no sequence holds more than ``capacity``, and none has a gap.

    With the text column ``group_col``, all pieces of a sequence are of one group.
    """
    spark = pieces.sparkSession

    def pack(batches):
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        fills, members = rows["fill"].to_numpy(), rows["pieces"].combine_chunks()
        members = pa.concat_arrays(members.chunks) if isinstance(members, pa.ChunkedArray) else members
        groups = rows["group"].combine_chunks()
        groups = pa.concat_arrays(groups.chunks) if isinstance(groups, pa.ChunkedArray) else groups
        chosen = best_fit_by_group(fills, groups, capacity)
        order = np.argsort(chosen, kind="stable")
        counts = np.bincount(chosen, weights=members.value_lengths().to_numpy()).astype(np.int64)
        merged = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), members.take(pa.array(order)).flatten())
        yield pa.RecordBatch.from_arrays([pa.array(np.bincount(chosen, weights=fills).astype(np.int64)), merged, groups.take(pa.array(np.unique(chosen, return_index=True)[1]))],
                                         names=["fill", "pieces", "group"])

    def spread(batches):
        for batch in batches:
            members = batch["pieces"]
            flat, first = members.flatten(), np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())])
            ends = np.concatenate([[0], np.cumsum(flat.field("length").to_numpy())])
            owner = np.repeat(np.arange(len(batch)), np.diff(first))
            yield pa.RecordBatch.from_arrays([*flat.flatten(), batch["sequence_id"].take(pa.array(owner)), pa.array(ends[:-1] - ends[first[:-1]][owner]), batch["group"].take(pa.array(owner))],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "group"])

    group = F.lit(None) if group_col is None else F.col(group_col)

    left = stage(spark, pieces.select(F.col("length").alias("fill"), F.array(F.struct("doc_id", "piece", "start", "length", "ids_crc32")).alias("pieces"), group.cast("string").alias("group")), "pieces")
    count, shortest = left.agg(F.count("*"), F.min("fill")).first()
    done = []
    tasks = math.ceil(count / TASK_ITEMS)
    while count:
        packed = stage(spark, left.repartition(tasks).mapInArrow(pack, _BINS), "sequences")
        full = F.col("fill") > capacity - shortest
        before, left = count, packed.where(~full)
        count = left.count()
        fewer = max(math.ceil(count / TASK_ITEMS), tasks // MERGED_TASKS, 1)
        if tasks == 1 or fewer >= tasks and count > 0.99 * before:
            done.append(packed)
            break
        done.append(packed.where(full))
        tasks = fewer
    bins = left if not done else done[0]
    for more in done[1:]:
        bins = bins.union(more)
    packed = bins.withColumn("sequence_id", F.monotonically_increasing_id()).select("sequence_id", "pieces", "group").mapInArrow(
        spread, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, group string")
    return packed.drop("group") if group_col is None else packed.withColumnRenamed("group", group_col)
