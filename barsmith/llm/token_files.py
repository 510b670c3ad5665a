"""Token ids of documents in ORC files, in order of the document ids.

Every file holds a range of ids, so a reader finds documents by metadata: file
and stripe statistics, row indexes inside stripes and Bloom filters on the id
let it skip the rest, and stripes are read in parallel. Integer run-length
encoding stores the token ids.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.tokens import encoder, read_bytes
from barsmith.llm.words import in_slices
from barsmith.llm.worker_memory import forget

def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write them as ORC to ``path``.

    The columns are doc_id, start_in_file, n_tokens and token_ids.

    A null or empty text has just the end id. Rows that repeat an id, or have
    none, are documents of their own; null ids come first.
    """
    tokenizer = read_bytes(tokenizer_path)
    end = np.array([end_id], "<i4").tobytes()

    def encode(batches):
        start = 0
        for batch in batches:
            for part in in_slices(batch, "text"):
                ids = [x + end for x in encoder(tokenizer).encode(part["text"].to_pylist())]
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(start + offsets[:-1]), pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4"))),
                ], names=["doc_id", "start_in_file", "n_tokens", "token_ids"])
                start += int(offsets[-1])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (rows.mapInArrow(encode, "doc_id long, start_in_file long, n_tokens long, token_ids array<int>").write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.create.index", "true").option("orc.row.index.stride", "1000").option("orc.compress", "zstd")
     .orc(path))


def read_documents(spark: SparkSession, path: str, ids: list[int]) -> DataFrame:
    """The rows of a few documents; files, stripes and row groups without them are skipped."""
    return spark.read.orc(path).where(F.col("doc_id").isin(ids))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold per document: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it. Files hold ascending
    ranges of ids, so it is the sum of the files before plus the place in its own.
    """
    stored = spark.read.orc(path)

    def digest(batches):
        forget()  # the encoder that wrote the files
        for batch in batches:
            ids = batch["token_ids"]
            offsets, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
            crcs = [zlib.crc32(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start_in_file"], batch["file"], pa.array(np.diff(offsets).astype(np.int64)), pa.array(crcs, pa.int64())],
                                             names=["doc_id", "start_in_file", "file", "n_tokens", "ids_crc32"])

    rows = stored.select("doc_id", "start_in_file", "token_ids", F.col("_metadata.file_path").alias("file")).mapInArrow(
        digest, "doc_id long, start_in_file long, file string, n_tokens long, ids_crc32 long")
    files = stored.select("doc_id", "n_tokens", F.col("_metadata.file_path").alias("file")).groupBy("file").agg(
        F.min("doc_id").alias("least"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy(F.col("least").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(files, "file").select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")
