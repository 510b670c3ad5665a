"""A training corpus from raw documents, stage by stage.

Each stage takes what the stage before it kept, as a stored table, and returns
the documents that it keeps, with the columns of ``documents``. The last one
returns packed token sequences. :func:`run` applies all of them.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.decontamination import find_contamination
from barsmith.llm.language_id import identify_languages
from barsmith.llm.near_duplicates import near_duplicates
from barsmith.llm.packing import document_pieces, pack_pieces
from barsmith.llm.repeated_passages import free_name, remove_repeated_passages
from barsmith.sinks.workspace import stage


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _with_row(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, as ids may be null or repeat, and that column's name.

    The number is made of the row's file and its place there, which stay the same
    however often and wherever the table is read. Other rows are stored first.
    """
    row, file = free_name(docs, "row"), free_name(docs, "file")
    place = F.col("_metadata.row_index"), F.col("_metadata.file_path").alias(file)
    try:
        rows = docs.select("*", place[0].alias(row), place[1])
    except AnalysisException:
        rows = stage(spark, docs, "rows").select("*", place[0].alias(row), place[1])
    number = free_name(rows, "number")
    files = stage(spark, rows.select(file).distinct().withColumn(number, F.row_number().over(Window.orderBy(file))), "files")
    return rows.join(files, file).withColumn(row, F.shiftleft(F.col(number).cast("long"), 40) + F.col(row)).select(*docs.columns, row), row


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language: null texts and those without a letter.

    The documents' own labels teach the model, and ``lang`` becomes the language
    found in the text, or ``und`` if no document is labelled. It decides which
    documents :func:`pack_documents` puts together.
    """
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    # Rows go through whole, as ids may be null or repeat. Without an id, the text decides whether the model learns from a row.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    labelled = docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("row"), "text", "lang")
    found = identify_languages(rows, labelled, _tokenizer("piece_bpe_32k.model"), id_col="row")
    return found.select("row.*", "lang_pred").withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the first of the table."""
    rows, row = _with_row(spark, docs)
    copies = near_duplicates(rows, id_col=row).where("not kept").select(row)
    return rows.join(copies, row, "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that occur more than once; documents left without a word go."""
    cut = remove_repeated_passages(docs, min_words=50).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    rows, row = _with_row(spark, docs)
    found = find_contamination(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=row)
    return rows.join(found.where("contaminated").select(row), row, "left_anti").select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2,048, each in one language, so that training can weigh languages."""
    pieces = document_pieces(docs, _tokenizer("word_bpe_49k.json"), end_id=0, capacity=2048, group_col="lang")
    return pack_pieces(pieces, capacity=2048, group_col="lang")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, sf_dir), name)
    return docs
