"""The operators of this package over whole tables, as jobs taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import decontamination, language_id, license_scan, merkle_manifest, page_text
from barsmith.llm import near_duplicates as near
from barsmith.llm import packing
from barsmith.llm import quality_rules as quality
from barsmith.llm import repeated_passages as passages
from barsmith.llm import token_counts as counts
from barsmith.llm import token_files as files
from barsmith.llm import whitening
from barsmith.sinks.workspace import new_run_dir

#: White space between words, as Java's regular expressions name it.
SPACE = r"[\x20\x09-\x0D]+"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words removed as repeated passages, and a digest of the rest."""
    texts = _table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = passages.remove_repeated_passages(texts, min_words=35)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles are at least 85 percent the same."""
    return near.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 4,096 tokens."""
    return counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"), limit=4096)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as ORC files and describe each document as read back."""
    path = new_run_dir(spark, "token-files")
    files.write_token_files(_table(spark, data_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return files.token_digests(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    pieces = packing.document_pieces(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=0, capacity=2048)
    return packing.pack_pieces(pieces, capacity=2048)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them, chosen by id, is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language_id.identify_languages(docs, docs.where(~held_out), _tokenizer("piece_bpe_32k.model"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether rules with guaranteed cutoffs keep it."""
    return quality.judge_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many of its words lie in passages of benchmark items, and which items."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences whose notices documents carry, one row per document and licence."""
    return license_scan.find_licenses(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_texts(_table(spark, data_dir, "pages"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along the four components with most variance."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"), components=4)


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, tried on a third of them with their capitals made small."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(changed, F.translate("text", decontamination.UPPER, decontamination.LOWER)).otherwise(F.col("text"))
    return merkle_manifest.verify_rows(_table(spark, data_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], {"text": text})
