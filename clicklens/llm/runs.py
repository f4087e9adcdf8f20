"""The operators applied to whole tables of a folder, as functions of ``(spark, tables_dir)``.

Tokenizer files are read from the folder that TOKENIZER_DIR names; it must be
the same on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import archives, byte_bpe, language, near_duplicates, ngrams, overlaps, packing, quality, token_counts, vector_search
from clicklens.session import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, by which some are held out from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from labels; every fifth document is held out."""
    docs = _table(spark, tables_dir, "documents")
    scored = quality.score_quality(docs, _table(spark, tables_dir, "labels").where(_fold(5) != 0))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; every tenth is held out from the model's counts."""
    docs = _table(spark, tables_dir, "documents")
    model = ngrams.train(docs.where(_fold(10) != 0))
    return ngrams.score_texts(docs, model).select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 4096."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item."""
    return overlaps.overlap_digests(overlaps.find_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.group_near_duplicates(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    folder = new_run_dir(spark, "archives")
    records = archives.read_archives(archives.write_archives(_table(spark, tables_dir, "pages"), folder), folder)
    # A response's size and digest are taken from what was read, not from its header.
    stored = F.col("payload").isNotNull()
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; every fourth is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    found = language.identify_language(docs, docs.where(_fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return vector_search.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    found = byte_bpe.encode_texts(_table(spark, tables_dir, "documents"), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    digests = found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids")
    return byte_bpe.decode_ids(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("ids", 256).alias("decoded_sha256"))
