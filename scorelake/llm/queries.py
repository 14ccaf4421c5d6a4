"""Corpus jobs over landed tables: each takes ``(spark, data_root)``.

``data_root`` holds ``documents``, ``embeddings`` and ``labels`` as
``{table}.parquet``.  The jobs apply an operator with production settings to
the whole table and give one row per document, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm.embedding_dedup import link_embeddings
from scorelake.llm.fingerprints import fingerprint_documents
from scorelake.llm.language_id import identify_languages, learn
from scorelake.llm.license_scan import scan_licenses
from scorelake.llm.line_dedup import apply_keep_bitmaps, repeated_line_bitmaps
from scorelake.llm.mixing import mix_sources
from scorelake.llm.near_dedup import near_duplicates
from scorelake.llm.nearest import nearest_vectors
from scorelake.llm.packing import pack_documents
from scorelake.llm.personal_data import KINDS, find_personal_data, spans_as_text
from scorelake.llm.quality import classify


def _table(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_root}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def embedding_duplicates(spark: SparkSession, data_root: str) -> DataFrame:
    """Vectors at cosine 0.95 or more: link counts, component and the vector to keep."""
    return link_embeddings(_table(spark, data_root, "embeddings")).withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, data_root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest are held out."""
    docs = _table(spark, data_root, "documents")
    held_out = lambda id_col: F.crc32(F.col(id_col).cast("string")) % 5 == 0
    model = learn(docs, ~held_out("doc_id"))
    return identify_languages(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("language").alias("lang_pred"), "score", "languages"
    )


def documents_without_repeated_lines(spark: SparkSession, data_root: str) -> DataFrame:
    """Line counts and the digest of what is left of each document without lines found in ten or more."""
    docs = _table(spark, data_root, "documents").select("doc_id", "text")
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long")
    cleaned = apply_keep_bitmaps(docs.withColumn("n_lines", n_lines), repeated_line_bitmaps(docs), count_col="n_dropped")
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, data_root: str) -> DataFrame:
    """Documents that share three quarters of their five-word shingles, by component."""
    return near_duplicates(_table(spark, data_root, "documents")).withColumnRenamed("id", "doc_id")


def document_personal_data(spark: SparkSession, data_root: str) -> DataFrame:
    """Counts and places of personal data, with a digest of those found by pattern."""
    found = find_personal_data(_table(spark, data_root, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < 4)
    others = [F.array_remove(F.transform("spans", lambda s: s["kind"]), k) for k in range(4)]
    counts = [(F.size("spans") - F.size(others[k])).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(spans_as_text(base).cast("binary"), 256).alias("base_sha256"), spans_as_text(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, data_root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mix = mix_sources(_table(spark, data_root, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def document_fingerprints(spark: SparkSession, data_root: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, with their likeness."""
    return fingerprint_documents(_table(spark, data_root, "documents")).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_root, "documents"), tokenizer_file()).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, data_root: str) -> DataFrame:
    """Which documents to keep, by their text and by their site."""
    docs, labels = _table(spark, data_root, "documents"), _table(spark, data_root, "labels")
    return classify(docs, labels).drop("text_key").withColumnRenamed("id", "doc_id")


def document_licenses(spark: SparkSession, data_root: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(_table(spark, data_root, "documents")).withColumnsRenamed(
        {"id": "doc_id", "n_phrases": "n_base", "phrase_labels": "base_labels"}
    )


def nearest_embeddings(spark: SparkSession, data_root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    return nearest_vectors(_table(spark, data_root, "embeddings"), F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")
