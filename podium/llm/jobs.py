"""Runnable jobs of the training-data operators, each ``(spark, source_dir)``.

Every job reads whole tables (``documents``, ``pages``, ``benchmark``, ``labels``,
``embeddings``) from ``source_dir``. Most return one row per document, page or vector, with
short digests in place of long texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import (
    decontaminate, html_text, language, licenses, line_dedup, mixing, packing, quality, simhash, source_divergence, toxicity,
    vector_codes, warc,
)

TOXIC_SCORE = 0.3


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """Number of the fold that a key belongs to."""
    return F.crc32(F.col(key).cast("string")) % folds


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", "html")
    texts = html_text.extract_main_text(pages)
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the held-out quarter."""
    docs, labels = (_table(spark, source_dir, t) for t in ("documents", "labels"))
    held_out = _fold("doc_id", 4) == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"),
        (score >= TOXIC_SCORE).cast("int").alias("predicted"), F.col("toxicity.spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs, benchmark = (_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    report = decontaminate.find_passages(docs, benchmark)
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the mix of all sources takes every document."""
    plan = mixing.plan_mix(_table(spark, source_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every web page written to an archive and read back through its index."""
    records = warc.archive_and_read(_table(spark, source_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out third."""
    docs = _table(spark, source_dir, "documents")
    held_out = _fold("doc_id", 3) == 1
    model = language.fit_languages(docs.where(~held_out))
    found = language.detect_language(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    r = licenses.scan_licenses(docs).select("doc_id", "licenses.*")
    return r.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score", "spans",
    )


def shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that many documents share."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs)
    return kept.select("doc_id", "line_dedup.*", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return quality.judge_quality(docs).select("doc_id", "quality_rules.*")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document packed into training sequences, one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short code of every usable vector, from codebooks fitted on all of them."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit_codebooks(vectors)
    coded = vector_codes.with_group_error(vector_codes.encode_vectors(vectors, books).drop("embedding"), out="label_error")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.select("vec_id", "vector_code.*", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of each language differ, and by which words."""
    return source_divergence.audit_divergence(_table(spark, source_dir, "documents"))
