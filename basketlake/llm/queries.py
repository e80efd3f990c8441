"""Queries that run each operator with its production parameters, given a Spark session and a table directory."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.embedding_dedup import find_near_duplicate_vectors
from basketlake.llm.exact_dedup import find_duplicates
from basketlake.llm.jaccard import cluster_near_duplicates
from basketlake.llm.language import fit_language_model, identify_languages
from basketlake.llm.mixing import schedule_sources
from basketlake.llm.packing import pack_sequences, explode_sequence_pieces
from basketlake.llm.quality import fit_quality_model, score_quality
from basketlake.llm.repeats import remove_repeated_substrings
from basketlake.llm.staging import checkpoint_for_join
from basketlake.llm.templates import extract_main_text
from basketlake.llm.warc import (
    pages_to_chunks,
    read_warc,
    build_record_index,
    write_warc,
)
from basketlake.storage.scratch import create_scratch_folder

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer used for sequence packing. The directory defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the documents from training."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", in_fold(1, 3).alias("held_out")
    )
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~in_fold(1, 3))
        .select("doc_id", "quality")
        .dropna()
        .distinct()
    )
    model = fit_quality_model(
        docs.filter("NOT held_out").join(checkpoint_for_join(labels), "doc_id")
    )
    return score_quality(docs, model).selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted"
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every document to its exact-duplicate group, marking the largest id in each group as kept."""
    docs = read_table(spark, sf_dir, "documents").selectExpr(
        "doc_id", "text", "sha2(coalesce(text, ''), 256) AS text_sha256"
    )
    return find_duplicates(docs, keep="largest", carry=["text_sha256"])


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each segment's position and token id checksum."""
    docs = read_table(spark, sf_dir, "documents")
    return explode_sequence_pieces(
        pack_sequences(docs, get_tokenizer_path(), END_OF_DOCUMENT, SEQUENCE_TOKENS)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of the documents from training."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", in_fold(2, 4).alias("held_out")
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Schedule documents in a mixture that weights sources by sqrt(size), excluding only each source's surplus."""
    return schedule_sources(read_table(spark, sf_dir, "documents"))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeats of 100 or more bytes and return per-document removal counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(
        read_table(spark, sf_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.8."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, storing duplicate payloads as revisit records, then index those files."""
    pages = read_table(spark, sf_dir, "pages")
    archive_dir = create_scratch_folder(spark, "archives")
    write_warc(
        pages_to_chunks(pages, captured_at=datetime.now(timezone.utc)), archive_dir
    )
    page_id, refers_to = (
        F.col(name).cast(pages.schema["page_id"].dataType)
        for name in ("page_id", "refers_to")
    )
    index = build_record_index(read_warc(spark, archive_dir))
    return index.select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text and count the characters removed as site template and as other boilerplate."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(char_length(text)) AS n_chars",
        "template_chars",
        "furniture_chars",
    )


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label using a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), min_cosine=0.98, within="label"
    )
