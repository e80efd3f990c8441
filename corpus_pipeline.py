"""Build training sequences from raw documents: language filtering, exact and near deduplication, mixing, packing.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage's output is written to the shared checkpoint folder and read back by the next stage, so losing an
executor only reruns that executor's tasks. All stages except the last return a subset of their input rows with
every column unchanged, including columns whose names collide with an operator's internal columns. Empty input
produces empty output; see each operator for how it handles other edge cases.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from basketlake.llm.exact_dedup import drop_exact_duplicates
from basketlake.llm.jaccard import drop_near_duplicates
from basketlake.llm.language import drop_rejected, fit_language_model
from basketlake.llm.mixing import mix_sources
from basketlake.llm.packing import pack_sequences, explode_sequence_pieces
from basketlake.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    read_table,
    get_tokenizer_path,
)
from basketlake.session import build_session
from basketlake.storage.scratch import create_scratch_folder, scratch_scope


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages learned from ``lang``."""
    return drop_rejected(docs, fit_language_model(docs))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null text is treated as an empty string."""
    return drop_exact_duplicates(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources (including null), weighted by the square root of their size. Only rows over quota are dropped."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece with its token ids and position."""
    return explode_sequence_pieces(
        pack_sequences(docs, get_tokenizer_path(), END_OF_DOCUMENT, SEQUENCE_TOKENS)
    )


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the last stage's materialized output."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}.parquet")
        docs = read_table(spark, staging_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
