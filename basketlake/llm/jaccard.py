"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Under any global ordering of the shingles, two sufficiently similar sets share one of their first few tokens (their
prefix). Candidate pairs are generated from the rarest-first ordering. They must also share a prefix token under
every other ordering before their intersection is computed (Rong et al. 2013).

When only the clusters of linked documents are needed, pairs that are already connected can be skipped:

1. Collapse equivalent documents ("twins", with the same shared shingles and size) into one representative.
2. Compare each document with one leader per prefix token. This connects a near-duplicate group of any size
   using a linear number of pairs.
3. Verify every remaining candidate pair whose documents are still in different clusters, so no link is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketlake.llm.arrays import mix_hash64
from basketlake.llm.shingles import ShingleStats, compute_shingle_stats
from basketlake.llm.staging import (
    KeyedRows,
    store,
    checkpoint_for_join,
    checkpoint_with_metrics,
)
from basketlake.operators.graph import connected_components
from basketlake.operators.tiles import tiled_join

_INT64_LIST = pa.list_(pa.int64())
# ``rests`` holds the suffix size for each ``prefix`` token: the document's shingle count from that token onwards.
_PROFILE_SCHEMA = pa.schema(
    {"key": pa.int64(), "size": pa.int64(), "twin": pa.binary()}
    | {name: _INT64_LIST for name in ("tokens", "weights", "prefix", "rests")}
    | {"other_prefixes": pa.list_(_INT64_LIST)}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts link if the Jaccard similarity of their sets of ``words``-word shingles is at least ``threshold``."""

    threshold: float = 0.8
    words: int = 5
    orders: int = 3

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.words < 1 or self.orders < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and words and orders positive"
            )

    @property
    def exact(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached(self, overlap, size, other_size):
        """Return whether sets with these sizes and this overlap meet the threshold. Accepts numbers or columns."""
        return (
            overlap * self.exact.denominator
            >= (size + other_size - overlap) * self.exact.numerator
        )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept``.

    Text is split on ASCII whitespace and only A to Z are lowercased; a text shorter than one shingle becomes a
    single shingle. Null or blank text has no shingles and no links. Texts are never truncated.
    Rows with a null or duplicate id are treated as separate documents, null ids sort last, and exactly one
    row per cluster is kept. Other columns are ignored, and empty input returns no rows.
    """
    keyed = KeyedRows(docs, id_column, text_column)
    stats = _compute_corpus_stats(keyed, text_column, similarity)
    clusters = stats.sizes.join(
        _find_components(stats, similarity), "key", "left"
    ).select("key", "size", F.coalesce("component", "key").alias("component"))
    clusters_with_ids = keyed.with_id(
        keyed.with_id(clusters, "key", "id"), "component", "component_id"
    )
    return clusters_with_ids.select(
        F.col("id").alias(id_column),
        F.expr("size AS n_shingles"),
        "component_id",
        F.expr("key = component AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` keeps, with all columns unchanged."""
    keyed = KeyedRows(docs, id_column, text_column)
    duplicate_keys = (
        _find_components(
            _compute_corpus_stats(keyed, text_column, similarity), similarity
        )
        .where("key <> component")
        .select("key")
    )
    return keyed.rows.join(
        checkpoint_for_join(duplicate_keys), "key", "left_anti"
    ).select("row.*")


def find_near_duplicate_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all links as two DataFrames: ``left_id, right_id, similarity`` and ``twin_id, representative_id``.

    Twins are omitted from the pairs. Each links to its representative and all of that document's twins and matches.
    A group of distinct near-duplicates yields quadratically many pairs. Edge cases follow ``cluster_near_duplicates``.
    """
    keyed = KeyedRows(docs, id_column, text_column)
    profiles, equivalent_docs, postings = _build_prefix_index(
        _compute_corpus_stats(keyed, text_column, similarity), similarity
    )
    candidate_postings = store(
        _find_cross_cluster_postings(
            postings.withColumn("class", F.col("key")), similarity
        )
    )
    links = _verified(
        _find_cross_cluster_pairs(candidate_postings, similarity), profiles, similarity
    )
    pairs = keyed.with_id(keyed.with_id(links, "src", "left_id"), "dst", "right_id")
    members = keyed.with_id(
        keyed.with_id(equivalent_docs, "key", "twin_id"), "first", "representative_id"
    )
    return pairs.select("left_id", "right_id", "similarity"), members.select(
        "twin_id", "representative_id"
    )


def _compute_corpus_stats(
    keyed: KeyedRows, text_column: str, similarity: SimilarityConfig
) -> ShingleStats:
    return compute_shingle_stats(
        keyed.rows.select("key", keyed[text_column].cast("string").alias("text")),
        similarity.words,
    )


def _build_prefix_index(
    stats: ShingleStats, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the profiles, each twin's ``key`` and representative (``first``), and the representatives' postings."""
    profiles = store(_build_profiles(stats, similarity))
    representatives = checkpoint_for_join(
        profiles.groupBy("twin").agg(F.min("key").alias("first")), row_bytes="64"
    )
    equivalent_docs = checkpoint_for_join(
        profiles.join(representatives, "twin")
        .where("key <> first")
        .select("key", "first")
    )
    postings = store(
        profiles.join(equivalent_docs, "key", "left_anti").selectExpr(
            "key", "size", "inline(arrays_zip(prefix, rests)) AS (token, rest)"
        )
    )
    return profiles, equivalent_docs, postings


def _find_components(stats: ShingleStats, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``key`` and ``component`` of every document with at least one link."""
    profiles, equivalent_docs, postings = _build_prefix_index(stats, similarity)
    clusters = connected_components(
        _verified(_find_leader_pairs(postings, similarity), profiles, similarity)
    )
    labelled_postings = postings.join(clusters.toDF("key", "class"), "key", "left")
    labelled_postings = store(
        labelled_postings.withColumn("class", F.coalesce("class", "key"))
    )
    candidate_postings, metrics = checkpoint_with_metrics(
        _find_cross_cluster_postings(labelled_postings, similarity)
    )
    links = clusters.toDF("src", "dst").union(equivalent_docs)
    if metrics["rows"]:
        links = links.union(
            _verified(
                _find_cross_cluster_pairs(candidate_postings, similarity),
                profiles,
                similarity,
            )["src", "dst"]
        )
    return connected_components(links).toDF("key", "component")


def _build_profiles(stats: ShingleStats, similarity: SimilarityConfig) -> DataFrame:
    """Build the tokens and prefixes of documents with enough shared shingles to possibly meet the threshold."""
    tokens_by_doc = stats.tokens.repartition("key").groupBy("key")
    token_lists = tokens_by_doc.agg(
        F.sum("weight").alias("shared"),
        F.collect_list(F.struct("token", "frequency", "weight")).alias("tokens"),
    )
    eligible_docs = token_lists.join(stats.sizes, "key").where(
        similarity.reached(F.col("shared"), F.col("size"), F.col("shared"))
    )

    def build_profile_batches(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                batch["key"].to_pylist(),
                batch["size"].to_pylist(),
                batch["tokens"],
                strict=True,
            )
            yield pa.RecordBatch.from_pylist(
                [_build_profile(*row, similarity) for row in rows], _PROFILE_SCHEMA
            )

    return eligible_docs.mapInArrow(
        build_profile_batches, from_arrow_schema(_PROFILE_SCHEMA)
    )


def _build_profile(
    key: int, size: int, token_list: pa.ListScalar, similarity: SimilarityConfig
) -> dict:
    """Build a document's profile. Shingles unique to it always sort first, using prefix slots but never matching."""
    tokens, frequencies, weights = (
        field.to_numpy() for field in token_list.values.flatten()
    )
    shared_count = int(weights.sum())
    min_overlap = math.ceil(similarity.exact * size)

    def compute_prefix(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        suffix_sizes = shared_count - np.cumsum(weights[order]) + weights[order]
        return (
            tokens[order[suffix_sizes >= min_overlap]],
            suffix_sizes[suffix_sizes >= min_overlap],
        )

    rare_prefix, suffix_sizes = compute_prefix(np.lexsort((tokens, frequencies)))
    token_order = np.argsort(tokens)
    salt = [] if similarity.reached(shared_count, size, size) else [key]
    return {
        "key": key,
        "size": size,
        "twin": xxhash.xxh3_128_digest(
            np.concatenate([tokens[token_order], weights[token_order], [size, *salt]])
        ),
        "tokens": tokens[token_order],
        "weights": weights[token_order],
        "prefix": rare_prefix,
        "rests": suffix_sizes,
        "other_prefixes": [
            compute_prefix(np.argsort(mix_hash64(tokens, seed)))[0]
            for seed in range(1, similarity.orders)
        ],
    }


def _apply_positional_filter(
    matches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct ``src, dst`` pairs where both have enough shingles from their first common token onwards."""
    can_meet_threshold = similarity.reached(
        F.least("rest", "other.rest"), F.col("size"), F.col("other.size")
    )
    pairs = matches.where(can_meet_threshold & (F.col("key") != F.col("other.key")))
    return pairs.selectExpr(
        "least(key, other.key) AS src", "greatest(key, other.key) AS dst"
    ).distinct()


def _find_leader_pairs(postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair postings with their token's leader: the likeliest original, where the token comes relatively earliest."""
    leaders = postings.groupBy("token").agg(
        F.expr("min(struct(size / rest, key, size, rest)) AS other")
    )
    return _apply_positional_filter(
        postings.join(checkpoint_for_join(leaders, row_bytes="80"), "token"), similarity
    )


def _find_cross_cluster_postings(
    labelled_postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the postings of tokens that span multiple clusters, flagging those in the token's largest cluster."""
    cross_cluster_tokens = (
        labelled_postings.groupBy("token", "class")
        .agg(F.count("*").alias("members"), F.min("size").alias("smallest"))
        .groupBy("token")
        .agg(
            F.count("*").alias("classes"),
            F.expr("max(struct(members, class)).class AS largest_class"),
            F.min("smallest").alias("smallest"),
        )
        .where("classes > 1")
    )
    return (
        labelled_postings.join(
            checkpoint_for_join(cross_cluster_tokens, row_bytes="64"), "token"
        )
        .where(similarity.reached(F.col("rest"), F.col("size"), F.col("smallest")))
        .selectExpr(
            "token",
            "key",
            "size",
            "rest",
            "class",
            "class = largest_class AS in_largest",
        )
    )


def _find_cross_cluster_pairs(
    candidate_postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs that could still merge two clusters. Tokens with many postings are split into tiles.

    One document must be outside the token's largest cluster, and the smaller must have the token in its mid-prefix
    (early enough to match a document of its own size). The two ``lane`` values cover the pairs meeting both conditions.
    """
    in_mid_prefix = similarity.reached(F.col("rest"), F.col("size"), F.col("size"))
    probe_postings = candidate_postings.where("NOT in_largest").select(
        "token",
        "key",
        "size",
        "rest",
        "class",
        F.explode(F.sequence(F.lit(0), in_mid_prefix.cast("int"))).alias("lane"),
    )
    index_postings = candidate_postings.where(
        in_mid_prefix | F.col("in_largest")
    ).select(
        "token",
        (~in_mid_prefix).cast("int").alias("lane"),
        F.struct("key", "size", "rest", "class").alias("other"),
    )
    matches = tiled_join(probe_postings, index_postings, ["token", "lane"])
    return _apply_positional_filter(matches.where("class <> other.class"), similarity)


def _verified(
    pairs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that pass the prefix filter under every other ordering and meet the Jaccard threshold."""

    def select_profiles(join_key: str, alias: str) -> DataFrame:
        profile_struct = F.struct("size", "tokens", "weights", "other_prefixes")
        return profiles.select(
            F.col("key").alias(join_key), profile_struct.alias(alias)
        )

    prefix_overlaps = F.zip_with(
        "one.other_prefixes", "other.other_prefixes", F.arrays_overlap
    )
    pairs_with_profiles = pairs.join(select_profiles("src", "one"), "src").join(
        select_profiles("dst", "other"), "dst"
    )
    overlap = _intersection_weight(
        F.col("one.tokens"), F.col("one.weights"), F.col("other.tokens")
    )
    return (
        pairs_with_profiles.where(
            F.forall(prefix_overlaps, lambda has_overlap: has_overlap)
        )
        .withColumn("common", overlap)
        .where(
            similarity.reached(F.col("common"), F.col("one.size"), F.col("other.size"))
        )
        .selectExpr(
            "src", "dst", "common / (one.size + other.size - common) AS similarity"
        )
    )


def _intersection_weight(*array_columns: Column) -> Column:
    def sum_common_weights(
        tokens: pa.Array, weights: pa.Array, other_tokens: pa.Array
    ) -> pa.Array:
        sums = []
        for row in zip(tokens, weights, other_tokens, strict=True):
            left_tokens, left_weights, right_tokens = (
                scalar.values.to_numpy() for scalar in row
            )
            sums.append(
                left_weights[
                    right_tokens.take(
                        right_tokens.searchsorted(left_tokens), mode="clip"
                    )
                    == left_tokens
                ].sum()
            )
        return pa.array(sums, pa.int64())

    return F.arrow_udf(sum_common_weights, "long")(*array_columns)
