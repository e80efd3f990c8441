"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalised TF-IDF vector of hashed byte n-grams, ignoring case, digits and ASCII
punctuation. Spherical k-means fits several centroids per language to cover dissimilar scripts and registers.
A text is assigned the language of the centroid with the highest cosine similarity, and is rejected if that
similarity is far below what is typical for its language and length.

Document frequencies and rejection thresholds are computed from all training texts. Only the centroids are
fitted on a sample, whose size is capped per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.arrays import lengths_to_offsets, split_batches, texts_to_bytes
from basketlake.llm.staging import column, sum_partition_vectors, deterministic_uniform
from basketlake.llm.vectors import spherical_kmeans, normalise_rows
from basketlake.operators.frames import top_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
LENGTH_BANDS = 32
MAX_BATCH_ELEMENTS = 2**19
MAX_BATCH_BYTES = 2**17
# One odd multiplier per n-gram length, so that each length is hashed independently.
NGRAM_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}

# Reject a text if its score is below both REJECTION_SHARE * median and median - REJECTION_RANGES * IQR.
REJECTION_SHARE, REJECTION_RANGES = 0.65, 4
MIN_TEXTS_PER_BAND = 10

_PREDICTION_SCHEMA = "language string, score double, rejected boolean, length_band int"
_LETTER_OR_SPACE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    ``owners[i]`` is the language index of centroid i. ``floors`` holds the rejection threshold (minimum cosine
    similarity) for each language and length band.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    floors: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        counts, lengths = _count_ngrams(texts, len(self.idf))
        bands = np.log2(lengths).astype(np.int32)
        language_idx = np.zeros(len(texts), np.int64)
        score = np.zeros(len(texts))
        below_threshold = False
        if self.languages:
            cosines = _tf_idf(counts, self.idf) @ self.centroids.T
            language_idx = self.owners[cosines.argmax(axis=1)]
            score = cosines.max(axis=1).astype(float).clip(0, 1)
            below_threshold = score < self.floors[language_idx, bands]
        predictions = {
            "language": pa.array([*self.languages, UNDETERMINED]).take(
                np.where(has_letter, language_idx, len(self.languages))
            ),
            "score": np.where(has_letter, score, 0.0),
            "rejected": ~has_letter | below_threshold,
            "length_band": bands,
        }
        return pa.record_batch(predictions).to_struct_array()


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    hash_bits: int = 14,
) -> LanguageModel:
    """Fit a model on the labelled rows whose text contains a letter. Duplicate rows count individually.

    Up to ``sample_per_language`` distinct texts per language are sampled by hash for clustering. If there are no
    usable rows, the returned model has no languages.
    """
    examples = docs.select(
        column(language_column).cast("string").alias("label"),
        _to_valid_utf8(text_column).alias("text"),
    ).filter(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    label_counts = examples.groupBy("label").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts")
    )
    stats = {row.label: row for row in label_counts.limit(MAX_LANGUAGES + 1).collect()}
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")
    dimensions = 2**hash_bits
    languages = sorted(stats)
    zero_thresholds = np.zeros((len(languages), LENGTH_BANDS))
    if not languages:
        return LanguageModel(
            [],
            np.ones(dimensions),
            np.empty((0, dimensions)),
            np.empty(0, np.int64),
            zero_thresholds,
        )

    idf = _compute_idf(examples, sum(row.rows for row in stats.values()), dimensions)
    sample = _sample_by_language(
        examples,
        {label: row.texts for label, row in stats.items()},
        sample_per_language,
    )
    centroids = _fit_centroids(sample, idf, centroids_per_language)
    centroid_labels = np.repeat(
        np.arange(len(languages)), [len(centroids[language]) for language in languages]
    )
    model = LanguageModel(
        languages,
        idf,
        np.vstack([centroids[name] for name in languages]),
        centroid_labels,
        zero_thresholds,
    )
    return replace(model, floors=_fit_rejection_thresholds(examples, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite the ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` columns.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected. All others get the nearest
    language even if rejected; a model with no languages labels them ``und`` without rejecting them. Ties are
    broken by language name. Rows are scored independently and without truncation. Empty input gives empty output.
    """
    prediction = _predict_language(model, _to_valid_utf8(text_column))
    return docs.withColumns(
        {
            "lang_pred": prediction.language,
            "score": prediction.score,
            "rejected": prediction.rejected,
        }
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving all columns unchanged."""
    return docs.filter(~_predict_language(model, _to_valid_utf8(text_column)).rejected)


def _to_valid_utf8(column_name: str) -> Column:
    return F.make_valid_utf8(column(column_name).cast("string"))


def _predict_language(model: LanguageModel, text: Column) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        batches = _iter_text_batches([pa.record_batch({"text": texts})], len(model.idf))
        return pa.concat_arrays([model.judge(batch) for batch in batches])

    return F.arrow_udf(predict, _PREDICTION_SCHEMA)(text)


def _iter_text_batches(batches, dimensions: int) -> Iterator[pa.Array]:
    """Yield batches of texts small enough for their dense vectors to fit in the CPU cache."""
    return (
        batch["text"]
        for batch in split_batches(
            batches, "text", MAX_BATCH_BYTES, max(1, MAX_BATCH_ELEMENTS // dimensions)
        )
    )


def _count_ngrams(texts: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hashed n-gram counts and its byte length after normalising to letters and single spaces."""
    data, offsets = texts_to_bytes(pc.utf8_lower(texts))
    # Pad each text with a space on both sides and terminate it with a zero byte.
    delimited = np.insert(
        _LETTER_OR_SPACE[data],
        np.repeat(offsets, 3)[2:-1],
        np.tile([32, 32, 0], len(texts)),
    )
    normalised = delimited[
        np.append(True, (delimited[1:] != 32) | (delimited[:-1] != 32))
    ]
    ends = np.flatnonzero(normalised == 0)
    lengths = np.diff(ends, prepend=-1)
    padded = np.append(normalised, np.zeros(3, np.uint8))
    windows = np.ndarray(len(normalised), "<u4", padded, strides=(1,)).copy()
    row_starts = np.repeat(
        lengths_to_offsets(np.full(len(texts), dimensions))[:-1], lengths
    )
    n_bins = len(texts) * dimensions
    hashed = np.empty((len(NGRAM_MULTIPLIERS), len(normalised)), np.int64)
    for row, (n, multiplier) in zip(hashed, NGRAM_MULTIPLIERS.items(), strict=True):
        ngram_hashes = (windows & np.uint32(256**n - 1)) * np.uint32(multiplier)
        np.add(
            row_starts, ngram_hashes >> np.uint32(33 - dimensions.bit_length()), out=row
        )
        row[(ends[:, None] - np.arange(n)).clip(0)] = n_bins
    return (
        np.bincount(hashed.ravel(), minlength=n_bins + 1)[:n_bins].reshape(
            -1, dimensions
        ),
        lengths,
    )


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.sqrt(counts.astype(np.float32))
    weights *= idf
    return normalise_rows(weights)


def _compute_idf(examples: DataFrame, n_docs: int, dimensions: int) -> np.ndarray:
    def count_document_frequencies(batches) -> np.ndarray:
        frequencies = np.zeros(dimensions, np.int64)
        for texts in _iter_text_batches(batches, dimensions):
            frequencies += (_count_ngrams(texts, dimensions)[0] > 0).sum(
                axis=0, dtype=np.int32
            )
        return frequencies

    frequencies = sum_partition_vectors(
        examples.select("text"), count_document_frequencies, dimensions
    )
    return (1 + np.log((1 + n_docs) / (1 + frequencies))).astype(np.float32)


def _sample_by_language(
    examples: DataFrame, distinct_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language, pre-filtering by hash to reduce the shuffle."""
    fractions = F.create_map(
        *(
            F.lit(value)
            for label, count in distinct_counts.items()
            for value in (label, (limit + 50) / count)
        )
    )
    candidates = examples.withColumn("draw", deterministic_uniform("text")).filter(
        F.col("draw") < fractions[F.col("label")]
    )
    return top_per_group(candidates.distinct(), ["label"], ["draw"], limit)


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, n_clusters: int
) -> dict[str, np.ndarray]:
    def fit_group(group: pa.Table) -> pa.Table:
        vectors = np.empty((group.num_rows, len(idf)), np.float32)
        offset = 0
        for texts in _iter_text_batches(group.sort_by("draw").to_batches(), len(idf)):
            vectors[offset : offset + len(texts)] = _tf_idf(
                _count_ngrams(texts, len(idf))[0], idf
            )
            offset += len(texts)
        return pa.table(
            {
                "label": group["label"][:1],
                "centroids": [spherical_kmeans(vectors, n_clusters).tobytes()],
            }
        )

    centroid_rows = (
        sample.groupBy("label")
        .applyInArrow(fit_group, "label string, centroids binary")
        .collect()
    )
    return {
        label: np.frombuffer(buffer, np.float32).reshape(-1, len(idf))
        for label, buffer in centroid_rows
    }


def _fit_rejection_thresholds(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the rejection threshold for each language and length band.

    Similarity increases with text length, so a band with too few texts can safely inherit the threshold of the
    band below it.
    """
    predictions = examples.select(
        "label", _predict_language(model, F.col("text")).alias("verdict")
    )
    # Applying this condition as a filter would evaluate the UDF twice per text.
    score_if_correct = F.expr(
        "if(label = verdict.language, round(verdict.score, 3), NULL)"
    )
    band_stats = (
        predictions.groupBy("label", "verdict.length_band")
        .agg(
            F.count(score_if_correct).alias("texts"),
            F.percentile(score_if_correct, [0.25, 0.5, 0.75]),
        )
        .filter(F.col("texts") >= MIN_TEXTS_PER_BAND)
    )
    thresholds = np.zeros_like(model.floors)
    for label, band, _, (q1, median, q3) in sorted(band_stats.collect()):
        threshold = min(REJECTION_SHARE * median, median - REJECTION_RANGES * (q3 - q1))
        thresholds[model.languages.index(label), band:] = threshold
    return thresholds
