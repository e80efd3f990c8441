"""Text quality classifier: a support vector machine on Naive Bayes features (NBSVM, Wang and Manning 2012).

Each text is represented as a set of hashed word n-grams and word-shape n-grams. The shapes distinguish prose from
menus, all-caps text and repetition in any language. Each binary feature is scaled by its log-count ratio between
good and bad texts, and a linear model with hinge loss is fitted by dual coordinate descent (Hsieh et al. 2008).

The ratios are computed over all labelled texts. Coordinate descent is sequential, so it runs in a single task on a
sample bounded by ``max_examples`` and ``max_sample_bytes``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.arrays import (
    GOLDEN,
    run_start_mask,
    to_list_array,
    offsets_to_parent_indices,
    mix_hash64,
    split_batches,
    texts_to_bytes,
)
from basketlake.llm.staging import (
    column,
    checkpoint_with_metrics,
    sum_partition_vectors,
    deterministic_uniform,
)
from basketlake.llm.words import Words, hash_ngrams, split_words
from basketlake.operators.frames import top_per_group

# Word n-grams hash into the lower half of the feature space and shape n-grams into the upper half.
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
WORD_ORDERS, SHAPE_ORDERS = (1, 2), (1, 2, 3)
MAX_BATCH_BYTES = 2**20
SMOOTHING = 2.0
MAX_EPOCHS, GRADIENT_TOLERANCE = 30, 0.05
# With this slope, a text on the SVM margin scores 0.95 or 0.05.
SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        features, offsets = extract_ngram_features(texts)
        values = self.ratios[features]
        dot_products = np.add.reduceat(values * self.weights[features], offsets[:-1])
        margins = (
            dot_products / _clamped_norm(np.add.reduceat(values * values, offsets[:-1]))
            + self.bias
        )
        return 0.5 + 0.5 * np.tanh(SCORE_SLOPE * margins / 2)


def fit_quality_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "quality",
    penalty: float = 1.0,
    max_examples: int = 12_000,
    max_sample_bytes: int = 48 * 2**20,
) -> QualityModel:
    """Fit the classifier on rows labelled 1 (good) or 0 (bad), ignoring any other label.

    ``penalty`` is the SVM's C parameter, which weights the hinge loss against L2 regularisation. The training sample
    has at most ``max_examples`` distinct rows, selected by hash, and fewer if their texts would exceed roughly
    ``max_sample_bytes``. Duplicate rows all count towards the log-count ratios. If only one class is present, every
    text is scored as that class. With no examples, every text scores 0.5.
    """
    rows = labelled_df.select(
        column(label_column).cast("int").alias("label"),
        _text(text_column).alias("text"),
    )
    examples, metrics = checkpoint_with_metrics(
        rows.filter("label IN (0, 1)").withColumn(
            "draw", deterministic_uniform("text", "label")
        ),
        good="count_if(label = 1)",
        bytes="coalesce(sum(octet_length(text)), 0)",
    )
    num_positive = metrics["good"]
    num_negative = metrics["rows"] - metrics["good"]
    if not num_positive or not num_negative:
        return QualityModel(
            np.zeros(NUM_FEATURES),
            np.zeros(NUM_FEATURES),
            float(np.sign(num_positive - num_negative)),
        )

    counts = sum_partition_vectors(examples, _count_by_class, 2 * NUM_FEATURES).reshape(
        2, NUM_FEATURES
    )

    def fit_svm(batches):
        features, labels = [], []
        for batch in batches:
            features += [row.values.to_numpy() for row in batch["features"]]
            labels += batch["label"].to_pylist()
        # Use leave-one-out ratios so that each example is scaled like an unseen text. Otherwise its rare
        # n-grams would leak its label.
        ratios = [log_count_ratios(counts, without=label) for label in (0, 1)]
        weights, bias = dual_coordinate_descent(features, labels, ratios, penalty)
        yield pa.record_batch({"weights": [weights.tobytes()], "bias": [bias]})

    sample_fraction = min(
        max_examples / metrics["rows"], max_sample_bytes / max(metrics["bytes"], 1)
    )
    sample = top_per_group(
        examples.filter(F.col("draw") < sample_fraction), ["draw"], ["label"]
    )
    features_df = sample.mapInArrow(
        _featurise, "draw double, label int, features array<int>"
    )
    single_partition_df = (
        features_df.repartition(1).sortWithinPartitions("draw").limit(max_examples)
    )
    (fitted,) = single_partition_df.mapInArrow(
        fit_svm, "weights binary, bias double"
    ).collect()
    return QualityModel(
        log_count_ratios(counts), np.frombuffer(fitted.weights), fitted.bias
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace a ``score`` column with values from 0 to 1, where 0.5 or more means good quality.

    The score depends only on the text, which is never truncated. Null text is scored as an empty string, and empty
    input returns no rows.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts})], "text", MAX_BATCH_BYTES
        )
        return pa.array(
            np.concatenate([model.scores(batch["text"]) for batch in batches])
        )

    return docs.withColumn(
        "score", F.arrow_udf(score_texts, "double")(_text(text_column))
    )


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices and their offsets. Every text has a vocabulary-size feature."""
    words = split_words(texts)
    hashes = words.hashes()
    text_indices = offsets_to_parent_indices(words.offsets)
    upper_half_bit = np.uint32(NUM_FEATURES // 2)
    text_prefixes = np.arange(len(texts), dtype=np.uint32) << np.uint32(FEATURE_BITS)
    prefix_per_word = text_prefixes[text_indices]

    def hash_to_bucket(ngrams: np.ndarray) -> np.ndarray:
        return (ngrams * GOLDEN >> np.uint64(65 - FEATURE_BITS)).astype(np.uint32)

    shapes = _hash_word_shapes(
        words, _duplicate_mask(hash_ngrams(hashes, words.offsets, 3), text_indices)
    )
    vocabulary_sizes = np.bincount(
        text_indices[~_duplicate_mask(hashes, text_indices)], minlength=len(texts)
    )
    keys = np.concatenate(
        [
            *(
                prefix_per_word | hash_to_bucket(hash_ngrams(hashes, words.offsets, n))
                for n in WORD_ORDERS
            ),
            *(
                prefix_per_word
                | upper_half_bit
                | hash_to_bucket(hash_ngrams(shapes, words.offsets, n))
                for n in SHAPE_ORDERS
            ),
            text_prefixes
            | upper_half_bit
            | hash_to_bucket(mix_hash64(np.log2(1 + vocabulary_sizes), seed=1)),
        ]
    )
    keys.sort()
    keys = keys[run_start_mask(keys)]
    return (keys & np.uint32(NUM_FEATURES - 1)).astype(np.int32), np.append(
        np.searchsorted(keys, text_prefixes), len(keys)
    )


def log_count_ratios(counts: np.ndarray, without: int | None = None) -> np.ndarray:
    """Return each feature's log-count ratio of class 1 to class 0, leaving out one text of class ``without``.

    Smoothing is proportional to class size, so an unseen feature has a log ratio of zero.
    """
    class_fractions = counts.sum(axis=1, keepdims=True) / counts.sum()
    adjusted_counts = (counts - (np.arange(2) == without)[:, None]).clip(0)
    log_negative, log_positive = np.log(adjusted_counts / class_fractions + SMOOTHING)
    return log_positive - log_negative


def dual_coordinate_descent(
    features: Sequence[np.ndarray],
    labels: Sequence[int],
    ratios: Sequence[np.ndarray],
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``0.5 * ||w||^2 + 0.5 * bias^2 + penalty * hinge loss``.

    Example i is ``ratios[labels[i]]`` indexed by ``features[i]``, normalised to roughly unit length. Each step solves
    exactly for one example's dual variable, clipped to ``[0, penalty]``.
    """
    weights = np.zeros(len(ratios[0]))
    bias = 0.0
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(labels)).tolist():
            feature_indices = features[i].astype(np.intp)
            sign = 2 * labels[i] - 1
            values = ratios[labels[i]][feature_indices]
            squared_norm = values @ values
            norm = _clamped_norm(squared_norm)
            gradient = sign * (weights[feature_indices] @ values / norm + bias) - 1
            new_dual = min(
                max(duals[i] - gradient / (squared_norm / norm**2 + 1), 0.0), penalty
            )
            if new_dual != duals[i]:
                step, duals[i], max_gradient = (
                    sign * (new_dual - duals[i]),
                    new_dual,
                    max(max_gradient, abs(gradient)),
                )
                weights[feature_indices] += step / norm * values
                bias += step
        if max_gradient < GRADIENT_TOLERANCE:
            break
    return weights, float(bias)


def _text(name: str) -> Column:
    return column(name).cast("string")


def _clamped_norm(squared_norm):
    """Return the L2 norm, clamped to at least 1 so that normalisation does not amplify weak evidence."""
    return np.sqrt(np.maximum(squared_norm, 1.0))


def _duplicate_mask(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same text."""
    position_bits = np.uint64(len(hashes).bit_length())
    keys = (
        hashes + text_indices.astype(np.uint64) * GOLDEN
    ) << position_bits | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[
        keys[~run_start_mask(keys >> position_bits)]
        & ((np.uint64(1) << position_bits) - np.uint64(1))
    ] = True
    return is_duplicate


def _build_byte_classes() -> np.ndarray:
    classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    classes[0x80:] = ord("a")
    return classes


def _hash_word_shapes(words: Words, is_repeated: np.ndarray) -> np.ndarray:
    """Hash each word's first, middle and last character class, its log-scaled length and its repetition flag."""
    data, offsets = texts_to_bytes(words.vocabulary)
    byte_classes = _build_byte_classes()[np.append(data, 0)]
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    shapes = np.log2(1 + lengths).astype(np.uint64)
    for positions in (starts, starts + lengths // 2, starts + lengths - 1):
        shapes = shapes << np.uint64(8) | byte_classes[positions]
    return np.where(
        is_repeated,
        mix_hash64(shapes, seed=2)[words.codes],
        mix_hash64(shapes)[words.codes],
    )


def _featurise(batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
        features = to_list_array(*extract_ngram_features(batch["text"]))
        yield pa.record_batch(
            {"draw": batch["draw"], "label": batch["label"], "features": features}
        )


def _count_by_class(batches) -> np.ndarray:
    counts = np.zeros(2 * NUM_FEATURES, np.int64)
    for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
        features, offsets = extract_ngram_features(batch["text"])
        labels = np.repeat(batch["label"].to_numpy(), np.diff(offsets))
        counts += np.bincount(labels * NUM_FEATURES + features, minlength=len(counts))
    return counts
