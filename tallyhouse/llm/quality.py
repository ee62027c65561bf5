"""Text quality classifier based on NBSVM (Wang and Manning, "Baselines and bigrams", 2012).

Each text is represented by binary hashed n-gram features: up to two tokens, and up to three token
shapes. Shape features generalise to words and languages not seen in training. Each feature is scaled
by its Naive Bayes log-count ratio between the two classes, and the vector is L2-normalised. A linear
SVM with hinge loss is fitted to these vectors by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array, splitmix64
from tallyhouse.llm.tasks import (
    Columns,
    bounded_sample,
    compute_histogram,
    map_partitions,
    make_text_udf,
    text_chunk_slices,
    whole_text,
)
from tallyhouse.llm.words import extend_hashes, split_tokens
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.scratch import stage

_FEATURE_BITS = 20
NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_EPOCHS = 200
_GRADIENT_TOLERANCE = 0.01
# Slope of the sigmoid that maps margins to scores. A margin of 1 scores about 0.95.
_SCORE_SLOPE = 3.0


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
    tokens = split_tokens(texts)
    word_hashes = tokens.hashes()
    text_indices = tokens.owners
    shapes = 2 * tokens.shapes()
    shapes[1:] += (word_hashes[1:] == word_hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    key_prefixes = text_indices << _FEATURE_BITS
    keys = []
    for unigrams, max_n in (
        (word_hashes, 2),
        (splitmix64(shapes.view(np.uint64) + 1), 3),
    ):
        ngrams = unigrams
        for offset in range(max_n):
            if offset:
                ngrams = extend_hashes(ngrams[:-1], unigrams[offset:])
            ngram_keys = key_prefixes[offset:] | (ngrams >> (64 - _FEATURE_BITS)).view(
                np.int64
            )
            keys.append(
                ngram_keys[text_indices[offset:] == text_indices[: len(ngrams)]]
            )
    keys = np.sort(
        np.concatenate(keys).astype(np.min_scalar_type(len(texts) << _FEATURE_BITS))
    )
    distinct_keys = np.concatenate((keys[:1], keys[1:][keys[1:] != keys[:-1]])).astype(
        np.int64
    )
    return distinct_keys >> _FEATURE_BITS, distinct_keys & (NUM_FEATURES - 1)


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights for the ``NUM_FEATURES`` hashed n-grams. Takes 8 MB regardless of corpus size."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return a score from 0 to 1 for each text, with 0.5 at the decision boundary."""
        text_indices, features = extract_binary_features(texts)
        feature_values = self.ratios[features]
        norms = np.sqrt(
            np.bincount(text_indices, feature_values * feature_values, len(texts))
        )
        dot_products = np.bincount(
            text_indices, feature_values * self.weights[features], len(texts)
        )
        margins = dot_products / np.where(norms > 0, norms, 1) + self.bias
        return pa.array((1 + np.tanh(_SCORE_SLOPE * margins / 2)) / 2)


def log_count_ratios(examples: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in ``label`` 1 versus ``label`` 0."""

    def compute_bin_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in text_chunk_slices(batch["text"]):
            text_indices, features = extract_binary_features(batch["text"][chunk])
            yield batch["label"][chunk].to_numpy()[
                text_indices
            ] * NUM_FEATURES + features

    neg_counts, pos_counts = (
        compute_histogram(
            examples.select("text", "label"), compute_bin_indices, 2 * NUM_FEATURES
        ).reshape(2, -1)
        + smoothing
    )
    return np.log(pos_counts / pos_counts.sum() * neg_counts.sum() / neg_counts).astype(
        np.float32
    )


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    labels: Sequence[int],
    ratios: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared norm plus ``cost`` times the total hinge loss.

    Each example is an array of feature indices. Each step solves exactly for one example's dual variable.
    Stops when no projected gradient exceeds 0.01 in magnitude, or after 200 epochs.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    alphas = [0.0] * len(examples)
    norms = [float(np.linalg.norm(ratios[features])) for features in examples]
    rng = np.random.default_rng(0)
    active_set = range(len(examples))
    for _ in range(_MAX_EPOCHS):
        max_gradient, next_active_set = 0.0, []
        for index in rng.permutation(active_set).tolist():
            features, sign, alpha = (
                examples[index].astype(np.intp),
                2 * labels[index] - 1,
                alphas[index],
            )
            vector = ratios[features] / np.float64(norms[index] or 1)
            gradient = sign * (weights[features] @ vector + bias) - 1
            if alpha == 0 and gradient > 0:
                continue
            next_active_set.append(index)
            # The bias acts as an extra feature with value 1, so the squared norm is 2, or 1 for a zero vector.
            alphas[index] = min(
                max(alpha - gradient / (1 + (norms[index] > 0)), 0.0), cost
            )
            if step := sign * (alphas[index] - alpha):
                max_gradient = max(max_gradient, abs(gradient))
                weights[features] += step * vector
                bias += step
        if max_gradient <= _GRADIENT_TOLERANCE and len(active_set) == len(examples):
            break
        # Shrinking: skip examples beyond the margin until the active set converges, then recheck all examples.
        active_set = (
            next_active_set
            if max_gradient > _GRADIENT_TOLERANCE
            else range(len(examples))
        )
    return weights, float(bias)


def _fit_svm(
    sample_df: DataFrame,
    ratios: np.ndarray,
    cost: float,
    max_examples: int,
    max_nonzeros: int,
):
    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        text_indices, features = extract_binary_features(texts)
        return to_list_array(
            features.astype(np.int32),
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        examples = []
        labels = []
        remaining_nonzeros = max_nonzeros
        for batch in batches:
            for features, label in zip(batch["features"], batch["label"].to_pylist()):
                if len(examples) < max_examples and len(features) <= remaining_nonzeros:
                    examples.append(features.values.to_numpy().copy())
                    labels.append(label)
                    remaining_nonzeros -= len(features)
        weights, bias = dual_coordinate_descent(examples, labels, ratios, cost)
        yield {"weights": [weights.astype(np.float32).tobytes()], "bias": [bias]}

    features = make_text_udf(
        sample_df.sparkSession, extract_feature_lists, "array<int>"
    )("text")
    features_df = sample_df.select(
        F.xxhash64("id", "text").alias("draw"), "label", features.alias("features")
    )
    return map_partitions(
        features_df.repartition(1).sortWithinPartitions("draw"),
        fit_partition,
        "weights binary, bias double",
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    cost: float = 1.0,
    max_examples: int = 10_000,
    max_nonzeros: int = 25_000_000,
) -> QualityModel:
    """Train a binary quality classifier on the documents that have a 0 or 1 label in ``labels``.

    Log-count ratios are computed over all labelled texts. The SVM is fitted in a single task on a hash-based
    sample of at most ``max_examples`` texts and ``max_nonzeros`` feature indices in total (four bytes each).

    Labels that are null, not 0 or 1, conflicting, or without a matching document are ignored, and duplicate
    labels count once. Null texts are treated as empty. If no valid labels remain, the model scores every
    text 0.5.
    """
    texts_df = docs.select(
        F.col(id_column).alias("id"), whole_text(text_column).alias("text")
    )
    raw_labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    valid_labels_df = stage(
        raw_labels_df.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
        .dropna()
        .join(texts_df.select("id").distinct(), "id", "left_semi")
    )
    if valid_labels_df.isEmpty():
        return QualityModel(
            np.zeros(NUM_FEATURES, np.float32), np.zeros(NUM_FEATURES, np.float32), 0.0
        )
    ratios = log_count_ratios(texts_df.join(broadcast_if_small(valid_labels_df), "id"))
    sample_df = texts_df.join(
        F.broadcast(bounded_sample(valid_labels_df, max_examples, "id")), "id"
    )
    (model_row,) = _fit_svm(
        sample_df, ratios, cost, max_examples, max_nonzeros
    ).collect()
    return QualityModel(
        ratios, np.frombuffer(model_row.weights, np.float32), model_row.bias
    )


def _quality_score_column(docs: DataFrame, model: QualityModel, text_column: str):
    return make_text_udf(docs.sparkSession, model.scores, "double")(
        whole_text(text_column)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted`` (1 if the score is at least 0.5, else 0).

    Does not shuffle. Rows are scored independently, including duplicates. Null and empty texts have no n-grams,
    so their score depends only on the bias. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored_df = docs.withColumn(
        "score", _quality_score_column(docs, model, text_column)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``min_score``, leaving the columns unchanged."""
    return docs.filter(_quality_score_column(docs, model, text_column) >= min_score)
