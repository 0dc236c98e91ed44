"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over 12 transformed text statistics. Spark aggregates the class
moments, the covariances are shrunk and factorised once, and scoring is map-only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from rollbook.functions.expressions import aliased_columns
from rollbook.llm import arrays
from rollbook.sources.sizing import hint_join_by_size

NUM_STATISTICS = 12
_NUM_LENGTH_CLASSES = 10

# Character classes whose per-word rate is measured: uppercase, digits, symbols and punctuation.
_CHARACTER_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b".,;:?",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one feature vector per text.

    The features are word count and mean word length; the rates of distinct words, short words, the
    most frequent word, consecutive duplicate words, repeated trigrams and line breaks; and the
    rates of four character classes. None depends on a language's vocabulary. Sizes are
    log-transformed and rates square-root-transformed to stabilise their variance.
    """
    chunk_stats = [
        _compute_slice_statistics(chunk) for chunk in arrays.iter_text_slices(texts)
    ]
    return np.concatenate([np.empty((0, NUM_STATISTICS)), *chunk_stats])


def _compute_slice_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.unpack_binary_column(texts)
    words = arrays.split_words(data, offsets)
    codes = words.codes
    text_ids = arrays.offsets_to_parent_indices(words.offsets)
    num_words = np.diff(words.offsets)
    vocab_bytes, word_offsets = arrays.unpack_binary_column(words.vocabulary)
    lengths = np.diff(word_offsets)

    def count_per_text(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=len(texts))

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return np.diff(arrays.lengths_to_offsets(vocab_values[codes])[words.offsets])

    def count_characters(char_class: bytes) -> np.ndarray:
        return sum_per_text(
            np.diff(
                arrays.lengths_to_offsets(np.isin(vocab_bytes, list(char_class)))[
                    word_offsets
                ]
            )
        )

    text_word_keys = np.sort(text_ids << 32 | codes)
    run_offsets = arrays.find_run_offsets(text_word_keys)
    run_text_ids = text_word_keys[run_offsets[:-1]] >> 32
    max_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_repeats, run_text_ids, np.diff(run_offsets) - 1)

    hashes = arrays.mix64(np.arange(1, len(lengths) + 1))[codes]
    trigrams = ((hashes[:-2] + 3 * hashes[1:-1] + 9 * hashes[2:]) >> 24).astype(
        np.int64
    )
    trigrams = np.sort((text_ids[2:] << 40 | trigrams)[text_ids[2:] == text_ids[:-2]])

    counts = [
        count_per_text(run_text_ids),
        sum_per_text(lengths <= 3),
        max_word_repeats,
        count_per_text(
            text_ids[1:][(codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])]
        ),
        count_per_text(trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40),
        np.diff(np.searchsorted(np.flatnonzero(data == 0x0A), offsets)),
        *map(count_characters, _CHARACTER_KINDS),
    ]
    divisor = np.maximum(num_words, 1)
    size_features = [np.log1p(num_words), np.log1p(sum_per_text(lengths) / divisor)]
    return np.column_stack(
        size_features + [np.sqrt(values / divisor) for values in counts]
    )


class _Gaussian(NamedTuple):
    """A class distribution, with a factorised covariance per length bucket (1, 2, 4, ... words).

    The square root of a rate over ``n`` words has a sampling variance of about ``1 / (4n)``. Adding
    it to the covariance keeps very short texts from being scored as outliers.
    """

    mean: np.ndarray
    whiteners: np.ndarray  # inverse Cholesky factors
    log_weights: (
        np.ndarray
    )  # log prior minus half the log determinant of the covariance

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> _Gaussian:
        noise = (
            0.25
            / 2 ** np.arange(_NUM_LENGTH_CLASSES)[:, None, None]
            * np.eye(len(mean))
        )
        factors = np.linalg.cholesky(covariance + noise)
        half_log_dets = np.log(np.linalg.diagonal(factors)).sum(axis=1)
        return cls(mean, np.linalg.inv(factors), np.log(prior) - half_log_dets)

    def log_density(self, features: np.ndarray) -> np.ndarray:
        log2_lengths = (features[:, 0] / np.log(2) - 0.5).astype(int)
        length_bucket = np.minimum(log2_lengths, _NUM_LENGTH_CLASSES - 1)
        whitened = np.einsum(
            "nij,nj->ni", self.whiteners[length_bucket], features - self.mean
        )
        return self.log_weights[length_bucket] - 0.5 * np.square(whitened).sum(axis=1)


class QualityModel(NamedTuple):
    """Fitted class distributions for poor (label 0) and good (label 1) documents."""

    poor: _Gaussian
    good: _Gaussian

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a document is good, based only on its full text.

        Null is scored as empty text, and identical texts get identical scores. The result is a
        column expression, so rows and other columns are unaffected.
        """

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            features = compute_text_statistics(texts)
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for each reference.
        return quality_score.asNondeterministic()(text)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_labels: int = 50_000,
    pooling: float = 0.05,
    shrinkage: float = 0.3,
) -> QualityModel:
    """Fit the quality classifier on ``documents`` joined to ``labels`` (``doc_id``, ``quality``).

    Up to ``max_labels`` labels are sampled by id hash. Each class covariance is shrunk towards the
    overall covariance by ``pooling``, and towards a diagonal matrix by ``shrinkage``.

    Labels that are not 0 or 1, have a null id or match no document are ignored. Duplicate labels
    are dropped, and a document with conflicting labels counts in both classes. A class with no
    examples falls back to the other class's distribution, so scores then equal the smoothed
    fraction of good labels (0.5 if there are no labels). Other columns of both inputs are ignored.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .selectExpr("doc_id", "int(quality) AS quality")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_labels)
    )
    examples = documents.select("doc_id", "text").join(
        hint_join_by_size(sampled_labels, max_labels), "doc_id"
    )
    partial_moments = examples.mapInArrow(
        _compute_partial_moments, "cell long, value double"
    )
    moments = np.zeros((2, NUM_STATISTICS + 1, NUM_STATISTICS + 1))
    for flat_index, value in (
        partial_moments.groupBy("cell")
        .agg(*aliased_columns(value="sum(value)"))
        .collect()
    ):
        moments.flat[flat_index] = value

    total_moments = moments.sum(axis=0)
    _, total_covariance = _mean_and_covariance(total_moments)
    # The epsilon keeps constant features from making a covariance singular.
    variances = np.diag(total_covariance) + 1e-3
    gaussians = []
    for class_moments in moments:
        mean, covariance = _mean_and_covariance(
            class_moments if class_moments[0, 0] else total_moments
        )
        covariance = (1 - pooling) * covariance + pooling * total_covariance
        # Scale the target so a high-variance class is also wider in directions unseen in training.
        shrinkage_target = np.diag(variances) * np.mean(
            (np.diag(covariance) + 1e-3) / variances
        )
        covariance = (1 - shrinkage) * covariance + shrinkage * shrinkage_target
        gaussians.append(_Gaussian.of(mean, covariance, prior=class_moments[0, 0] + 1))
    return QualityModel(*gaussians)


def _compute_partial_moments(batches):
    """Yield a partition's per-class Gram matrices of the features, with a constant 1 prepended."""
    moments = np.zeros((2, NUM_STATISTICS + 1, NUM_STATISTICS + 1))
    for batch in batches:
        features = np.insert(compute_text_statistics(batch["text"]), 0, 1, axis=1)
        # Quantise so that the sums are exact and the fit does not depend on row order.
        features = np.round(features * 4096) / 4096
        for label in (0, 1):
            class_features = features[batch["quality"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
