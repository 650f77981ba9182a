"""Toxicity scoring with FTRL-Proximal logistic regression over hashed n-grams and skip-grams.

The optimizer follows McMahan et al., "Ad click prediction: a view from the trenches", 2013.
Features keep their full 64-bit hashes: with only a few million hash buckets, the features of a
long non-toxic text would collide with those of toxic terms.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reknock.llm.arrays import (
    value_counts_per_row,
    splitmix64,
    find,
    lengths_to_row_indices,
    pack_binary_column,
    unpack_binary_column,
)
from reknock.llm.corpus import sample_labelled_texts
from reknock.llm.network import sigmoid
from reknock.llm.text import SPLIT_DROP_SYMBOLS, per_text, split_words, slice_texts
from reknock.sources.scratch import pinned

TOXICITY_THRESHOLD = 0.5

# Offsets of each feature's remaining words from its first word: n-grams, then skip-grams.
_NGRAM_OFFSETS = ((), (1,), (1, 2), (2,), (3,))
# Word prefixes are features too, so that the model generalizes to inflected forms.
_STEM_BYTES = (5, 7)

_SHARD_BYTES = 2**22
_RANGES_PER_SHARD = 4
_PREFILTER_BITS = 20
_EXAMPLES_PER_EMPTY = 20


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01
    epochs: int = 6

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, n_weights: int
    ) -> np.ndarray:
        """Fit and return the weights. Each example is an array of distinct feature indices."""
        z = np.zeros(n_weights)
        grad_sq_sum = np.zeros(n_weights)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_idx in rng.permutation(len(labels)):
                feature_idx = examples[example_idx]
                prev_grad_norm = np.sqrt(grad_sq_sum[feature_idx])
                weights = self._weights(z[feature_idx], prev_grad_norm)
                gradient = sigmoid(weights.sum()) - labels[example_idx]
                grad_sq_sum[feature_idx] += gradient**2
                sigma = (
                    np.sqrt(grad_sq_sum[feature_idx]) - prev_grad_norm
                ) / self.alpha
                z[feature_idx] += gradient - sigma * weights
        return self._weights(z, np.sqrt(grad_sq_sum))

    def _weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + grad_norm) / self.alpha + self.l2)


class FeatureSet:
    """A set of hashed features, indexed in ascending hash order."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.sort(hashes.view(np.uint64))
        # Prefilter on the leading hash bits so that most unknown features skip the search.
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[self.hashes >> (64 - _PREFILTER_BITS)] = True

    def present_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
        pairs = []
        for text_idx, hashes in _extract_features(texts):
            candidates = np.flatnonzero(
                self._sieve[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
            )
            feature_idx, is_known = find(self.hashes, hashes[candidates])
            pairs.append((text_idx[candidates] << 32 | feature_idx)[is_known])
        return np.divmod(np.unique(np.concatenate(pairs)), 2**32)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model that stores only features with non-zero weights."""

    features: FeatureSet
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic. Null and empty texts use only the bias.

        Features are binary (present or absent) and are not normalized by text length.
        """
        return per_text(self._score, text, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        text_idx, feature_idx = self.features.present_in(texts)
        weight_sums = np.bincount(text_idx, self.weights[feature_idx], len(texts))
        return pa.array(sigmoid(self.bias + weight_sums))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    optimizer: Ftrl = Ftrl(),
    max_examples: int = 20_000,
    max_features: int = 50_000,
    min_g_statistic: float = 10.0,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from document text, joining on ``doc_id``.

    Feature hashing, counting and selection run in Spark. Only each example's selected features are
    collected to the driver for the sequential updates. Null labels are ignored. If no feature is
    selected, for example on empty input, every text is scored with the toxic base rate, smoothed
    towards non-toxic.

    Args:
        max_examples: Maximum number of labelled documents to train on.
        max_features: Maximum number of features to select, which bounds the model size.
        min_g_statistic: Minimum G statistic against the label for a feature to be selected.
    """
    with pinned(
        sample_labelled_texts(documents, labels, "toxic", max_examples)
    ) as examples:
        selected_features = _select_features(examples, max_features, min_g_statistic)

        def encode_features(texts: pa.Array) -> pa.Array:
            text_idx, feature_idx = selected_features.present_in(texts)
            return pack_binary_column(
                feature_idx.astype("<u4"),
                text_idx.searchsorted(np.arange(len(texts) + 1)),
            )

        encoded = examples.select(
            F.xxhash64("text").alias("key"),
            "label",
            per_text(encode_features, "text", "binary").alias("x"),
        ).toArrow()

    encoded = encoded.sort_by([("key", "ascending"), ("label", "ascending")])
    is_toxic = encoded["label"].to_numpy()
    bias_idx = len(selected_features.hashes)
    if not bias_idx:
        odds = (is_toxic.sum() + 0.1) / (len(is_toxic) - is_toxic.sum() + 1)
        return ToxicityModel(selected_features, np.empty(0), math.log(odds))
    feature_indices, offsets = unpack_binary_column(encoded["x"], "<u4")
    rows = [
        np.append(row, bias_idx) for row in np.split(feature_indices, offsets[1:-1])
    ]
    # If toxic texts tend to be shorter, the model could learn that the absence of common words is
    # toxic. Add empty non-toxic examples so that it relies on the features that are present.
    n_empty = len(rows) // _EXAMPLES_PER_EMPTY + 1
    rows += [np.array([bias_idx])] * n_empty
    weights = optimizer.fit(rows, np.pad(is_toxic, (0, n_empty)), bias_idx + 1)
    nonzero_idx = np.flatnonzero(weights[:bias_idx])
    return ToxicityModel(
        FeatureSet(selected_features.hashes[nonzero_idx]),
        weights[nonzero_idx],
        weights[bias_idx],
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Rows are scored independently."""
    return documents.filter(model.score() < threshold)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every feature occurrence, one feature type at a time."""
    words = split_words(texts, SPLIT_DROP_SYMBOLS)
    text_idx = lengths_to_row_indices(words.per_text)
    hashes = words.hashes()
    for n_bytes in _STEM_BYTES:
        yield text_idx, splitmix64(words.stems(n_bytes), -n_bytes)
    for offsets in _NGRAM_OFFSETS:
        span = max(offsets, default=0)
        n_starts = max(0, len(hashes) - span)
        ngram_hashes = hashes[:n_starts]
        for offset in offsets:
            ngram_hashes = (
                splitmix64(ngram_hashes, offset) + hashes[offset : offset + n_starts]
            )
        within_text = text_idx[:n_starts] == text_idx[span:]
        yield text_idx[span:][within_text], ngram_hashes[within_text]


def _select_features(
    examples: DataFrame, max_features: int, min_g_statistic: float
) -> FeatureSet:
    """Select the features most strongly associated with the label, using a G-test.

    Features are counted in single-label shards, and no counts are pruned before the test. Most
    features occur only once, so they are shuffled as packed hash ranges rather than one row each.
    """
    label_stats = (
        examples.groupBy("label")
        .agg(F.count("*"), F.sum(F.octet_length("text")))
        .collect()
    )
    if len(label_stats) < 2:
        return FeatureSet(np.empty(0, np.uint64))
    _, n_examples, n_bytes = zip(*sorted(label_stats))
    n_shards = [size // _SHARD_BYTES + 1 for size in n_bytes]

    def count_shard_features(shard: pa.Table) -> pa.Table:
        return _count_features(shard, _RANGES_PER_SHARD * sum(n_shards))

    def filter_significant_features(counts: pa.Table) -> pa.Table:
        features, g_statistics = _compute_g_statistics(counts, n_examples)
        is_significant = g_statistics >= min_g_statistic
        return pa.table(
            {
                "feature": features[is_significant],
                "evidence": g_statistics[is_significant],
            }
        )

    top_features = (
        examples.withColumn(
            "shard", F.pmod(F.xxhash64("text"), F.lit(n_shards)[F.col("label")])
        )
        .groupBy("label", "shard")
        .applyInArrow(
            count_shard_features,
            "hash_range bigint, label int, features binary, n binary",
        )
        .groupBy("hash_range")
        .applyInArrow(filter_significant_features, "feature bigint, evidence double")
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
    )
    return FeatureSet(top_features.toArrow()["feature"].to_numpy())


def _count_features(shard: pa.Table, n_ranges: int) -> pa.Table:
    """Return the shard's features and their document frequencies, one row per hash range."""
    hash_batches = []
    for texts in slice_texts(shard["text"].combine_chunks()):
        for text_idx, hashes in _extract_features(texts):
            hash_batches.append(value_counts_per_row(hashes, np.bincount(text_idx))[0])
    features, doc_freqs = np.unique(np.concatenate(hash_batches), return_counts=True)
    range_starts = np.arange(n_ranges, dtype=np.uint64) * np.uint64(2**64 // n_ranges)
    offsets = np.append(features.searchsorted(range_starts), len(features))
    return pa.table(
        {
            "hash_range": np.arange(n_ranges),
            "label": pa.repeat(shard["label"][0], n_ranges),
            "features": pack_binary_column(features, offsets),
            "n": pack_binary_column(doc_freqs.astype("<u4"), offsets),
        }
    )


def _compute_g_statistics(
    counts: pa.Table, n_examples: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features in one hash range and their G statistics across all shards."""
    hashes, offsets = unpack_binary_column(counts["features"], "<i8")
    features, feature_idx = np.unique(hashes, return_inverse=True)
    labels = np.repeat(counts["label"].to_numpy(), np.diff(offsets))
    doc_freqs, _ = unpack_binary_column(counts["n"], "<u4")
    observed = np.bincount(
        labels * len(features) + feature_idx, doc_freqs, 2 * len(features)
    ).reshape(2, -1)
    expected = np.outer(np.divide(n_examples, sum(n_examples)), observed.sum(axis=0))
    return features, (2 * observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
