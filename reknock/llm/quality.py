"""Text quality scoring with random-indexing word vectors and a small calibrated network.

In random indexing (Sahlgren, "An introduction to random indexing", 2005) each word has a fixed
sparse index vector and accumulates a context vector: the sum of its neighbours' index vectors over
the corpus. This is a single-pass sum aggregation that needs no labels and covers every document.
Runs of symbols are treated as words, since they are a strong signal of non-prose content.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reknock.llm.arrays import (
    matrix_to_list_array,
    list_array_to_matrix,
    value_counts_per_row,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from reknock.llm.corpus import sample_labelled_texts
from reknock.llm.network import Network, fit_network
from reknock.llm.text import (
    SPLIT_KEEP_SYMBOLS,
    per_text,
    split_words,
    slice_texts,
    sanitize_text,
)

QUALITY_THRESHOLD = 0.7

# The non-zero entries of an index vector.
_SIGNS = (1, -1, 1, -1)
_N_POOLING_STATS = 4


@dataclass(frozen=True)
class WordVectors:
    """Lookup table of the unit context vector, unit index vector and log frequency per hash slot."""

    table: np.ndarray

    @property
    def n_features(self) -> int:
        return self.table.shape[1] + _N_POOLING_STATS

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, followed by word count and diversity statistics.

        A text with no words produces a zero vector.
        """
        slots, counts, n_distinct = value_counts_per_row(
            *_hash_words_to_slots(texts, len(self.table))
        )
        pooled = np.zeros((len(texts), self.n_features), np.float32)
        for row, (start, stop) in zip(
            pooled, pairwise(lengths_to_offsets(n_distinct).tolist())
        ):
            if stop > start:
                n_words = counts[start:stop].sum()
                term_freqs = (counts[start:stop] / n_words).astype(np.float32)
                mean = term_freqs @ self.table.take(slots[start:stop], axis=0)
                row[: len(mean)] = mean
                row[len(mean) :] = (
                    np.log(n_words),
                    (stop - start) / n_words,
                    term_freqs.max(),
                    -term_freqs @ np.log(term_freqs),
                )
        return pooled


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality (0 if null or without words)."""
        return per_text(self._score, text, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        pooled = self.vectors.pool(texts)
        return pa.array(self.network.probabilities(pooled) * pooled.any(axis=1))


def random_index_positions(n_slots: int, n_dimensions: int) -> np.ndarray:
    """Return the positions of the non-zero index vector entries, indexed by entry and slot."""
    return np.random.default_rng(0).integers(n_dimensions, size=(len(_SIGNS), n_slots))


def compute_context_sums(
    documents: DataFrame, n_slots: int, n_dimensions: int
) -> DataFrame:
    """Return one row per used ``slot``, with ``sums`` holding its context vector, then word count.

    The context is the previous word and the next word. The next word's index vector is rotated by
    one position so that the sum encodes word order.
    """
    width = n_dimensions + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        positions = random_index_positions(n_slots, n_dimensions)
        rotated_positions = (positions + 1) % n_dimensions
        sums = np.zeros((n_slots, width), np.int64)
        flat_sums = sums.ravel()
        for texts in (
            chunk for batch in batches for chunk in slice_texts(batch["text"])
        ):
            slots, n_words = _hash_words_to_slots(texts, n_slots)
            np.add.at(flat_sums, slots * width + n_dimensions, 1)
            is_same_text = np.diff(lengths_to_row_indices(n_words)) == 0
            left_slots = slots[:-1][is_same_text]
            right_slots = slots[1:][is_same_text]
            left_offsets = left_slots * width
            right_offsets = right_slots * width
            for entry, sign in enumerate(_SIGNS):
                np.add.at(flat_sums, right_offsets + positions[entry][left_slots], sign)
                np.add.at(
                    flat_sums,
                    left_offsets + rotated_positions[entry][right_slots],
                    sign,
                )
        used_slots = np.flatnonzero(sums[:, -1])
        yield pa.record_batch(
            {"slot": used_slots, "sums": matrix_to_list_array(sums[used_slots])}
        )

    return (
        documents.select(sanitize_text().alias("text"))
        .mapInArrow(aggregate_partition, "slot bigint, sums array<bigint>")
        .groupBy("slot")
        .agg(F.array([F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    )


def fit_word_vectors(
    documents: DataFrame, n_slots: int = 2**15, n_dimensions: int = 64
) -> WordVectors:
    """Fit word vectors on the ``text`` of every row. Null texts are ignored.

    Words are hashed into ``n_slots``, which bounds the table size regardless of vocabulary size.
    """
    context_sums = compute_context_sums(documents, n_slots, n_dimensions).toArrow()
    sums = np.zeros((n_slots, n_dimensions + 1), np.float32)
    if len(context_sums):
        sums[context_sums["slot"].to_numpy()] = list_array_to_matrix(
            context_sums["sums"]
        )
    index_vectors = np.zeros((n_slots, n_dimensions), np.float32)
    for positions, sign in zip(random_index_positions(n_slots, n_dimensions), _SIGNS):
        index_vectors[np.arange(n_slots), positions] += sign

    def normalize(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)

    return WordVectors(
        np.hstack(
            [normalize(sums[:, :-1]), normalize(index_vectors), np.log1p(sums[:, -1:])]
        )
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    vectors: WordVectors | None = None,
    max_examples: int = 20_000,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from document text, joining on ``doc_id``.

    Null labels are skipped and duplicate texts count as one example. With no training examples,
    as for an empty table, every text that contains a word scores 0.5.

    Args:
        vectors: Word vectors to use. By default they are fitted on all of ``documents``.
        max_examples: Maximum number of labelled documents to train on.
    """
    vectors = vectors or fit_word_vectors(documents)
    features_col = per_text(
        lambda texts: matrix_to_list_array(vectors.pool(texts)), "text", "array<float>"
    )
    examples = (
        sample_labelled_texts(documents, labels, "quality", max_examples)
        .select(F.xxhash64("text").alias("key"), "label", features_col.alias("x"))
        .toArrow()
        .sort_by([("key", "ascending"), ("label", "ascending")])
    )
    features = (
        list_array_to_matrix(examples["x"])
        if len(examples)
        else np.empty((0, vectors.n_features))
    )
    return QualityModel(vectors, fit_network(features, examples["label"].to_numpy()))


def _hash_words_to_slots(
    texts: pa.Array, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, SPLIT_KEEP_SYMBOLS)
    return (words.hashes() % n_slots).view(np.int64), words.per_text
