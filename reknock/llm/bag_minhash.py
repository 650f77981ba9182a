"""Word shingle multisets (bags), BagMinHash signatures and exact weighted Jaccard similarity.

BagMinHash (Ertl, "BagMinHash: minwise hashing algorithm for weighted sets", 2018) assigns each
element one Poisson process per unit of weight. Each point maps to a random signature slot, and
each slot keeps its earliest point. The probability that two bags match in a slot equals their
weighted Jaccard similarity. An element's processes form binary trees that are expanded only
where they contain an early point, so the cost is logarithmic in the weight.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reknock.llm.arrays import (
    SPLITMIX_GAMMA,
    value_counts_per_row,
    splitmix64,
    mix,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from reknock.llm.text import SPLIT_ON_WHITESPACE, split_words, slice_texts

# The low bits of a point's 64-bit hash select its slot; the rest set its inter-arrival time.
_SLOT_BITS = 24
_COLUMN_BATCH_SIZE = 2_048


class Bags(NamedTuple):
    """A batch of multisets, stored as ragged arrays of distinct elements and their counts."""

    elements: np.ndarray
    weights: np.ndarray
    per_bag: np.ndarray

    def sizes(self) -> np.ndarray:
        return row_sums(self.weights, lengths_to_offsets(self.per_bag))


def build_shingle_bags(texts: pa.Array, n_words: int) -> Bags:
    """Build a bag of ``n_words``-word shingles per text. Shorter texts give one, or none if blank."""
    batch_bags = []
    for batch in slice_texts(texts):
        words = split_words(batch, SPLIT_ON_WHITESPACE)
        starts = lengths_to_offsets(words.per_text + n_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.per_text)] = words.hashes()
        shingles = np.zeros(len(padded) - n_words, np.uint64)
        for i in range(n_words):
            shingles = shingles * SPLITMIX_GAMMA + padded[i : i + len(shingles)]
        n_shingles = np.maximum(words.per_text - n_words + 1, words.per_text > 0)
        batch_bags.append(
            value_counts_per_row(
                mix(shingles[concat_ranges(starts[:-1], n_shingles)]), n_shingles
            )
        )
    return Bags(*map(np.concatenate, zip(*batch_bags)))


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` 64-bit values per bag. Empty bags get all zeros."""
    signatures = np.zeros((len(bags.per_bag), n_slots), np.uint64)
    # About 7 in 8 bags fill every slot within this horizon. The rest retry with it doubled.
    horizon = n_slots * (np.log(n_slots) + 2) / np.maximum(bags.sizes(), 1)
    bag_idx = lengths_to_row_indices(bags.per_bag)
    elements = bags.elements
    weights = bags.weights
    while len(bag_idx):
        points = _generate_poisson_points(elements, weights, horizon[bag_idx])
        element_idx, times, hashes = map(np.concatenate, zip(*points))
        slots = ((hashes & (2**_SLOT_BITS - 1)) * n_slots >> _SLOT_BITS).view(np.int64)
        slots += bag_idx[element_idx] * n_slots
        min_times = np.full(signatures.size, np.inf)
        np.minimum.at(min_times, slots, times)
        min_idx = np.flatnonzero(times == min_times[slots])
        signatures.ravel()[slots[min_idx]] = hashes[min_idx]
        retry = np.isinf(min_times).reshape(signatures.shape).any(axis=1)[bag_idx]
        bag_idx = bag_idx[retry]
        elements = elements[retry]
        weights = weights[retry]
        horizon = 2 * horizon
    return signatures


def pairwise_weighted_jaccard(bags: Bags) -> np.ndarray:
    """Compute the exact pairwise weighted Jaccard similarity matrix. Bags must be non-empty.

    Each occurrence of an element is treated as a distinct member, which turns the bags into sets.
    Members that appear in exactly the same bags are merged into one incidence matrix column, so a
    passage shared by many texts costs no more in the matrix product than a single word.
    """
    sizes = bags.sizes()
    members = splitmix64(
        np.repeat(bags.elements, bags.weights), concat_ranges(0, bags.weights)
    )
    order = members.argsort()
    bag_idx = lengths_to_row_indices(sizes)[order]
    runs = run_offsets(members[order])
    bag_counts = np.diff(runs)
    shared = np.flatnonzero(bag_counts > 1)
    bag_set_hashes = row_sums(splitmix64(bag_idx.view(np.uint64), 1), runs)[shared]
    _, first_idx, column_weights = np.unique(
        bag_set_hashes, return_index=True, return_counts=True
    )

    intersection = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(first_idx), _COLUMN_BATCH_SIZE):
        batch = slice(start, start + _COLUMN_BATCH_SIZE)
        columns = shared[first_idx[batch]]
        incidence = np.zeros((len(sizes), len(columns)))
        incidence[
            bag_idx[concat_ranges(runs[columns], bag_counts[columns])],
            lengths_to_row_indices(bag_counts[columns]),
        ] = 1
        intersection += (incidence * column_weights[batch]) @ incidence.T
    np.fill_diagonal(intersection, sizes)
    return intersection / (sizes[:, None] + sizes - intersection)


def _generate_poisson_points(
    elements: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the element index, arrival time and hash of each point within its element's horizon."""
    element_idx, seeds, times = map(
        np.concatenate, zip(*_find_leaf_processes(elements, weights, horizon))
    )
    yield element_idx, times, splitmix64(seeds, 2)
    stream_pos, n_draws = 3, 1
    while len(element_idx):
        hashes = splitmix64(seeds, stream_pos + np.arange(n_draws)[:, None])
        next_times = times + np.cumsum(_sample_exponential(hashes), axis=0)
        in_horizon = next_times <= horizon[element_idx]
        yield np.broadcast_to(element_idx, in_horizon.shape)[in_horizon], next_times[
            in_horizon
        ], hashes[in_horizon]
        active = np.flatnonzero(in_horizon[-1])
        element_idx = element_idx[active]
        seeds = seeds[active]
        times = next_times[-1, active]
        stream_pos = stream_pos + n_draws
        n_draws = 2 * n_draws


def _find_leaf_processes(
    elements: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the element index, seed and first arrival time of each leaf within the horizon.

    A tree node is the Poisson process for weights ``low`` to ``low + width``, with rate ``width``,
    so leaves have unit rate. The root intervals end at 1, 2, 4, 8 and so on. When a node is split,
    a random child inherits its first point and the other draws a new waiting time from there.
    """
    n_roots = np.frexp(weights - 1)[1] + 1
    element_idx = lengths_to_row_indices(n_roots)
    low = (1 << concat_ranges(0, n_roots)) >> 1
    width = np.maximum(low, 1)
    times, needs_draw = np.zeros(len(low)), True
    while len(element_idx):
        seeds = splitmix64(elements[element_idx], 2 * low + width)
        times = times + needs_draw * _sample_exponential(splitmix64(seeds, 1)) / width
        is_relevant = (times <= horizon[element_idx]) & (low < weights[element_idx])
        leaves = np.flatnonzero(is_relevant & (width == 1))
        yield element_idx[leaves], seeds[leaves], times[leaves]
        parents = np.flatnonzero(is_relevant & (width > 1)).repeat(2)
        is_upper = np.arange(len(parents)) % 2
        needs_draw = is_upper != splitmix64(seeds[parents], 2) >> 63
        element_idx = element_idx[parents]
        times = times[parents]
        width = width[parents] // 2
        low = low[parents] + is_upper * width


def _sample_exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(
        ((bits >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (_SLOT_BITS - 64)
    )
