"""Vectorized word splitting and hashing for batches of texts, with no per-word Python loop."""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reknock.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    slice_by_budget,
    unpack_binary_column,
)

# Texts are processed in slices of about this size so that the working arrays fit in the CPU cache.
SLICE_BYTES = 2**19
# Fixed overhead added to each text's size, so that slices of very short texts also stay small.
_BYTES_PER_TEXT = 512

# Split rules: the character classes assigned to (whitespace, letters and digits, other characters).
# A word is a run of characters of the same class. Class 0 is a separator.
SPLIT_ON_WHITESPACE = (0, 1, 1)
SPLIT_DROP_SYMBOLS = (0, 1, 0)
SPLIT_KEEP_SYMBOLS = (0, 1, 2)


class WordSpans(NamedTuple):
    """The words in a batch of texts, stored as spans of a lowercased byte buffer."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        n_chunks = (self.lengths + 7) // 8
        chunk_offsets = 8 * concat_ranges(0, n_chunks)
        starts = np.repeat(self.starts, n_chunks)
        lengths = np.repeat(self.lengths, n_chunks)
        chunks = self._read(
            starts + chunk_offsets, np.minimum(lengths - chunk_offsets, 8)
        )
        return row_sums(
            splitmix64(chunks, chunk_offsets + lengths), lengths_to_offsets(n_chunks)
        )

    def stems(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` bytes (at most eight) of each word as one integer."""
        return self._read(self.starts, np.minimum(self.lengths, n_bytes))

    def _read(self, starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return sliding_uint64_windows(self.data)[starts] << (64 - 8 * n_bytes).astype(
            np.uint64
        )


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``. A single text is never split, whatever its length."""
    for row_slice in slice_by_budget(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_TEXT, slice_bytes
    ):
        yield texts[row_slice]


def per_text(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the sanitized text column as an Arrow UDF, one slice of rows at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in slice_texts(texts, slice_bytes)]
        )

    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 that starts at each byte offset of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def lower_case_bytes(texts: pa.Array, prefix: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, prepend ``prefix``, and return the concatenated bytes and offsets."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary())
    return unpack_binary_column(pc.binary_replace_slice(lowercased, 0, 0, prefix))


def split_words(texts: pa.Array, split_rule: tuple[int, int, int]) -> WordSpans:
    """Split non-null texts into words using one of the ``SPLIT_*`` rules."""
    data, offsets = lower_case_bytes(texts, b" ")
    classes = np.append(_classify_bytes(data, split_rule), np.uint8(0))
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    start_indices = np.flatnonzero(classes[boundaries] != 0)
    starts = boundaries[start_indices]
    return WordSpans(
        data,
        starts,
        boundaries[start_indices + 1] - starts,
        np.diff(starts.searchsorted(offsets)),
    )


def _classify_bytes(data: np.ndarray, split_rule: tuple[int, int, int]) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""

    def classify(code_point: int) -> int:
        character = chr(code_point)
        if character.isspace():
            return split_rule[0]
        return (
            split_rule[1]
            if unicodedata.category(character)[0] in "LMN"
            else split_rule[2]
        )

    ascii_classes = bytes(map(classify, range(128))) + bytes(128)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    char_indices = np.cumsum(data[non_ascii] >= 0xC0) - 1
    classes[non_ascii] = np.fromiter(
        map(classify, unique_code_points.tolist()), np.uint8
    )[inverse][char_indices]
    return classes
