"""Pack documents into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece, and a subset-sum search over the other
lengths fills it as tightly as possible (Gupta and Ho 1999; Fleszar and Hindi 2002). Each task
packs its own partition, one bounded pool of documents at a time. There is no shuffle and documents
stay close to their input order, so the sequences preserve the source mix of the input.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reknock.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    pack_binary_column,
    concat_ranges,
)
from reknock.llm.text import sanitize_text
from reknock.llm.tokens import TokenEncoder

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_TOKEN_BATCH_SIZE = 2**20


def pack_documents(
    documents: DataFrame,
    encoder: TokenEncoder,
    capacity: int = 4_096,
    pool_tokens: int = 2**23,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per sequence.

    The output columns are ``sequence_id``, ``token_ids``, ``pieces`` and ``padding``.
    ``token_ids`` holds at most ``capacity`` little-endian unsigned 32-bit integers. ``padding``
    is the number of tokens a trainer must add to reach the capacity, or 0 if the length is a power
    of two. Each piece records its ``doc_id``, its ``start`` in that document, its ``length``, the
    document's ``doc_tokens`` and its ``offset`` in the sequence. Sequence ids are unique but not
    consecutive. Within a partition they follow the input order of each sequence's longest piece,
    so they are deterministic when the input order is, as when reading files.

    Only documents longer than the capacity are split, into full sequences and a remainder. A null
    or empty text encodes to just the end-of-text token. Every row is packed, including rows with
    null or duplicate ids. Other columns are ignored, and empty input produces no sequences.

    Args:
        pool_tokens: Number of buffered tokens at which a task packs its pool. Bounds task memory.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for pool in _iter_token_pools(batches, encoder, pool_tokens):
            for token_ids, pieces in _pack_pool(*pool, capacity):
                sequence_ids = next_id + np.arange(len(pieces))
                next_id += len(pieces)
                yield pa.record_batch(
                    [sequence_ids, token_ids, pieces], ["id", "token_ids", "pieces"]
                )

    piece_schema = ", ".join(f"`{name}`: bigint" for name in _PIECE_FIELDS)
    n_tokens = (F.octet_length("token_ids") / 4).cast("long")
    return (
        documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .mapInArrow(
            pack_partition,
            f"id bigint, token_ids binary, pieces array<struct<{piece_schema}>>",
        )
        .withColumnRenamed("id", "sequence_id")
        .withColumn(
            "padding",
            F.when(F.bit_count(n_tokens) > 1, capacity - n_tokens).otherwise(0),
        )
    )


def compute_piece_checksums(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with the CRC-32 of its token ids as stored in the sequence."""
    piece_token_ids = F.col("token_ids").substr(
        4 * F.col("offset") + 1, 4 * F.col("length")
    )
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(piece_token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def minimum_slack_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items with lengths from 1 to ``capacity`` into bins and return each bin's indices."""
    items_by_size = defaultdict(list)
    for item, length in reversed(list(enumerate(lengths))):
        items_by_size[length].append(item)
    sizes, bins = sorted(items_by_size), []

    def pop_item(size: int) -> int:
        if len(items_by_size[size]) == 1:
            del sizes[bisect_right(sizes, size) - 1]
        return items_by_size[size].pop()

    while sizes:
        remaining_capacity = capacity - sizes[-1]
        longest_item = pop_item(sizes[-1])
        bins.append(
            [
                longest_item,
                *map(
                    pop_item,
                    _closest_subset_sum(sizes, items_by_size, remaining_capacity),
                ),
            ]
        )
    return bins


def _closest_subset_sum(
    sizes: list[int], items_by_size: dict[int, list[int]], target: int
) -> list[int]:
    """Return the multiset of available sizes with the largest sum not exceeding ``target``.

    ``reachable`` is a bitset in which bit ``s`` is set if a subset of the items tried so far sums
    to ``s``. Large sizes are tried first, which saves the small ones for later bins.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    history = []
    for size_index in reversed(range(bisect_right(sizes, target))):
        size = sizes[size_index]
        history.append((size, reachable))
        n_remaining = min(len(items_by_size[size]), target // size)
        multiplier = 1
        while n_remaining > 0:
            reachable |= (
                reachable << size * min(multiplier, n_remaining)
            ) & target_mask
            n_remaining = n_remaining - multiplier
            multiplier = 2 * multiplier
        if reachable >> target:
            break

    total, selected = reachable.bit_length() - 1, []
    for size, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected.append(size)
            total -= size
    return selected[::-1]


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, pool_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and document lengths of each pool."""
    chunks = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, token_ids, lengths = zip(*chunks)
        chunks.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(lengths),
        )

    for batch in batches:
        doc_ids = batch["doc_id"]
        for token_ids, lengths in encoder.encode(batch["text"]):
            chunks.append((doc_ids.take(np.arange(len(lengths))), token_ids, lengths))
            doc_ids = doc_ids[len(lengths) :]
            if sum(len(chunk[1]) for chunk in chunks) >= pool_tokens:
                yield flush()
    if chunks:
        yield flush()


def _pack_pool(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Pack one pool into sequences and yield their token ids and pieces in batches."""
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = lengths_to_row_indices(n_pieces)
    starts = capacity * concat_ranges(0, n_pieces)
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    input_offsets = lengths_to_offsets(lengths)
    # Restore input order: bins are filled longest piece first, which would undo source interleaving.
    bins = sorted(minimum_slack_bins(lengths.tolist(), capacity))
    bins_per_batch = _TOKEN_BATCH_SIZE // capacity + 1
    for batch_start in range(0, len(bins), bins_per_batch):
        batch_bins = bins[batch_start : batch_start + bins_per_batch]
        piece_indices = np.concatenate(batch_bins)
        pieces_per_bin = np.array(list(map(len, batch_bins)))
        output_offsets = lengths_to_offsets(lengths[piece_indices])
        bin_offsets = lengths_to_offsets(pieces_per_bin)
        fields = [
            doc_ids.take(doc_indices[piece_indices]),
            starts[piece_indices],
            lengths[piece_indices],
            doc_tokens[doc_indices[piece_indices]],
            output_offsets[:-1]
            - np.repeat(output_offsets[bin_offsets[:-1]], pieces_per_bin),
        ]
        pieces = pa.ListArray.from_arrays(
            bin_offsets, pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
        )
        yield pack_binary_column(
            token_ids[
                concat_ranges(input_offsets[piece_indices], lengths[piece_indices])
            ],
            output_offsets[bin_offsets],
        ), pieces
