"""Near-duplicate embedding detection using E8 lattice LSH and exact cosine similarity.

Exact duplicates are collapsed first. The distinct vectors are shuffled to their cells (LSH buckets)
as 32-byte sketches, and full vectors are joined in only for rows with a candidate match. Skewed
cells are split into blocks, and each pair of blocks is processed as a separate tile. Tiles emit a
count and at most one edge per vector, never the full list of pairs. To avoid double counting, a
pair is counted only in the first cell where it collides.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reknock.llm.arrays import (
    matrix_to_list_array,
    list_array_to_matrix,
    label_components,
    concat_ranges,
    run_offsets,
    slice_by_budget,
    rebatch_by_group,
)
from reknock.llm.corpus import find_connected_groups
from reknock.llm.lattice import LatticeHash, max_sketch_distance, compute_sign_sketches
from reknock.llm.vectors import (
    get_count_and_max_dim,
    normalize_vectors,
    pad_embedding,
    deduplicate_embeddings,
)
from reknock.operators.skew import lookup_join, lookup_join_where
from reknock.sources.scratch import materialize

_PAIR_BATCH_SIZE = 2**17


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    cell_rows: int = 24,
    n_probes: int = 2,
    block_rows: int = 512,
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``.
    Each connected component is identified by its minimum ID, and that vector is marked as kept.
    Invalid vectors have no links (see ``deduplicate_embeddings``, which also covers null and
    duplicate IDs). Shorter vectors are zero-padded, other columns are ignored, and empty input
    returns no rows.

    Args:
        recall: Probability of finding a pair at exactly ``min_cosine``. Higher for closer pairs.
        cell_rows: Approximate number of unrelated vectors per cell. Larger cells need fewer hash
            tables and so less shuffling, but more sketch comparisons.
        n_probes: Number of neighbouring cells probed per vector in each hash table.
        block_rows: Approximate number of vectors per block when a skewed cell is split.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must be in (0, 1] and recall in (0, 1)")
    n_vectors, dim = get_count_and_max_dim(embeddings)
    tables = LatticeHash.sized_for(n_vectors, min_cosine, recall, cell_rows, n_probes)
    is_valid = F.col("embedding").isNotNull()
    fingerprint = F.array([F.xxhash64(F.lit(seed), "embedding") for seed in (0, 1)])
    vectors = materialize(
        deduplicate_embeddings(embeddings)
        .withColumn("embedding", pad_embedding(dim))
        .withColumn("fingerprint", F.when(is_valid, fingerprint))
    )
    distinct_vectors = materialize(
        _hash_distinct_vectors(vectors.filter(is_valid), tables)
    )

    candidates = _partition_by_tile(
        _assign_tiles(distinct_vectors, tables, block_rows)
    ).mapInArrow(
        partial(_filter_candidates, min_cosine),
        "tile bigint, cell bigint, at_home boolean, side int, vec_id bigint",
    )
    edges = materialize(
        _partition_by_tile(
            candidates.join(distinct_vectors.drop("fingerprint"), "vec_id")
        ).mapInArrow(
            partial(_verify_candidates, tables, min_cosine),
            "a bigint, b bigint, n_links bigint",
        )
    )

    link_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("n_others")
    )
    fingerprint_groups = (
        distinct_vectors.withColumnRenamed("vec_id", "node")
        .join(link_counts, "node", "left")
        .join(find_connected_groups(edges), "node", "left")
        .select(
            "fingerprint",
            (F.col("copies") - 1 + F.zeroifnull("n_others")).alias("n_links"),
            F.coalesce("group", "node").alias("group"),
        )
    )
    component_id = F.coalesce("group", "vec_id")
    return lookup_join_where(
        vectors.drop("embedding"),
        F.col("fingerprint").isNotNull(),
        materialize(fingerprint_groups),
        ["fingerprint"],
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _hash_distinct_vectors(vectors: DataFrame, tables: LatticeHash) -> DataFrame:
    """Deduplicate vectors, keeping the minimum ID, and add ``copies``, ``cells`` and ``sketch``."""

    @F.arrow_udf("struct<cells: array<bigint>, sketch: array<bigint>>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        unit_vectors, _ = normalize_vectors(list_array_to_matrix(embeddings))
        columns = [
            matrix_to_list_array(tables.cells(unit_vectors)),
            matrix_to_list_array(compute_sign_sketches(unit_vectors)),
        ]
        return pa.StructArray.from_arrays(columns, ["cells", "sketch"])

    hashes = hash_embeddings("embedding")
    return (
        vectors.groupBy("fingerprint", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumns({"cells": hashes["cells"], "sketch": hashes["sketch"]})
    )


def _assign_tiles(
    vectors: DataFrame, tables: LatticeHash, block_rows: int
) -> DataFrame:
    """Return one row per vector and tile. ``side`` is 0 in single-block tiles, else 1 or -1."""
    probes = vectors.select(
        "vec_id", "sketch", F.posexplode("cells").alias("place", "cell")
    )
    skewed_cells = (
        probes.groupBy("cell")
        .agg(F.ceil(F.count("*") / block_rows).alias("n_blocks"))
        .filter(F.col("n_blocks") > 1)
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("vec_id"), n_blocks)
    return (
        lookup_join(probes, materialize(skewed_cells), ["cell"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(
            F.xxhash64(
                "cell", F.least(block_id, "partner"), F.greatest(block_id, "partner")
            ).alias("tile"),
            "cell",
            (F.col("place") % (1 + tables.n_probes) == 0).alias("at_home"),
            F.signum(block_id - F.col("partner")).cast("int").alias("side"),
            "vec_id",
            "sketch",
        )
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", F.desc("at_home"))


def _generate_candidate_pairs(
    batch: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows that collide in a tile with similar sketches, in bounded chunks."""
    tile_offsets = run_offsets(batch["tile"].to_numpy())
    side = batch["side"].to_numpy()
    sketches = list_array_to_matrix(batch["sketch"]).T.astype(np.uint64, "C")
    primary_idx = np.flatnonzero(batch["at_home"].to_numpy())
    n_pairs = (
        np.repeat(tile_offsets[1:], np.diff(tile_offsets))[primary_idx]
        - primary_idx
        - 1
    )
    for chunk in slice_by_budget(n_pairs, _PAIR_BATCH_SIZE):
        a = np.repeat(primary_idx[chunk], n_pairs[chunk])
        b = concat_ranges(primary_idx[chunk] + 1, n_pairs[chunk])
        hamming_distance = np.zeros(len(a), np.int16)
        for word in sketches:
            hamming_distance += np.bitwise_count(word[a] ^ word[b])
        matches = np.flatnonzero(hamming_distance <= max_sketch_distance(min_cosine))
        matches = matches[side[a[matches]] == -side[b[matches]]]
        yield a[matches], b[matches]


def _filter_candidates(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep only the rows that have a candidate match in their tile."""
    for batch in rebatch_by_group(batches, "tile"):
        has_candidate = np.zeros(len(batch), bool)
        for a, b in _generate_candidate_pairs(batch, min_cosine):
            has_candidate[a] = has_candidate[b] = True
        yield from batch.drop_columns("sketch").filter(has_candidate).to_batches()


def _verify_candidates(
    tables: LatticeHash, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and component root ``b`` of each linked vector ``a`` in each tile."""
    for batch in rebatch_by_group(batches, "tile"):
        ids, copies, cell = (
            batch[name].to_numpy() for name in ("vec_id", "copies", "cell")
        )
        unit_vectors, _ = normalize_vectors(list_array_to_matrix(batch["embedding"]))
        cells = list_array_to_matrix(batch["cells"])
        n_links = np.zeros(len(batch), np.int64)
        root = np.arange(len(batch))
        for a, b in _generate_candidate_pairs(batch, min_cosine):
            a, b = np.where(ids[a] < ids[b], [a, b], [b, a])
            is_first_collision = tables.first_meeting(cells, a, b) == cell[a]
            a = a[is_first_collision]
            b = b[is_first_collision]
            is_linked = _cosine_similarities(unit_vectors, a, b) >= min_cosine
            a, b = a[is_linked], b[is_linked]
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            root = label_components(len(batch), root[a], root[b])[root]
        yield pa.record_batch({"a": ids, "b": ids[root], "n_links": n_links}).filter(
            n_links > 0
        )


def _cosine_similarities(
    unit_vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    n_chunks = len(a) * unit_vectors.shape[1] // _PAIR_BATCH_SIZE + 1
    chunks = zip(np.array_split(a, n_chunks), np.array_split(b, n_chunks))
    return np.concatenate(
        [np.vecdot(unit_vectors[x], unit_vectors[y]) for x, y in chunks]
    )
