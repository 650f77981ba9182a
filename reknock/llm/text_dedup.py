"""Near-duplicate text detection using BagMinHash LSH with exact similarity verification.

Documents whose signatures match in a band share a bucket. A skewed bucket may hold a third of the
corpus, so its candidate pairs are never enumerated. Instead, texts are compared in bounded-size
tiles, which emit only the edges needed to connect their matches:

1. Each document is compared with its leader, the smallest ``doc_id`` in any of its buckets. This
   puts each text in one tile and connects nearly every group of duplicates.
2. If a bucket still contains several groups, all documents outside its largest group are compared
   with each other and with that group, so no match within a bucket is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reknock.llm.arrays import (
    matrix_to_list_array,
    label_components,
    lengths_to_offsets,
    run_offsets,
    rebatch_by_group,
)
from reknock.llm.bag_minhash import (
    Bags,
    build_shingle_bags,
    compute_signatures,
    pairwise_weighted_jaccard,
)
from reknock.llm.corpus import find_connected_groups, unique_column_name
from reknock.llm.text import per_text, sanitize_text
from reknock.operators.skew import lookup_join
from reknock.sources.scratch import materialize, pinned


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, the LSH false negative rate is 1 in 20,000 at similarity 0.8 and 1 in two
    million at 0.85. A tile consists of two blocks, and a block holds about ``block_shingles``
    shingles or ``block_documents`` documents, whichever limit is reached first.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    n_bands: int = 25
    band_slots: int = 5
    block_shingles: int = 400_000
    block_documents: int = 400


def near_duplicate_groups(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return one row per ``doc_id`` with ``group_id`` and ``kept``.

    ``group_id`` is the smallest id in the document's connected component, and ``kept`` marks the
    document with that id.

    Two texts match if the weighted Jaccard similarity of their shingle multisets is at least
    ``config.min_similarity``. Words are split on whitespace and lowercased. A text shorter than
    one shingle matches only its duplicates, and a null or blank text matches nothing. Rows that
    share an id are treated as one document with the matches of all their texts. Rows with a null
    id are dropped, other columns are ignored, and empty input gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    with pinned(_compute_lsh_buckets(texts, config)) as sketches:
        bucket_entries = sketches.select(
            "doc_id", "cost", F.explode("buckets").alias("bucket")
        )
        shared_buckets = (
            bucket_entries.groupBy("bucket")
            .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
            .filter(F.col("leader") < F.col("last"))
            .drop("last")
        )
        bucket_entries = materialize(
            lookup_join(
                bucket_entries, materialize(shared_buckets), ["bucket"], "inner"
            )
        )

    candidates = texts.join(
        bucket_entries.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    with pinned(candidates.withColumn("text", sanitize_text())) as candidates:
        groups = find_connected_groups(
            _links(_build_leader_pools(bucket_entries), candidates, config)
        )
        cross_group_edges = materialize(
            _links(_build_cross_group_pools(bucket_entries, groups), candidates, config)
        )
    if not cross_group_edges.isEmpty():
        groups = find_connected_groups(cross_group_edges.union(groups))

    group_id = F.coalesce("group", "doc_id")
    return (
        texts.select("doc_id")
        .distinct()
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            group_id.alias("group_id"),
            (group_id == F.col("doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, with all columns unchanged.

    Among rows that share an id, the one whose text sorts last is kept. Rows with a null id are not
    compared and are all kept. Null and blank texts are never treated as near duplicates.
    """
    duplicate_ids = (
        near_duplicate_groups(documents, config).filter(~F.col("kept")).select("doc_id")
    )
    rank_col = unique_column_name(documents, "rank")
    id_window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    deduplicated_df = (
        documents.filter(F.col("doc_id").isNotNull())
        .withColumn(rank_col, F.row_number().over(id_window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
        .join(duplicate_ids, "doc_id", "left_anti")
    )
    return documents.filter(F.col("doc_id").isNull()).unionByName(deduplicated_df)


def _compute_lsh_buckets(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each text's LSH ``buckets`` and its ``cost``, the block capacity it consumes."""

    def compute_sketches(batch: pa.Array) -> pa.Array:
        bags = build_shingle_bags(batch, config.shingle_words)
        signatures = compute_signatures(bags, config.n_bands * config.band_slots)
        # Slot values are random and unique to their slot, so the sum also identifies the band.
        buckets = (
            signatures.reshape(len(batch), config.n_bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        return pa.StructArray.from_arrays(
            [bags.sizes(), matrix_to_list_array(buckets)], ["size", "buckets"]
        )

    sketch = per_text(
        compute_sketches, "text", "struct<size: bigint, buckets: array<bigint>>"
    )
    cost = F.greatest(
        sketch["size"], F.lit(config.block_shingles // config.block_documents)
    )
    return texts.select(
        "doc_id",
        F.least(cost, F.lit(config.block_shingles)).alias("cost"),
        F.when(sketch["size"] > 0, sketch["buckets"]).alias("buckets"),
    )


def _build_leader_pools(bucket_entries: DataFrame) -> DataFrame:
    """Build one candidate pool per leader, with the documents assigned to it as the core."""
    followers = (
        bucket_entries.groupBy("doc_id")
        .agg(F.min("leader").alias("pool"), F.max("cost").alias("cost"))
        .filter(F.col("pool") < F.col("doc_id"))
    )
    leaders = followers.select(
        F.col("pool").alias("doc_id"), "pool", F.lit(1)
    ).distinct()
    return followers.union(leaders).withColumns(
        {"group": F.col("doc_id"), "in_core": F.col("pool") < F.col("doc_id")}
    )


def _build_cross_group_pools(bucket_entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge multi-group buckets into candidate pools keyed by their largest group (the core).

    A large group shares buckets with similar texts in most bands, so merging those buckets avoids
    repeating the same comparisons.
    """
    bucket_entries = bucket_entries.join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    bucket_entries = materialize(
        bucket_entries.withColumn("group", F.coalesce("group", "doc_id"))
    )
    pools = (
        bucket_entries.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_groups"),
            F.max(F.struct("count", "group")).alias("largest"),
        )
        .filter(F.col("n_groups") > 1)
        .select("bucket", F.col("largest.group").alias("pool"))
    )
    return (
        lookup_join(bucket_entries, materialize(pools), ["bucket"], "inner")
        .groupBy("pool", "doc_id", "group")
        .agg(F.max("cost").alias("cost"))
        .withColumn("in_core", F.col("group") == F.col("pool"))
    )


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Split each pool into tiles so that any two members share one, unless both are in the core."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("cost"))) / block_shingles)

    members = materialize(members)
    in_core = F.col("in_core")
    block_counts = members.groupBy("pool").agg(
        count_blocks(~in_core).alias("n_outer"), count_blocks(in_core).alias("n_core")
    )
    n_outer = F.col("n_outer")
    n_core = F.col("n_core")
    doc_hash = F.xxhash64("doc_id")
    block_id = F.when(in_core, n_outer + F.pmod(doc_hash, n_core)).otherwise(
        F.pmod(doc_hash, n_outer)
    )
    last_partner = F.when(in_core, n_outer).otherwise(n_outer + n_core) - 1
    tile_id = F.xxhash64(
        "pool", F.least(block_id, "partner"), F.greatest(block_id, "partner")
    )
    return (
        lookup_join(members, materialize(block_counts), ["pool"], "inner")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_partner)))
        .filter(F.col("partner") != block_id)
        .select("doc_id", "group", tile_id.alias("tile"))
    )


def _links(members: DataFrame, texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return just enough edges ``(a, b)`` to connect the groups that match within each tile."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            group_ids, group_indices = np.unique(
                batch["group"].to_numpy(), return_inverse=True
            )
            bags = build_shingle_bags(
                batch["text"].combine_chunks(), config.shingle_words
            )
            offsets = lengths_to_offsets(bags.per_bag)
            root_rows = np.arange(len(batch))
            for start, stop in pairwise(run_offsets(batch["tile"].to_numpy()).tolist()):
                span = slice(offsets[start], offsets[stop])
                tile_bags = Bags(
                    bags.elements[span], bags.weights[span], bags.per_bag[start:stop]
                )
                src, dst = np.nonzero(
                    np.triu(
                        pairwise_weighted_jaccard(tile_bags) >= config.min_similarity, 1
                    )
                )
                root_rows[start:stop] = start + label_components(stop - start, src, dst)
            root_ids = group_ids[
                label_components(
                    len(group_ids), group_indices, group_indices[root_rows]
                )
            ]
            yield pa.record_batch(
                {
                    "a": root_ids[root_ids < group_ids],
                    "b": group_ids[root_ids < group_ids],
                }
            )

    return (
        _assign_tiles(members, config.block_shingles)
        .join(texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_tiles, "a bigint, b bigint")
    )
