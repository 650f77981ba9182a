"""A blocked Bloom filter of the profile index, stored as a table.

A single filter for billions of identifiers would not fit in a task's memory, so it is split into
256-bit blocks, one per row, and each identifier maps to a single block (Putze, Sanders and
Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). Building the filter is then an
aggregation, and probing it is a join on the block number.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.sources.output import AtomicOutput
from reknock.sources.table import Table
from reknock.sources.workspace import Workspace

# Two bits in each of four words, at two bytes per identifier, give about 0.13% false positives.
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_IDENTIFIERS_PER_BLOCK = 16


def approx_profile_membership(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Flag the queued identifiers that may have a profile, using a Bloom filter of the index.

    There are no false negatives, so only positives need an exact lookup. The filter is saved as
    ``profile_filter`` and contains no raw identifiers.
    """
    workspace = Workspace(spark, data_dir, **settings)
    bloom_filter = save_bloom_filter(
        workspace.read("profile_index"), workspace.table("profile_filter")
    )
    identifiers = (
        workspace.read("requests")
        .filter(F.col("iden_no").isNotNull())
        .groupBy("iden_no")
        .agg(F.count("*").alias("n_requests"))
    )
    return probe_bloom_filter(identifiers, bloom_filter)


def save_bloom_filter(profile_index: DataFrame, table: Table) -> AtomicOutput:
    """Save a filter of the index's identifiers, using row count as a cardinality upper bound."""
    n_blocks = profile_index.count() // _IDENTIFIERS_PER_BLOCK + 1
    blocks = (
        profile_index.filter(F.col("iden_no").isNotNull())
        .groupBy(_block(n_blocks).alias("block"))
        .agg(*[F.bit_or(mask).alias(word) for word, mask in _build_bit_masks().items()])
    )
    return table.replace(blocks, n_blocks=n_blocks)


def probe_bloom_filter(identifiers: DataFrame, bloom_filter: AtomicOutput) -> DataFrame:
    """Add ``maybe_has_profile``. Expects distinct ``iden_no`` values to avoid join skew."""
    word_matches = [
        F.col(word).bitwiseAND(mask) == mask
        for word, mask in _build_bit_masks().items()
    ]
    return (
        identifiers.withColumn("block", _block(bloom_filter.summary["n_blocks"]))
        .join(bloom_filter.read(), "block", "left")
        .withColumn("maybe_has_profile", reduce(and_, word_matches).eqNullSafe(True))
        .drop("block", *_WORD_COLUMNS)
    )


def _block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), "iden_no"), F.lit(n_blocks))


def _build_bit_masks() -> dict[str, Column]:
    """Build an identifier's bit mask for each word. Each bit position uses six bits of one hash."""
    hash_value = F.xxhash64(F.lit("bits"), "iden_no")

    def bit_mask(index: int) -> Column:
        position = F.shiftright(hash_value, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
