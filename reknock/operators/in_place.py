"""Bitmap joins that check wide rows against a large table without shuffling the full rows.

A regular join shuffles every column just to find out whether a key exists. Here only the join key
and the row's position in its file are joined to the table. The matches are packed into a bitmap,
one bit per row, and broadcast to a second scan. This also preserves row order, so the output
compresses as well as the input when it is written.

Row positions are read from ``ROW_POSITION_COLUMN``, which is dropped from the results. If that
column is missing or a regular lookup join is cheaper, the functions fall back to the joins in
``skew``, which return the same results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reknock.operators.skew import (
    anti_join,
    distinct_keys,
    with_exists_flag,
    find_hot_keys,
    is_hot_key,
    is_broadcastable,
)
from reknock.sources.table import ROW_POSITION_COLUMN

# Each bitmap block covers 1,024 consecutive rows of one file.
_WORDS_PER_BLOCK = 16
_ROWS_PER_BLOCK = 64 * _WORDS_PER_BLOCK

# Maximum number of blocks to broadcast: a 32 MB bitmap covering 268 million rows.
MAX_BLOCKS = 2**18


def flag_key_matches(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    known_match: Column | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's key exists in ``other_df``.

    Rows that satisfy ``known_match`` are always flagged true. That condition must not evaluate
    to null.
    """
    if _should_use_bitmap_join(df, other_df, keys):
        flagged_df = _flag_by_row_position(df, other_df, keys, flag_column, known_match)
    else:
        flagged_df = with_exists_flag(
            df.drop(ROW_POSITION_COLUMN), other_df, keys, flag_column
        )
    return (
        flagged_df
        if known_match is None
        else flagged_df.withColumn(flag_column, known_match | F.col(flag_column))
    )


def left_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, including all with a null key column."""
    if not _should_use_bitmap_join(df, other_df, keys):
        return anti_join(df.drop(ROW_POSITION_COLUMN), other_df, keys)
    return (
        _flag_by_row_position(df, other_df, keys, "_present")
        .filter(~F.col("_present"))
        .drop("_present")
    )


def _should_use_bitmap_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> bool:
    if (
        ROW_POSITION_COLUMN not in df.columns
        or is_broadcastable(df)
        or is_broadcastable(distinct_keys(other_df, keys))
    ):
        return False
    return df.count() // _ROWS_PER_BLOCK + len(df.inputFiles()) <= MAX_BLOCKS


def _flag_by_row_position(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    known_match: Column | None = None,
) -> DataFrame:
    key_aliases = {key: f"_known_{key}" for key in keys}
    lookup_df = distinct_keys(other_df, keys).withColumnsRenamed(key_aliases)
    key_condition = [F.col(key) == F.col(key_aliases[key]) for key in keys]

    # Look up each of the few hot keys once, so that their rows are excluded from the shuffle.
    hot_keys = find_hot_keys(df, keys)
    hot_lookup = lookup_df.filter(
        is_hot_key(list(key_aliases.values()), hot_keys)
    ).toArrow()
    hot_lookup = df.sparkSession.createDataFrame(hot_lookup, lookup_df.schema)

    df = df.withColumns(
        {
            "_file": F.col(ROW_POSITION_COLUMN)["file"],
            "_row": F.col(ROW_POSITION_COLUMN)["row_index"],
        }
    )
    block_start = F.col("_row") - F.col("_row") % _ROWS_PER_BLOCK
    word_index = (F.shiftright("_row", 6) % _WORDS_PER_BLOCK).cast("int")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("_row") % 64).cast("int")
    )
    words = [
        F.bit_or(F.when(word_index == i, bit_mask).otherwise(0))
        for i in range(_WORDS_PER_BLOCK)
    ]
    probe_df = df if known_match is None else df.filter(~known_match)
    bitmap_df = (
        probe_df.filter(~is_hot_key(keys, hot_keys))
        .join(lookup_df, key_condition, "left_semi")
        .groupBy(F.col("_file").alias("_block_file"), block_start.alias("_block"))
        .agg(F.array(*words).alias("_words"))
    )

    block_condition = [
        F.col("_file") == F.col("_block_file"),
        block_start == F.col("_block"),
    ]
    is_bit_set = F.zeroifnull(F.col("_words")[word_index]).bitwiseAND(bit_mask) != 0
    return (
        df.join(F.broadcast(bitmap_df), block_condition, "left")
        .join(F.broadcast(hot_lookup), key_condition, "left")
        .withColumn(flag_column, is_bit_set | F.col(key_aliases[keys[0]]).isNotNull())
        .drop(
            ROW_POSITION_COLUMN,
            "_file",
            "_row",
            *bitmap_df.columns,
            *hot_lookup.columns,
        )
    )
