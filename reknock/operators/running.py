"""Running counts, sums and minimums per key, without sorting a hot key in a single task.

A window function sends all rows of a key to one task. Here the rows of hot keys are first
range-partitioned into slices, using sampled boundaries. The window is evaluated per slice, and the
result is combined with the aggregate of the key's preceding slices. If there are no hot keys, a
single regular window is used.

In all functions, ``order_by`` must name non-null integer or timestamp columns. Rows that tie on
all of them stay in the same slice. With hot keys the input is read more than once, so materialize
it first if it is expensive or nondeterministic.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reknock.operators.skew import find_hot_keys, is_hot_key
from reknock.session import get_shuffle_partitions

_MAX_SLICES = 8_192
_SLICES_PER_TASK = 4
_SAMPLED_ROWS_PER_SLICE = 8


def running_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column`` with the 1-based row number within each key."""
    return running_sum(df, keys, order_by, F.lit(1), output_column)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the inclusive running sum per key of a non-null ``value``."""
    return _running_aggregate(
        df,
        keys,
        order_by,
        value,
        output_column,
        F.sum,
        lambda slice_sum, offset: slice_sum + F.zeroifnull(offset),
    )


def running_min(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the inclusive running minimum per key, ignoring nulls."""
    return _running_aggregate(df, keys, order_by, value, output_column, F.min, F.least)


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    running_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.withColumn(
            output_column, aggregate(value).over(running_window.partitionBy(*keys))
        )

    # Struct equality treats null fields as equal, so the join below also matches null keys.
    slice_no = F.when(
        is_hot_key(keys, hot_keys), _slice_number(df, keys, order_by, hot_keys)
    ).otherwise(0)
    sliced_df = df.withColumn(
        "_slice", F.struct(F.struct(*keys).alias("key"), slice_no.alias("no"))
    )
    preceding_slices_window = (
        Window.partitionBy("_slice.key")
        .orderBy("_slice.no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates_df = (
        sliced_df.filter(is_hot_key(keys, hot_keys))
        .groupBy("_slice")
        .agg(aggregate(value).alias("total"))
        .select(
            "_slice",
            aggregate(F.col("total")).over(preceding_slices_window).alias("_carried"),
        )
    )
    # All hot keys share one list of boundaries, so at most MAX_HOT_KEYS + _MAX_SLICES rows are
    # broadcast.
    return (
        sliced_df.withColumn(
            output_column, aggregate(value).over(running_window.partitionBy("_slice"))
        )
        .join(F.broadcast(prefix_aggregates_df), "_slice", "left")
        .withColumn(output_column, combine(F.col(output_column), F.col("_carried")))
        .drop("_slice", "_carried")
    )


def _slice_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_keys: Mapping[int, int],
) -> Column:
    """Assign hot-key rows to ranges of roughly equal size, sorted by key hash and ``order_by``."""
    dtypes = dict(df.dtypes)
    sort_key = F.array(
        F.xxhash64(*keys),
        *[
            F.unix_micros(c) if dtypes[c] == "timestamp" else F.col(c).cast("long")
            for c in order_by
        ],
    )
    n_slices = min(
        _MAX_SLICES, _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    sample_size = n_slices * _SAMPLED_ROWS_PER_SLICE
    sample_df = (
        df.filter(is_hot_key(keys, hot_keys))
        .select(sort_key)
        .sample(min(1.0, sample_size / sum(hot_keys.values())), seed=0)
        .limit(2 * sample_size)
    )
    sampled_keys = sorted(sampled_key for (sampled_key,) in sample_df.collect())
    stride = len(sampled_keys) // n_slices + 1
    return _bisect_right(sampled_keys[stride::stride], sort_key)


def _bisect_right(boundaries: list[list[int]], sort_key: Column) -> Column:
    """Count the sorted ``boundaries`` that are at most ``sort_key``, using binary search."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    steps = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance_index)
