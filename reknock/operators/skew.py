"""Skew-resistant lookup joins for data in which a few keys hold a large share of the rows.

Placeholder identifiers, null keys and duplicate rows all produce hot keys. Adaptive query execution
(AQE) does not split a skewed partition when the other side of the join comes directly from an
aggregate, as every lookup table here does. The few hot keys are therefore detected by sampling and
then salted. The sample only affects partitioning; the results are always exact.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reknock.session import get_shuffle_partitions
from reknock.sources.files import Location

# Session config: the row count at which a key is considered hot and spread across tasks.
HOT_KEY_ROWS_CONF = "spark.reknock.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000

# Any key outside the top 1,000 holds less than 0.1% of the rows and is not split.
MAX_HOT_KEYS = 1_000

# Expected number of sampled rows for a key exactly at the hot-key threshold.
_SAMPLED_ROWS = 20

# Repartition a file of 1 MB to 1 GB if that increases parallelism at least fourfold.
_REPARTITION_BYTES_RANGE = range(2**20, 2**30)
_MIN_PARALLELISM_GAIN = 4


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def repartition_single_file(df: DataFrame) -> DataFrame:
    """Repartition a single Parquet file with few row groups before expensive per-row work.

    Each row group is read by one task, so most cores would otherwise be idle. Any other table is
    split on read and is returned unchanged, without a shuffle.
    """
    files = df.inputFiles() if _estimated_bytes(df) in _REPARTITION_BYTES_RANGE else []
    if len(files) != 1 or not files[0].endswith(".parquet"):
        return df
    spark = df.sparkSession
    n_row_groups = Location(spark, unquote(files[0])).row_groups()
    leaves_cores_idle = (
        n_row_groups * _MIN_PARALLELISM_GAIN <= spark.sparkContext.defaultParallelism
    )
    return df.hint("rebalance") if leaves_cores_idle else df


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the hashes of at most ``MAX_HOT_KEYS`` hot keys, with their estimated row counts."""
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS / threshold)
    hot_keys_df = (
        df.select(F.xxhash64(*keys).alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
        .filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return {
        key_hash: int(count / fraction) for key_hash, count in hot_keys_df.collect()
    }


def is_hot_key(keys: Sequence[str], hot_key_hashes: Collection[int]) -> Column:
    """Check whether a row's key is one of those returned by ``find_hot_keys``."""
    return F.xxhash64(*keys).isin(list(hot_key_hashes))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with one or a few rows per key.

    The result has the columns of ``df`` in order, followed by the non-key columns of
    ``lookup_df``. Null keys never match. The join strategy depends on the input sizes:

    * If ``lookup_df`` is small, Spark broadcasts it and nothing is shuffled.
    * If ``df`` is small, such as a micro-batch, ``lookup_df`` is first filtered to its keys with
      a semi join, so a large lookup table is scanned but not shuffled.
    * Otherwise both sides are shuffled, and hot keys are salted across all tasks.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        origin: ``df`` before any upstream joins. Size estimation and sampling use it to avoid
            recomputing those joins. It must contain every key in ``df``.
    """
    hot_keys: Collection[int] = ()
    if not is_broadcastable(lookup_df):
        origin = df if origin is None else origin
        if is_broadcastable(origin):
            lookup_df = lookup_df.join(origin.select(*keys), list(keys), "left_semi")
        else:
            hot_keys = find_hot_keys(origin, keys)
    if not hot_keys:
        return _join_preserving_column_order(df, lookup_df, keys, how)

    # Salt by partition id. Unlike a random number, it is stable across task retries, and unlike
    # a row hash, it also spreads exact duplicates.
    n_salts = get_shuffle_partitions(df.sparkSession)
    is_hot = is_hot_key(keys, hot_keys)
    df = df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    )
    max_salt = F.when(is_hot, n_salts - 1).otherwise(0)
    lookup_df = lookup_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return _join_preserving_column_order(df, lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join_where(
    df: DataFrame, condition: Column, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left ``lookup_join`` in which only rows that satisfy ``condition`` can match.

    If the join needs a shuffle, the remaining rows bypass it at the cost of a second scan.
    """
    if is_broadcastable(lookup_df):
        return _join_preserving_column_order(df, lookup_df, keys, "left", condition)
    passthrough_df = df.filter(~condition.eqNullSafe(True))
    return lookup_join(df.filter(condition), lookup_df, keys).unionByName(
        passthrough_df, allowMissingColumns=True
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``df``, excluding those with a null, which never match."""
    return df.select(*keys).filter(_keys_not_null(keys)).distinct()


def missing_keys(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``df`` that are not in ``other_df``, excluding those with a null.

    The partition count is set explicitly. Key-only rows compress so well that AQE, which coalesces
    partitions by shuffle size, would otherwise put many millions of them in one task.
    """
    left_keys_df = df.select(*keys, F.lit(False).alias("_found"))
    all_keys_df = left_keys_df.union(other_df.select(*keys, F.lit(True))).filter(
        _keys_not_null(keys)
    )
    n_partitions = get_shuffle_partitions(df.sparkSession)

    def aggregate_found_flag(flagged_df: DataFrame, *group_columns: str) -> DataFrame:
        grouped = flagged_df.repartition(n_partitions, *group_columns).groupBy(
            *group_columns
        )
        return grouped.agg(F.bool_or("_found").alias("_found"))

    if not is_broadcastable(all_keys_df) and (
        hot_keys := find_hot_keys(all_keys_df, keys)
    ):
        salt = F.when(is_hot_key(keys, hot_keys), F.spark_partition_id()).otherwise(0)
        all_keys_df = aggregate_found_flag(
            all_keys_df.withColumn("_salt", salt), *keys, "_salt"
        )
    return (
        aggregate_found_flag(all_keys_df, *keys).filter(~F.col("_found")).select(*keys)
    )


def present_in(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    *,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose key exists in ``other_df`` (semi join). Either side may be skewed."""
    return lookup_join(
        df, distinct_keys(other_df, keys), keys, "left_semi", origin=origin
    )


def anti_join(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    *,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, including all with a null key column."""
    return lookup_join(
        df, distinct_keys(other_df, keys), keys, "left_anti", origin=origin
    )


def with_exists_flag(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    *,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's key exists in ``other_df``."""
    lookup_df = distinct_keys(other_df, keys).withColumn(flag_column, F.lit(True))
    return lookup_join(df, lookup_df, keys, origin=origin).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def with_exists_flag_where(
    df: DataFrame,
    condition: Column,
    other_df: DataFrame,
    keys: Sequence[str],
    flag_column: str,
) -> DataFrame:
    """Like ``with_exists_flag``, but rows that fail ``condition`` skip the lookup and get false."""
    lookup_df = distinct_keys(other_df, keys).withColumn(flag_column, F.lit(True))
    return lookup_join_where(df, condition, lookup_df, keys).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def _keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(and_, [F.col(key).isNotNull() for key in keys])


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _join_preserving_column_order(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *extra_conditions: Column,
) -> DataFrame:
    """Equi-join without moving the join keys to the front, as joining by column name would."""
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = [
        *(F.col(key) == F.col(key_aliases[key]) for key in keys),
        *extra_conditions,
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
