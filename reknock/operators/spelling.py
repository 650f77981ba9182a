"""Typo-tolerant matching and parsing of identifiers, names and dates.

These functions build their output through intermediate columns. In a single expression, Spark
would evaluate shared subexpressions repeatedly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reknock.functions.times import parse_day

# Thai forms use Buddhist era years, which are well above any Gregorian birth year.
_BUDDHIST_ERA_OFFSET = 543
_BUDDHIST_YEAR_PATTERN = r"\A2[4-9]\d\d-"

_DAY_FIRST_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4})\z"

# Maximum length of the variants built and hashed natively in Spark, where the cost is quadratic.
_SHORT_FORM = 32

# Base of the polynomial hash. Any large odd number works.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def with_deletion_hashes(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Explode the hashes of ``input_col`` and its single-deletion variants into ``output_col``.

    Strings that differ by one inserted, deleted or substituted code point always share a hash.
    The cost is linear in the string length. A null string produces no rows.
    """
    text, length = F.col("_text"), F.length("_text")

    def hash_without(position: Column) -> Column:
        return F.xxhash64(
            F.concat(
                F.substr(text, F.lit(1), position - 1), F.substr(text, position + 1)
            )
        )

    # The hash of the full string is first in short_hashes and last in long_hashes.
    short_hashes = F.array_distinct(
        F.transform(F.sequence(F.lit(0), length), hash_without)
    )
    long_hashes = F.arrow_udf(_compute_deletion_hashes, "array<bigint>")(
        F.when(length > _SHORT_FORM, text)
    )
    boundary_hashes = F.concat(
        F.slice(long_hashes, -1, 1), F.slice(short_hashes, 2, _SHORT_FORM + 1)
    )
    hashes = F.when(length <= _SHORT_FORM, short_hashes).when(
        length == _SHORT_FORM + 1, boundary_hashes
    )
    return (
        df.withColumn("_text", F.make_valid_utf8(input_col))
        .withColumn(output_col, F.explode(hashes.otherwise(long_hashes)))
        .drop("_text")
    )


def _compute_deletion_hashes(texts: pa.Array) -> pa.Array:
    """Compute each deletion variant's polynomial hash by combining its prefix and suffix hashes."""
    strings = texts.fill_null("").to_pylist()
    # Code points are shifted by 1 so that 0 can terminate each string. Deleting the terminator
    # yields the full string.
    lengths = np.array([len(text) + 1 for text in strings])
    ends = lengths.cumsum()
    codes = (
        np.frombuffer("\0".join([*strings, ""]).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        + 1
    )
    codes[ends - 1] = 0

    text_idx = np.repeat(np.arange(len(texts)), lengths)
    starts = (ends - lengths)[text_idx]
    terms = (
        codes
        * np.full(lengths.max(), _HASH_BASE).cumprod()[np.arange(len(codes)) - starts]
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), terms.cumsum()])
    hashes = (prefix_sums[:-1] - prefix_sums[starts]) * _HASH_BASE + (
        prefix_sums[ends[text_idx]] - prefix_sums[1:]
    )

    # Deleting any of several consecutive equal characters gives the same variant, so only the
    # last one is deleted.
    is_distinct = (codes == 0) | (codes != np.roll(codes, -1))
    offsets = np.append(0, is_distinct.cumsum()[ends - 1])
    distinct_hashes = hashes[is_distinct].view(np.int64)
    return pa.ListArray.from_arrays(offsets, distinct_hashes, mask=texts.is_null())


def with_parsed_birth_date(df: DataFrame, output_col: str) -> DataFrame:
    """Parse ``birth_date`` into the date column ``output_col``, which is null for invalid dates.

    Handles padding, a time component, the ``dd/MM/yyyy`` format and Buddhist era years.
    """
    date_str = F.col("_day")
    year_first = F.regexp_replace(date_str, _DAY_FIRST_PATTERN, "$3-$2-$1")
    gregorian_year = F.substring(date_str, 1, 4).cast("int") - _BUDDHIST_ERA_OFFSET
    gregorian_date = F.overlay(date_str, gregorian_year.cast("string"), 1)
    return (
        df.withColumn("_day", F.substring_index(F.trim("birth_date"), "T", 1))
        .withColumn(
            "_day", F.when(date_str.contains("/"), year_first).otherwise(date_str)
        )
        .withColumn(
            "_day",
            F.when(date_str.rlike(_BUDDHIST_YEAR_PATTERN), gregorian_date).otherwise(
                date_str
            ),
        )
        .withColumn(output_col, parse_day(date_str))
        .drop("_day")
    )
