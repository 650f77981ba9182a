"""Small row-level transformations that leave other columns, even unknown ones, in place."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reknock.policy import PENDING
from reknock.schemas import REQUEST_CONTENT_COLUMNS


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Apply a SQL-style ``UPDATE ... SET ... WHERE``, evaluated against the original row."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def union_with_source(**dfs_by_source: DataFrame) -> DataFrame:
    """Union the DataFrames by name, with each one's keyword in ``source`` and missing columns null.

    Grouping the union compares tables in a single shuffle. Unlike an outer join, it benefits from
    partial aggregation, so hot keys do not cause skew.
    """
    tagged_dfs = [
        df.withColumn("source", F.lit(name)) for name, df in dfs_by_source.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def initial_queue_state(enqueued_at: Column) -> dict[str, Column]:
    """Return the state columns of a request enqueued at ``enqueued_at`` with no retries used."""
    return {
        "profile_status": F.lit(PENDING),
        "retry_count": F.lit(0).cast("long"),
        "updated_at": enqueued_at,
    }


def arrivals_to_requests(arrivals_df: DataFrame) -> DataFrame:
    """Convert request feed rows to new requests, with ``updated_at`` set to ``received_at``."""
    state_columns = [
        value.alias(name)
        for name, value in initial_queue_state(F.col("received_at")).items()
    ]
    return arrivals_df.select(*REQUEST_CONTENT_COLUMNS, "created_at", *state_columns)
