"""Compute exact medians for groups that are too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reknock.functions.times import floor_div
from reknock.operators.running import running_sum
from reknock.operators.skew import lookup_join
from reknock.sources.scratch import materialize


def exact_medians(
    df: DataFrame, group_column: str, value_column: str, bin_width: int
) -> DataFrame:
    """Return each ``group_column`` with the ``median`` of its non-null integer ``value_column``.

    Spark's built-in median collects all of a group's values in one task. This function builds a
    histogram to find the bins that contain the median, then ranks only the values in those bins.
    Choose ``bin_width`` so that a group's bins fit in one window partition, for example one day
    for timestamps.
    """
    binned_df = df.filter(F.col(value_column).isNotNull()).select(
        group_column,
        value_column,
        floor_div(F.col(value_column), bin_width).alias("bin"),
    )
    group_window = Window.partitionBy(group_column)
    median_bins_df = (
        binned_df.groupBy(group_column, "bin")
        .agg(F.count("*").alias("n"))
        .withColumn("rank", F.sum("n").over(group_window.orderBy("bin")))
        .withColumn("total", F.sum("n").over(group_window))
        .filter(_contains_median_rank())
        .select(
            group_column,
            "bin",
            "total",
            (F.col("rank") - F.col("n")).alias("below_bin"),
        )
    )
    candidates_df = materialize(
        lookup_join(
            binned_df, materialize(median_bins_df), [group_column, "bin"], "inner"
        )
        .groupBy(group_column, "bin", "total", "below_bin", value_column)
        .agg(F.count("*").alias("n"))
    )
    return (
        running_sum(
            candidates_df, [group_column, "bin"], [value_column], F.col("n"), "rank"
        )
        .withColumn("rank", F.col("rank") + F.col("below_bin"))
        .filter(_contains_median_rank())
        .groupBy(group_column)
        .agg(F.avg(value_column).alias("median"))
    )


def _contains_median_rank() -> Column:
    """Check whether the ``n`` ranks ending at ``rank`` include a median rank of ``total`` values."""
    rank, total = F.col("rank"), F.col("total")
    return (2 * rank >= total) & (2 * (rank - F.col("n")) <= total)
