"""Gap filling, so that reports include days and months with no activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(periods: DataFrame, period_column: str) -> DataFrame:
    """Add a row of nulls for each missing period between the first and the last.

    ``periods`` must have one row per value of ``period_column``, a day or month index. The
    unpartitioned window is therefore bounded by the date range, not by the source table size.
    """
    span_end = F.coalesce(
        F.lead(period_column).over(Window.orderBy(period_column)) - 1,
        F.col(period_column),
    )
    is_original_row = F.col("_period") == F.col(period_column)
    value_columns = [
        F.when(is_original_row, F.col(name)).alias(name)
        for name in periods.drop(period_column).columns
    ]
    return (
        periods.withColumn("_span", F.sequence(period_column, span_end))
        .withColumn("_period", F.explode("_span"))
        .select(F.col("_period").alias(period_column), *value_columns)
    )
