"""Data quality checks on a run's input tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, TimestampType

from reknock.functions.states import is_pending
from reknock.functions.text import normalize_detail, is_blank
from reknock.functions.times import timestamp_literal, local_date, parse_day
from reknock.policy import REQUEST_KEY
from reknock.sources.workspace import Workspace


def input_column_report(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Report null, blank and distinct counts and the maximum string length per input column.

    Raises an error naming the column if a required column is missing or has the wrong type.
    """
    workspace = Workspace(spark, data_dir, **settings)
    reports = [
        profile_columns(workspace.read(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("requests", "profile_index", "dead_letters")
    ]
    return reduce(DataFrame.union, reports)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for every column with one scan and one shuffle of distinct values."""
    fields = df.schema.fields
    value_counts = (
        df.select(
            F.posexplode(F.array(*map(_to_comparable_string, fields))).alias(
                "position", "value"
            )
        )
        .groupBy("position", "value")
        .agg(F.count("*").alias("n"))
    )
    # Add a zero-count row per column so that an empty table's columns still appear in the report.
    zero_counts = df.sparkSession.range(len(fields), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    value, n = F.col("value"), F.col("n")
    is_string = F.get(
        F.lit([isinstance(f.dataType, StringType) for f in fields]), "position"
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("position")
        .agg(
            F.get(F.lit(df.columns), "position").alias("column_name"),
            F.sum(n).alias("n_rows"),
            F.sum(F.when(value.isNull(), n).otherwise(0)).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.when(is_string, F.sum(F.when(is_blank(value), n).otherwise(0))).alias(
                "n_blank"
            ),
            F.when(is_string, F.max(F.length(value))).cast("long").alias("max_length"),
        )
        .drop("position")
    )


def _to_comparable_string(field: StructField) -> Column:
    """Convert a column to strings that are equal if and only if the original values are.

    Timestamps use epoch microseconds because local time strings can be ambiguous.
    """
    column = F.col(f"`{field.name.replace('`', '``')}`")
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(column).cast("string")
    return (
        column.cast("string")
        if isinstance(field.dataType, AtomicType)
        else F.to_json(column)
    )


def validate_force_create_details(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """List the invalid fields that would block profile creation in pending force-create requests.

    ``problem`` is ``missing`` or, for a birth date, ``not_a_date`` or ``in_future``. Buddhist Era
    years are reported as ``in_future``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    today = local_date(
        timestamp_literal(workspace.clock), workspace.policy.utc_offset_hours
    )

    def flag_missing(name: str) -> Column:
        return F.when(F.col(name).isNull() | is_blank(F.col(name)), "missing")

    birth_date = parse_day(F.col("birth_date"))
    problems = {
        "first_name": flag_missing("first_name"),
        "last_name": flag_missing("last_name"),
        "birth_date": (
            flag_missing("birth_date")
            .when(birth_date.isNull(), "not_a_date")
            .when(birth_date > today, "in_future")
        ),
    }
    checks = [
        F.struct(
            F.lit(name).alias("field_name"),
            problem.alias("problem"),
            F.col(name).alias("field_value"),
        )
        for name, problem in problems.items()
    ]
    return (
        _read_pending_forced_requests(workspace)
        .select(*REQUEST_KEY, F.inline(F.array(*checks)))
        .filter(F.col("problem").isNotNull())
    )


def conflicting_person_details(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Find identifiers whose pending force-create requests have conflicting personal details.

    The resulting profile would depend on message order. The comparison ignores leading and
    trailing spaces, ASCII case and blank values.
    """
    workspace = Workspace(spark, data_dir, **settings)
    detail_cols = ("first_name", "last_name", "birth_date")
    distinct_counts = {
        f"n_{name}s": F.count_distinct(normalize_detail(F.col(name)))
        for name in detail_cols
    }
    return (
        _read_pending_forced_requests(workspace)
        .filter(F.col("iden_no").isNotNull())
        .groupBy("iden_no")
        .agg(
            F.count("*").alias("n_requests"),
            *[n.alias(name) for name, n in distinct_counts.items()],
        )
        .filter(F.greatest(*distinct_counts) > 1)
    )


def _read_pending_forced_requests(workspace: Workspace) -> DataFrame:
    return workspace.read("requests").filter(is_pending() & F.col("force_create"))
