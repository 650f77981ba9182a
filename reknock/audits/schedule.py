"""Audits of run triggers and feed arrival times against the monthly schedule."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    at_local_hour,
    local_date,
    local_month,
    format_month,
)
from reknock.operators.calendar import fill_gaps
from reknock.operators.rows import union_with_source
from reknock.operators.triggers import with_trigger_acceptance
from reknock.policy import Policy
from reknock.sources.workspace import Workspace

_FEEDS = ("request_feed", "index_feed")


def trigger_schedule_audit(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Check that a run was triggered exactly ``once`` in each local month.

    Months with no triggers are included. A ``missed`` run delays every retry by a month, and a
    ``repeated`` run consumes a retry early.
    """
    workspace = Workspace(spark, data_dir, **settings)
    policy = workspace.policy
    received_date = local_date(F.col("received_at"), policy.utc_offset_hours)
    monthly_triggers = (
        with_trigger_acceptance(workspace.read("run_triggers"), policy)
        .groupBy(_month_number(received_date).alias("month_no"))
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if("accepted").alias("n_accepted"),
            F.min(F.when(F.col("accepted"), F.col("received_at"))).alias(
                "first_accepted_at"
            ),
        )
    )
    run_day = F.add_months(F.date_from_unix_date(F.lit(policy.run_day - 1)), "month_no")
    n_accepted = F.zeroifnull("n_accepted")
    verdict = (
        F.when(n_accepted == 0, "missed")
        .when(n_accepted == 1, "once")
        .otherwise("repeated")
    )
    return fill_gaps(monthly_triggers, "month_no").select(
        format_month(run_day).alias("run_month"),
        at_local_hour(run_day, policy.run_hour, policy.utc_offset_hours).alias(
            "scheduled_at"
        ),
        F.zeroifnull("n_calls").alias("n_calls"),
        n_accepted.alias("n_accepted"),
        "first_accepted_at",
        verdict.alias("verdict"),
    )


def feed_lag_report(
    spark: SparkSession, data_dir: str, late_minutes: int = 60, **settings
) -> DataFrame:
    """Report the lag between row creation and arrival, by feed and local month.

    ``n_late`` counts rows with a lag over ``late_minutes``. ``n_missed_run`` counts rows in flight
    at a scheduled run time: such requests wait an extra month, and such profiles are requested
    again.
    """
    workspace = Workspace(spark, data_dir, **settings)
    policy = workspace.policy
    created_at = F.col("created_at")
    received_at = F.col("received_at")
    feeds = {
        name: workspace.read(name).select(created_at, received_at) for name in _FEEDS
    }
    month = local_month(received_at, policy.utc_offset_hours)
    lag_micros = F.unix_micros(received_at) - F.unix_micros(created_at)
    missed_run = _last_scheduled_run_month(
        created_at, policy
    ) < _last_scheduled_run_month(received_at, policy)
    return (
        union_with_source(**feeds)
        .groupBy(F.col("source").alias("feed"), month.alias("arrival_month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(created_at.isNull()).alias("n_undated"),
            F.count_if(lag_micros > late_minutes * MINUTE).alias("n_late"),
            F.count_if(missed_run).alias("n_missed_run"),
            (F.max(lag_micros) / SECOND).alias("max_lag_seconds"),
        )
    )


def _last_scheduled_run_month(timestamp: Column, policy: Policy) -> Column:
    """Return the month number of the last run scheduled strictly before ``timestamp``."""
    run_offset_micros = (policy.run_day - 1) * DAY + policy.run_hour * HOUR
    shifted_timestamp = F.timestamp_micros(
        F.unix_micros(timestamp) - run_offset_micros - 1
    )
    return _month_number(local_date(shifted_timestamp, policy.utc_offset_hours))


def _month_number(day: Column) -> Column:
    return (F.year(day) - 1970) * 12 + F.month(day) - 1
