"""Reports on how long identifiers wait for a profile.

Both reports first aggregate the identifiers to daily counts, so their window functions run over
one row per day regardless of table size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reknock.functions.times import (
    DAY,
    floor_div,
    timestamp_literal,
    local_date,
    local_month,
)
from reknock.operators.calendar import fill_gaps
from reknock.operators.resolve import get_profile_times
from reknock.sources.workspace import Workspace


def compute_wait_intervals(requests: DataFrame, profile_index: DataFrame) -> DataFrame:
    """Return each queued identifier with its earliest ``queued_at`` and nullable ``profile_at``."""
    return (
        requests.filter(F.col("iden_no").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("iden_no")
        .agg(F.min("created_at").alias("queued_at"))
        .join(get_profile_times(profile_index), "iden_no", "left")
    )


def daily_waiting_identifiers(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Count the identifiers that start waiting, get a profile and are still waiting per local day.

    If a profile predates the identifier's first request, the wait opens and closes on the same day.
    """
    workspace = Workspace(spark, data_dir, **settings)

    def to_epoch_day(timestamp_column: str) -> Column:
        return F.unix_date(
            local_date(F.col(timestamp_column), workspace.policy.utc_offset_hours)
        )

    open_day = to_epoch_day("queued_at")
    close_day = F.when(
        F.col("profile_at").isNotNull(),
        F.greatest(open_day, to_epoch_day("profile_at")),
    )
    daily_counts = (
        compute_wait_intervals(
            workspace.read("requests"), workspace.read("profile_index")
        )
        .select(
            F.posexplode(F.array(open_day, close_day)).alias("is_closing", "day_no")
        )
        .filter(F.col("day_no").isNotNull())
        .groupBy("day_no")
        .agg(
            F.sum(1 - F.col("is_closing")).alias("opened"),
            F.sum("is_closing").alias("closed"),
        )
    )
    n_opened = F.zeroifnull("opened")
    n_closed = F.zeroifnull("closed")
    return fill_gaps(daily_counts, "day_no").select(
        F.date_from_unix_date("day_no").alias("report_day"),
        n_opened.alias("n_opened"),
        n_closed.alias("n_closed"),
        F.sum(n_opened - n_closed).over(Window.orderBy("day_no")).alias("n_waiting"),
    )


def time_to_profile_curve(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Estimate per monthly cohort the share of identifiers still without a profile after each day.

    Uses the Kaplan-Meier estimator. An identifier still waiting at the workspace clock time is
    right-censored: it counts as at risk only for the days it has waited so far.
    """
    workspace = Workspace(spark, data_dir, **settings)
    now = timestamp_literal(workspace.clock)
    created_by_now = F.col("created_at") <= now
    wait_micros = F.unix_micros(F.coalesce("profile_at", now)) - F.unix_micros(
        "queued_at"
    )
    daily_counts = (
        compute_wait_intervals(
            workspace.read("requests").filter(created_by_now),
            workspace.read("profile_index").filter(created_by_now),
        )
        .groupBy(
            local_month(F.col("queued_at"), workspace.policy.utc_offset_hours).alias(
                "cohort"
            ),
            F.greatest(floor_div(wait_micros, DAY), F.lit(0)).alias("wait_days"),
        )
        .agg(F.count("*").alias("n_ending"), F.count("profile_at").alias("n_served"))
    )
    survival_window = Window.partitionBy("cohort").orderBy("wait_days")
    at_risk_window = Window.partitionBy("cohort").orderBy(F.desc("wait_days"))
    daily_survival_rate = 1 - F.col("n_served") / F.col("n_at_risk")
    return (
        daily_counts.withColumn("n_at_risk", F.sum("n_ending").over(at_risk_window))
        .withColumn(
            "still_waiting", F.product(daily_survival_rate).over(survival_window)
        )
        .filter(F.col("n_served") > 0)
        .select("cohort", "wait_days", "n_at_risk", "n_served", "still_waiting")
    )
