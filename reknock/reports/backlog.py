"""Reports on backlog size, progress per upstream call and expected dead letters."""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.states import is_pending, is_successful
from reknock.functions.times import DAY, to_micros
from reknock.operators.medians import exact_medians
from reknock.operators.resolve import flag_profiles, is_resolved, select_unresolved
from reknock.operators.skew import with_exists_flag
from reknock.policy import FAILED, REQUEST_KEY
from reknock.sources.scratch import materialize
from reknock.sources.workspace import Workspace

_ROLLUP_COLUMNS = ("iden_type", "iden_subtype", "retry_count")


def backlog_rollup(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Roll up the unresolved backlog and its exact median age by type, subtype and retry count.

    ``depth`` is the number of those columns that a row is grouped by, with 0 for the grand total.
    It distinguishes a subtotal from a group whose key is null in the data.
    """
    workspace = Workspace(spark, data_dir, **settings)
    age = to_micros(workspace.clock) - F.unix_micros("created_at")
    backlog = materialize(
        select_unresolved(
            workspace.read("requests").filter(is_pending()),
            workspace.read("profile_index"),
        ).select(*_ROLLUP_COLUMNS, "iden_no", "force_create", age.alias("age"))
    )
    depths = range(len(_ROLLUP_COLUMNS) + 1)
    exploded = backlog.withColumn(
        "group", F.explode(F.array(*map(_rollup_group, depths)))
    )
    counts = exploded.groupBy("group").agg(
        F.count("*").alias("n_requests"),
        F.count_if("force_create").alias("n_forced"),
        F.count_distinct("iden_no").alias("n_identifiers"),
    )
    return counts.join(
        exact_medians(exploded, "group", "age", DAY), "group", "left"
    ).select(
        "group.*",
        "n_requests",
        "n_forced",
        "n_identifiers",
        (F.col("median") / DAY).alias("median_age_days"),
    )


def _rollup_group(depth: int) -> Column:
    group_columns = [
        F.when(F.lit(level < depth), F.col(name)).alias(name)
        for level, name in enumerate(_ROLLUP_COLUMNS)
    ]
    return F.struct(F.lit(depth).alias("depth"), *group_columns)


def correlation_progress(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count the done, failed and open requests for each upstream call's correlation ID.

    A request is done as soon as it has a profile, even if no run has updated its status yet.
    """
    workspace = Workspace(spark, data_dir, **settings)
    requests = workspace.read("requests").filter(F.col("x_correlation_id").isNotNull())
    not_successful = requests.filter(~is_successful())
    flagged = flag_profiles(not_successful, workspace.read("profile_index"))
    flagged = with_exists_flag(
        flagged,
        workspace.read("dead_letters"),
        REQUEST_KEY,
        "_recorded",
        origin=not_successful,
    )
    all_requests = flagged.unionByName(
        requests.filter(is_successful()), allowMissingColumns=True
    )
    is_done = is_successful() | is_resolved()
    is_failed = F.col("profile_status").eqNullSafe(FAILED) | F.col("_recorded")
    return all_requests.groupBy("x_correlation_id").agg(
        F.count("*").alias("n_requests"),
        F.count_if(is_done).alias("n_done"),
        F.count_if(~is_done & is_failed).alias("n_failed"),
        F.count_if(~is_done & ~is_failed).alias("n_open"),
        F.min("created_at").alias("first_created_at"),
    )


def forecast_dead_letters(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Forecast how many pending requests will exhaust their retries in each upcoming run.

    Success rates are estimated from the queue itself: of the requests that reached attempt k,
    those that are done with a retry count of k succeeded on that attempt. A pending request is
    exhausted if all its remaining attempts fail. ``runs_ahead`` is 0 for the next run.
    """
    workspace = Workspace(spark, data_dir, **settings)
    max_retries = workspace.policy.max_retries
    retry_count = F.col("retry_count")
    requests = workspace.read("requests").filter(retry_count.between(0, max_retries))
    is_done = is_successful() | is_resolved()

    def failure_rate(attempt: int) -> Column:
        success_rate = F.try_divide(
            F.count_if(is_done & (retry_count == attempt)),
            F.count_if(retry_count >= attempt),
        )
        return 1 - F.zeroifnull(success_rate)

    def build_forecast(retries_used: int) -> Column:
        n_pending = F.count_if(is_pending() & ~is_done & (retry_count == retries_used))
        failure_rates = map(failure_rate, range(retries_used + 1, max_retries + 1))
        return F.struct(
            F.lit(max_retries - retries_used).alias("runs_ahead"),
            n_pending.alias("n_pending"),
            reduce(mul, failure_rates, n_pending.cast("double")).alias(
                "expected_exhausted"
            ),
        )

    return (
        flag_profiles(requests, workspace.read("profile_index"))
        .agg(
            F.array(*map(build_forecast, range(max_retries, -1, -1))).alias("outlooks")
        )
        .select(F.inline("outlooks"))
    )
