"""Streaming jobs that monitor the send log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from reknock.functions.states import has_key
from reknock.functions.times import MINUTE, SECOND, floor_div
from reknock.policy import REQUEST_KEY
from reknock.sources.workspace import Workspace
from reknock.streaming.runner import materialize_stream


def stream_send_failure_rate(
    spark: SparkSession, data_dir: str, alert_above: float = 0.25, **settings
) -> DataFrame:
    """Maintain ``send_windows``: the send failure rate per 60-second window, sliding by 30 seconds.

    State is one row per non-empty window, so it grows with the time spent sending rather than
    with the number of sends.
    """
    workspace = Workspace(spark, data_dir, **settings)
    failure_rate = F.col("n_failed") / F.col("n_attempts")
    window_stats = (
        workspace.stream("send_log")
        .groupBy(F.window("attempted_at", "60 seconds", "30 seconds"))
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(~F.col("delivered")).alias("n_failed"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "n_attempts",
            "n_failed",
            failure_rate.alias("failure_rate"),
            "max_latency_ms",
            (failure_rate > alert_above).alias("alert"),
        )
    )
    return materialize_stream(
        workspace, "send_windows", window_stats, key=["window_start"]
    )


def stream_run_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 10, **settings
) -> DataFrame:
    """Sessionize the send log into runs, splitting on gaps longer than ``gap_minutes``.

    There is no grouping key, so a session window would process all sends in a single task. Sends
    in the same gap-length time slot always belong to the same run, so the stream pre-aggregates to
    one row per slot in ``send_slots``. Only those rows, at most 144 per day by default, are
    sessionized. ``limit_share`` is the fraction of its time limit that a run used.
    """
    workspace = Workspace(spark, data_dir, **settings)
    gap_micros = gap_minutes * MINUTE
    slot_stats = (
        workspace.stream("send_log")
        .groupBy(floor_div(F.unix_micros("attempted_at"), gap_micros).alias("slot"))
        .agg(
            F.min("attempted_at").alias("first_at"),
            F.max("attempted_at").alias("last_at"),
            F.count("*").alias("n_attempts"),
            F.count_if(~F.col("delivered")).alias("n_failed"),
        )
    )
    slots_df = materialize_stream(workspace, "send_slots", slot_stats, key=["slot"])

    slot_window = Window.orderBy("slot")
    first_micros = F.unix_micros("first_at")
    last_micros = F.unix_micros("last_at")
    return (
        slots_df.withColumn(
            "after_pause",
            first_micros - F.lag(last_micros).over(slot_window) > gap_micros,
        )
        .withColumn("run_no", F.count_if("after_pause").over(slot_window))
        .groupBy("run_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_attempts").alias("n_attempts"),
            F.sum("n_failed").alias("n_failed"),
        )
        .withColumn(
            "limit_share",
            (last_micros - first_micros) / SECOND / workspace.policy.run_limit_seconds,
        )
        .drop("run_no")
    )


def stream_retry_budget(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Maintain ``spent_requests``: requests whose logged sends reach or exceed the retry limit.

    State is one fixed-size row per request, holding its counts and its earliest ``max_retries``
    send times, since late data can still change ``spent_at``. Each task partially aggregates its
    sends first, and a batch updates only the requests that it contains.
    """
    workspace = Workspace(spark, data_dir, **settings)
    max_retries = workspace.policy.max_retries
    # Spark's bounded-heap top-k aggregate, not yet exposed in the public SQL functions.
    earliest_attempts = InternalFunction.collect_top_k(
        F.col("attempted_at"), max_retries, reverse=True
    )
    exhausted_df = (
        workspace.stream("send_log")
        .filter(has_key())
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if("delivered").alias("n_delivered"),
            F.array_max(earliest_attempts).alias("spent_at"),
            F.max("attempted_at").alias("last_at"),
        )
        .filter(F.col("n_attempts") >= max_retries)
    )
    return materialize_stream(
        workspace, "spent_requests", exhausted_df, key=REQUEST_KEY
    )
