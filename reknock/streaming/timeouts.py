"""Match streaming requests to streaming profiles and detect timeouts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reknock.functions.times import HOUR, add_hours
from reknock.operators.rows import union_with_source
from reknock.operators.running import running_min
from reknock.operators.skew import present_in
from reknock.sources.batches import BatchLog
from reknock.sources.scratch import pinned
from reknock.sources.workspace import Workspace
from reknock.streaming.runner import run_stream

_TIMEOUT_CHANGES_SCHEMA = (
    "arrival_id bigint, iden_no string, deadline timestamp, is_timed_out boolean"
)


def stream_profile_timeouts(
    spark: SparkSession, data_dir: str, timeout_hours: int = 720, **settings
) -> DataFrame:
    """Return each request's wait state: ``answered`` if a matching profile arrived by its deadline.

    An unanswered request is ``open`` until event time on either feed passes its deadline, and
    ``timed_out`` afterwards. Each micro-batch writes its changes to ``timed_out_requests``:
    requests that just timed out, and timeouts cleared by a late-arriving profile.

    For a hot identifier, a stream-stream join would pair every request with every profile, and a
    state store would hold them all in one row. Instead, both feeds are written to a batch log.
    Each micro-batch reads only the earlier batches within one timeout of its own time range, and
    recomputes only the identifiers with new arrivals or expiring requests.
    """
    workspace = Workspace(spark, data_dir, **settings)

    def read_feed(name: str, id_column: str) -> DataFrame:
        return workspace.stream(name).select(
            F.col(id_column).alias("id"), "iden_no", "received_at"
        )

    feeds_df = union_with_source(
        request=read_feed("request_feed", "arrival_id"),
        profile=read_feed("index_feed", "entry_id"),
    )
    arrival_log = workspace.batch_log("feed_arrivals", feeds_df.schema)
    change_log = _get_timeout_change_log(workspace)
    batch_stats = {
        batch_id: arrival_log.batch(batch_id).summary
        for batch_id in arrival_log.numbers()
    }
    event_micros = F.unix_micros("received_at")
    timeout_micros = timeout_hours * HOUR
    has_identifier = F.col("iden_no").isNotNull()
    is_request = F.col("source") == "request"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics = {"from": F.min(event_micros), "to": F.max(event_micros)}
        batch_stats[batch_id] = current_stats = (
            arrival_log.batch(batch_id).write(batch_df, figures=metrics).summary
        )
        if not current_stats["n_rows"]:
            return
        prior_stats = {
            n: stats
            for n, stats in batch_stats.items()
            if n < batch_id and stats["n_rows"]
        }
        prev_watermark = max(
            (stats["to"] for stats in prior_stats.values()),
            default=current_stats["from"],
        )
        watermark = max(prev_watermark, current_stats["to"])
        range_start = min(prev_watermark, current_stats["from"]) - timeout_micros
        range_end = current_stats["to"] + timeout_micros
        overlapping_ids = [
            n
            for n, stats in prior_stats.items()
            if stats["to"] >= range_start and stats["from"] <= range_end
        ]

        new_df = (
            arrival_log.read([batch_id])
            .filter(has_identifier)
            .withColumn("is_fresh", F.lit(True))
        )
        history_df = arrival_log.read(overlapping_ids).filter(
            event_micros.between(range_start, range_end)
        )
        expiring_df = history_df.filter(
            is_request
            & event_micros.between(
                prev_watermark - timeout_micros, watermark - timeout_micros
            )
        )
        affected_df = present_in(
            history_df,
            union_with_source(fresh=new_df, expiring=expiring_df),
            ["iden_no"],
        )
        with pinned(
            new_df.union(affected_df.withColumn("is_fresh", F.lit(False)))
        ) as arrivals_df:
            changes_df = _compute_timeout_changes(
                arrivals_df, timeout_hours, prev_watermark, watermark
            )
            # Exclude later requests: this batch cannot affect them, and not all their profiles were read.
            changes_df = changes_df.filter(event_micros <= current_stats["to"])
            change_log.batch(batch_id).write(
                changes_df.select(*change_log.schema.names)
            )

    run_stream(workspace, "profile_timeouts", feeds_df, process_batch)
    final_watermark = max(
        (stats["to"] for stats in batch_stats.values() if stats["n_rows"]), default=None
    )
    wait_state = (
        F.when(F.col("answered_at").isNotNull(), "answered")
        .when(F.unix_micros("deadline") < final_watermark, "timed_out")
        .otherwise("open")
    )
    matched_df = with_first_profile_by_deadline(
        arrival_log.read().filter(has_identifier), timeout_hours, "answered_at"
    )
    return matched_df.filter(is_request).select(
        F.col("id").alias("arrival_id"),
        "iden_no",
        "answered_at",
        wait_state.alias("wait_state"),
    )


def timed_out_requests(workspace: Workspace) -> DataFrame:
    """Return the requests that are timed out as of the latest micro-batch, with their deadlines."""
    return (
        _get_timeout_change_log(workspace)
        .read()
        .filter("is_timed_out")
        .drop("is_timed_out")
    )


def with_first_profile_by_deadline(
    arrivals_df: DataFrame,
    timeout_hours: int,
    output_column: str,
    counts: Column | bool = True,
) -> DataFrame:
    """Add each request's ``deadline`` and the arrival time of the next profile by that deadline.

    The arrival time goes in ``output_column``. Only profiles that satisfy ``counts`` are eligible.

    In descending time order, the running minimum of profile times is the next profile to arrive.
    This needs a single sort, with profiles first on ties, and avoids joining requests to profiles.
    """
    is_request = F.col("source") == "request"
    sortable_df = arrivals_df.withColumns(
        {
            "ago": -F.unix_micros("received_at"),
            "is_request": is_request.cast("int"),
            "deadline": add_hours(F.col("received_at"), timeout_hours),
        }
    )
    profile_at = F.when(~is_request & counts, F.col("received_at"))
    next_profile_df = running_min(
        sortable_df, ["iden_no"], ["ago", "is_request", "id"], profile_at, output_column
    )
    return next_profile_df.withColumn(
        output_column,
        F.when(F.col(output_column) <= F.col("deadline"), F.col(output_column)),
    )


def _get_timeout_change_log(workspace: Workspace) -> BatchLog:
    return workspace.batch_log(
        "timed_out_requests",
        StructType.fromDDL(_TIMEOUT_CHANGES_SCHEMA),
        key=["arrival_id"],
    )


def _compute_timeout_changes(
    arrivals_df: DataFrame, timeout_hours: int, prev_watermark: int, watermark: int
) -> DataFrame:
    """Return the requests that the new arrivals cause to time out or to be cleared."""
    is_existing = ~F.col("is_fresh")
    deadline = F.unix_micros("deadline")
    matched_df = with_first_profile_by_deadline(arrivals_df, timeout_hours, "answer")
    matched_df = with_first_profile_by_deadline(
        matched_df, timeout_hours, "old_answer", counts=is_existing
    )
    was_timed_out = (
        is_existing & F.col("old_answer").isNull() & (deadline < prev_watermark)
    )
    return (
        matched_df.withColumn(
            "is_timed_out", F.col("answer").isNull() & (deadline < watermark)
        )
        .filter(
            (F.col("source") == "request") & (F.col("is_timed_out") != was_timed_out)
        )
        .withColumnRenamed("id", "arrival_id")
    )
