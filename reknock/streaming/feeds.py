"""Streaming jobs that update the queue from the request and index feeds between runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.states import key_rejection_reason
from reknock.operators.resolve import HAS_PROFILE, flag_profiles, resolve_on_arrival
from reknock.operators.rows import arrivals_to_requests, union_with_source
from reknock.operators.skew import with_exists_flag, lookup_join
from reknock.plans.arrivals import (
    read_batch_loaded_arrival_ids,
    get_routed_arrivals_log,
)
from reknock.policy import REQUEST_KEY
from reknock.session import run_concurrently
from reknock.sources.scratch import pinned
from reknock.sources.workspace import Workspace
from reknock.streaming.runner import commit_state, run_stream

log = logging.getLogger(__name__)

_ROUTE_PREFIX = "route-"


def stream_route_new_requests(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Validate incoming requests, enqueue the new ones, and return the route of every arrival.

    Per-key arrival counts are kept in Spark's state store, so a batch never reads the rows that
    earlier batches wrote. Routing decisions are persisted to ``routed_requests`` first, and the
    queue and quarantine are populated from there. Out-of-order files are routed in the order they
    arrive, with a warning.
    """
    workspace = Workspace(spark, data_dir, **settings)
    feed = workspace.stream("request_feed")
    routed_log = get_routed_arrivals_log(workspace)
    key_counts = (
        feed.filter(key_rejection_reason().isNull())
        .groupBy(*REQUEST_KEY)
        .agg(F.count("*").alias("n_seen"))
    )
    quarantine_schema = feed.withColumn("reason", key_rejection_reason()).schema
    quarantine = workspace.batch_log("quarantine/arrivals", quarantine_schema)
    route = F.col("route")
    source = F.col("source")
    received_micros = F.unix_micros("received_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_workspace = workspace.reopened()
        with pinned(batch_df) as combined_df:
            routes_df = route_arrivals(
                combined_df.filter(source == "feed").select(feed.columns),
                seen=combined_df.filter(source == "seen").select(key_counts.columns),
                requests=batch_workspace.queue.read(without=(_ROUTE_PREFIX,)),
                profile_index=batch_workspace.read("profile_index"),
                loaded=read_batch_loaded_arrival_ids(batch_workspace),
            )
            time_range = {"from": F.min(received_micros), "to": F.max(received_micros)}
            output = routed_log.batch(batch_id).write(routes_df, figures=time_range)
        prev_output = routed_log.batch(batch_id - 1)
        if (
            output.summary["n_rows"]
            and prev_output.exists()
            and prev_output.summary["n_rows"]
        ):
            if output.summary["from"] < prev_output.summary["to"]:
                log.warning(
                    "batch %d has requests that are older than routed ones", batch_id
                )

        routed_df = output.read()
        label = f"{_ROUTE_PREFIX}{batch_id}"
        invalid_df = (
            routed_df.filter(route == "invalid")
            .drop("route")
            .withColumn("reason", key_rejection_reason())
        )
        run_concurrently(
            spark,
            lambda: quarantine.batch(batch_id).write(invalid_df),
            lambda: workspace.queue.append(
                arrivals_to_requests(routed_df.filter(route == "new")), label
            ),
        )

    run_stream(
        workspace,
        "route_requests",
        union_with_source(feed=feed, seen=key_counts),
        process_batch,
        "update",
    )
    return routed_log.read().select("arrival_id", *REQUEST_KEY, "route")


def route_arrivals(
    arrivals: DataFrame,
    seen: DataFrame,
    requests: DataFrame,
    profile_index: DataFrame,
    loaded: DataFrame,
) -> DataFrame:
    """Add ``route``: ``invalid``, ``has_profile``, ``already_queued``, ``repeat`` or ``new``.

    ``seen`` holds the cumulative arrival count per key as ``n_seen``, including this batch.
    ``loaded`` holds the ``arrival_id`` of each row that another job has already enqueued.
    """
    sort_key = F.struct("received_at", "arrival_id")
    combined_df = union_with_source(
        seen=seen, batch=arrivals.select(*REQUEST_KEY, sort_key.alias("turn"))
    )
    is_new_key = F.max("n_seen") == F.count("turn")
    first_arrivals = combined_df.groupBy(*REQUEST_KEY).agg(
        F.when(is_new_key, F.min("turn")).alias("_first_turn")
    )

    flagged_df = flag_profiles(arrivals, profile_index)
    flagged_df = with_exists_flag(
        flagged_df, loaded, ["arrival_id"], "_is_loaded", origin=arrivals
    )
    flagged_df = with_exists_flag(
        flagged_df, requests, REQUEST_KEY, "_is_queued", origin=arrivals
    )
    flagged_df = lookup_join(flagged_df, first_arrivals, REQUEST_KEY, origin=arrivals)
    route = (
        F.when(key_rejection_reason().isNotNull(), "invalid")
        .when(F.col(HAS_PROFILE), "has_profile")
        .when(F.col("_is_queued") | F.col("_is_loaded"), "already_queued")
        .when(sort_key == F.col("_first_turn"), "new")
        .otherwise("repeat")
    )
    return flagged_df.select(*arrivals.columns, route.alias("route"))


def stream_resolve_requests(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Resolve requests as their profiles arrive, and return the state of the persisted queue.

    Spark's state store tracks the latest arrival per identifier, so files may arrive in any order.
    Each batch joins its identifiers to the queue and rewrites the whole queue. A request enqueued
    after its profile's batch was processed is left for the next run.
    """
    workspace = Workspace(spark, data_dir, **settings)
    index_feed = (
        workspace.stream("index_feed").select("iden_no", "received_at").dropna()
    )
    latest_arrivals = index_feed.groupBy("iden_no").agg(
        F.max("received_at").alias("received_at")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        queue = workspace.reopened().queue
        if queue.find(label := f"resolve-{batch_id}"):
            commit_state(batch_df)
            return
        with pinned(batch_df) as arrivals_df:
            if not arrivals_df.isEmpty():
                queue.replace(
                    resolve_on_arrival(queue.read(), arrivals_df, workspace.policy),
                    label,
                )

    workspace.queue.check()
    run_stream(workspace, "resolve_requests", latest_arrivals, process_batch, "update")
    queue_df = workspace.reopened().read("requests")
    return queue_df.select(*REQUEST_KEY, "profile_status", "retry_count", "updated_at")
