"""Maintenance jobs that keep the queue small and accurate. Runs never remove or close a request."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.states import has_key, is_exhausted, is_successful
from reknock.functions.times import (
    timestamp_literal,
    month_partition,
    month_start,
    add_hours,
    to_local_iso_string,
)
from reknock.operators.rows import union_with_source, update_where
from reknock.operators.skew import (
    anti_join,
    lookup_join,
    lookup_join_where,
    repartition_single_file,
)
from reknock.policy import FAILED, REQUEST_KEY, Policy
from reknock.session import run_concurrently
from reknock.sources.scratch import materialize
from reknock.sources.workspace import Workspace


def compact_queue(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Deduplicate the queue by request key, so that a run sends each request once.

    Keeps the row chosen by ``mark_survivors`` and appends the duplicates to ``dropped_requests``.
    Returns the surviving requests, with each key's original row count as ``copies``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    label = workspace.queue.unfinished("compact-") or f"compact-{workspace.run_id}"
    if not workspace.queue.find(label):
        marked = mark_survivors(workspace.queue.read(row_id="_row_id"), "_row_id")
        dropped = workspace.queue.draft_without(marked, ~F.col("_survives"), label)
        workspace.table("dropped_requests").append(
            dropped.drop("_survives", "_copies"), label
        )
        workspace.queue.adopt(label)
    survivors = workspace.queue.find(label).read()
    return survivors.select(
        *REQUEST_KEY,
        is_successful().alias("succeeded"),
        "retry_count",
        "created_at",
        F.col("_copies").alias("copies"),
    )


def mark_survivors(requests: DataFrame, row_id: str) -> DataFrame:
    """Add ``_survives`` and ``_copies`` (rows per key), and drop the unique ``row_id`` column.

    Prefers successful rows, then the highest retry count, then the oldest row. Rows with a null
    key column cannot be identified as duplicates, so they all survive. Only keys and ranks are
    aggregated, and only duplicate keys are joined back.
    """
    rank = F.struct(
        is_successful(), "retry_count", -F.unix_micros("created_at"), row_id
    )
    duplicate_keys = materialize(
        requests.filter(has_key())
        .groupBy(*REQUEST_KEY)
        .agg(F.max(rank)[row_id].alias("_survivor"), F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    return (
        lookup_join(repartition_single_file(requests), duplicate_keys, REQUEST_KEY)
        .withColumn(
            "_survives", F.coalesce(F.col("_survivor") == F.col(row_id), F.lit(True))
        )
        .withColumn("_copies", F.coalesce("_copies", F.lit(1)))
        .drop("_survivor", row_id)
    )


def archive_resolved_requests(
    spark: SparkSession, data_dir: str, keep_months: int = 2, **settings
) -> DataFrame:
    """Move old successful requests to an archive partitioned by month, so runs stop updating them.

    Requests from the current local month and the previous ``keep_months`` months are retained. The
    new queue is committed only after the archive write completes, so a restart neither loses nor
    duplicates rows. Returns request and identifier counts for both tables by creation month.
    """
    workspace = Workspace(spark, data_dir, **settings)
    requests = workspace.read("requests")
    archive = workspace.table("archive", requests.schema)
    month = month_partition(F.col("created_at"), workspace.policy.utc_offset_hours)
    cutoff = month_start(
        workspace.clock, keep_months, workspace.policy.utc_offset_hours
    )

    label = workspace.queue.unfinished("archive-") or f"archive-{workspace.run_id}"
    if not workspace.queue.find(label):
        # Persist the cutoff so that a restart reuses it, even if a new month has begun.
        cutoff_file = workspace.queue.claim(label) / "cutoff.txt"
        cutoff_file.write_text_once(cutoff.isoformat())
        cutoff = datetime.fromisoformat(cutoff_file.read_text())
        is_archivable = (
            is_successful() & (F.col("created_at") < timestamp_literal(cutoff))
        ).eqNullSafe(True)
        to_archive = requests.filter(is_archivable).withColumn("created_month", month)
        run_concurrently(
            spark,
            lambda: archive.append(to_archive, label, partition_by=["created_month"]),
            lambda: workspace.queue.draft(
                repartition_single_file(requests.filter(~is_archivable)), label
            ),
        )
        workspace.queue.adopt(label)

    columns = ["iden_no", month.alias("created_month")]
    return (
        union_with_source(
            archive=archive.read().select(columns),
            queue=workspace.read("requests").select(columns),
        )
        .groupBy(F.col("source").alias("destination"), "created_month")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("iden_no").alias("n_identifiers"),
        )
    )


def mark_failed_requests(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Close dead-lettered requests, which otherwise stay pending and are selected by every run.

    Returns the saved queue's state, with a ``closed`` flag on the rows that this job changed.
    """
    workspace = Workspace(spark, data_dir, **settings)
    requests = workspace.read("requests")
    profile_index = workspace.read("profile_index")
    updated = close_failed_requests(
        requests, profile_index, workspace.read("dead_letters"), workspace.policy
    )
    saved = workspace.queue.replace(updated).read()
    return saved.select(
        *REQUEST_KEY,
        "profile_status",
        "retry_count",
        "updated_at",
        F.col("_closed").alias("closed"),
    )


def close_failed_requests(
    requests: DataFrame,
    profile_index: DataFrame,
    dead_letters: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Mark requests as failed at the time of their first dead letter, and add a ``_closed`` flag.

    A request is closed if it is exhausted, has a dead letter and still has no profile.
    """
    failures = (
        anti_join(dead_letters, profile_index, ["iden_no"])
        .groupBy(*REQUEST_KEY)
        .agg(F.min("created_at").alias("_failed_at"), F.lit(True).alias("_closed"))
    )
    updates = {
        "profile_status": F.lit(FAILED),
        "updated_at": F.coalesce("_failed_at", "updated_at"),
    }
    joined = lookup_join_where(
        repartition_single_file(requests), is_exhausted(policy), failures, REQUEST_KEY
    )
    updated = update_where(joined, F.col("_closed"), updates).drop("_failed_at")
    return updated.withColumn("_closed", F.col("_closed").isNotNull())


def repair_shifted_timestamps(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Subtract the hour offset from resolved requests' ``updated_at`` to restore the actual time.

    The repair is applied once per queue, regardless of run id. Later runs should use a policy with
    ``resolved_shift_hours`` set to 0. Returns each request's ``updated_at``, both as a timestamp
    and as a local ISO string.
    """
    workspace = Workspace(spark, data_dir, **settings)
    updated_at = F.col("updated_at")
    updates = {
        "updated_at": add_hours(updated_at, -workspace.policy.resolved_shift_hours)
    }
    is_shifted = is_successful() & updated_at.isNotNull()
    flagged = repartition_single_file(workspace.read("requests")).withColumn(
        "_repaired", is_shifted
    )
    repaired = update_where(flagged, F.col("_repaired"), updates)
    saved = workspace.queue.replace(repaired, "repair-shifted-timestamps").read()
    return saved.select(
        *REQUEST_KEY,
        "profile_status",
        "updated_at",
        to_local_iso_string(updated_at, workspace.policy.utc_offset_hours).alias(
            "updated_text"
        ),
        F.col("_repaired").alias("repaired"),
    )
