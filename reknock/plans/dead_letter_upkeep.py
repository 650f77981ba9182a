"""Maintenance jobs that compact, clear, export and redrive the dead-letter table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reknock.functions.states import has_key, is_successful
from reknock.functions.times import (
    timestamp_literal,
    month_partition,
    to_local_iso_string,
)
from reknock.operators.resolve import HAS_PROFILE, get_earliest_links
from reknock.operators.rows import initial_queue_state, update_where
from reknock.operators.skew import (
    anti_join,
    distinct_keys,
    with_exists_flag_where,
    lookup_join,
    repartition_single_file,
)
from reknock.policy import FAILED, REQUEST_KEY
from reknock.schemas import DEAD_LETTERS_SCHEMA, REQUEST_CONTENT_COLUMNS
from reknock.sources.output import AtomicOutput
from reknock.sources.scratch import materialize
from reknock.sources.workspace import Workspace

_TIMESTAMP_COLUMNS = ("created_at", "updated_at")


def compact_dead_letters(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Deduplicate the dead-letter table.

    Every run re-appends requests with a null key column, so duplicates are matched on all request
    content columns. A merged row keeps the earliest ``created_at`` and the latest ``updated_at``.
    Returns the deduplicated rows with their number of ``copies``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    deduplicated_df = materialize(
        workspace.read("dead_letters")
        .groupBy(*REQUEST_CONTENT_COLUMNS)
        .agg(
            F.lit(FAILED).alias("profile_status"),
            F.max("max_retry_count").alias("max_retry_count"),
            F.min("created_at").alias("created_at"),
            F.max("updated_at").alias("updated_at"),
            F.count("*").alias("copies"),
        )
    )
    workspace.dead_letters.replace(deduplicated_df.select(*DEAD_LETTERS_SCHEMA.names))
    return deduplicated_df.drop("profile_status", "max_retry_count")


def clear_recovered_dead_letters(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Move dead letters whose identifier now has a profile to ``recovered_dead_letters``.

    Runs never remove dead letters, so support staff would otherwise work on resolved cases.
    Returns the key and ``created_at`` of each moved row, plus ``profile_at``, the time the
    identifier was first linked.
    """
    workspace = Workspace(spark, data_dir, **settings)
    label = workspace.dead_letters.unfinished("clear-") or f"clear-{workspace.run_id}"
    recovered_table = workspace.table("recovered_dead_letters")
    workspace.dead_letters.create()
    if not workspace.dead_letters.find(label):
        profiles = get_earliest_links(workspace.read("profile_index"))
        flagged_df = lookup_join(workspace.read("dead_letters"), profiles, ["iden_no"])
        recovered_df = workspace.dead_letters.draft_without(
            flagged_df, F.col(HAS_PROFILE), label
        )
        recovered_table.append(recovered_df.drop(HAS_PROFILE), label)
        workspace.dead_letters.adopt(label)
    return recovered_table.appended(label).select(
        *REQUEST_KEY, "created_at", "profile_at"
    )


def dead_letter_json_round_trip(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Export the dead letters as JSON Lines partitioned by month, and return the reloaded export.

    Timestamps are written as local ISO 8601 strings. ``created_text`` holds the raw exported value
    of ``created_at``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    utc_offset_hours = workspace.policy.utc_offset_hours
    iso_timestamps = {
        name: to_local_iso_string(F.col(name), utc_offset_hours)
        for name in _TIMESTAMP_COLUMNS
    }
    export_df = (
        repartition_single_file(workspace.read("dead_letters"))
        .select(*DEAD_LETTERS_SCHEMA.names)
        .withColumns(
            {
                **iso_timestamps,
                "export_month": month_partition(F.col("created_at"), utc_offset_hours),
            }
        )
    )
    export = workspace.output("dead_letter_export").write(
        export_df, file_format="json", partition_by=["export_month"]
    )
    return load_export(spark, export.location.path)


def load_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export using the declared dead-letter schema, failing on malformed records."""
    export_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in _TIMESTAMP_COLUMNS else f
            for f in DEAD_LETTERS_SCHEMA
        ]
    ).add("export_month", StringType())
    return spark.read.json(path, export_schema, mode="FAILFAST").select(
        *[F.col(field.name).cast(field.dataType) for field in DEAD_LETTERS_SCHEMA],
        F.col("created_at").alias("created_text"),
        "export_month",
    )


def redrive_dead_letters(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Requeue dead-lettered requests that still lack a profile, resetting their retry budget.

    The candidates are written first, then the queue, and the dead letters last. An interruption can
    therefore leave a request in both tables but never loses it, and a restart reuses the same
    candidates. Returns the state of the committed queue with ``redrive_action``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    requests = workspace.read("requests")
    dead_letters = workspace.read("dead_letters")
    candidates = select_redrive_candidates(
        dead_letters, workspace.read("profile_index")
    )

    interrupted_label = workspace.queue.unfinished(
        "redrive-"
    ) or workspace.dead_letters.unfinished("redrive-")
    label = interrupted_label or f"redrive-{workspace.run_id}"
    workspace.queue.claim(label)
    saved_candidates = (
        AtomicOutput(workspace.dead_letters.claim(label) / "chosen")
        .write(candidates)
        .read()
    )
    queue_df = workspace.queue.replace(
        requeue(requests, saved_candidates, workspace.clock), label
    ).read()
    workspace.dead_letters.replace(
        anti_join(dead_letters, saved_candidates, REQUEST_KEY), label
    )
    return queue_df.select(
        *REQUEST_KEY,
        "profile_status",
        "retry_count",
        "updated_at",
        F.col("_redrive_action").alias("redrive_action"),
    )


def select_redrive_candidates(
    dead_letters: DataFrame, profile_index: DataFrame
) -> DataFrame:
    """Return the request content of the latest dead letter for each non-null key.

    Identifiers that have a profile are excluded.
    """
    return (
        anti_join(dead_letters.filter(has_key()), profile_index, ["iden_no"])
        .groupBy(*REQUEST_KEY)
        .agg(F.max(F.struct("created_at", *REQUEST_CONTENT_COLUMNS)).alias("latest"))
        .select("latest.*")
        .drop("created_at")
    )


def requeue(requests: DataFrame, candidates: DataFrame, clock: datetime) -> DataFrame:
    """Upsert ``candidates`` into the queue as pending requests and add ``_redrive_action``.

    Matching rows are ``reset`` unless already successful. Missing requests are ``inserted``.
    """
    initial_state = initial_queue_state(timestamp_literal(clock))
    is_reset = F.col("_reset")
    flagged_df = with_exists_flag_where(
        repartition_single_file(requests),
        ~is_successful(),
        candidates,
        REQUEST_KEY,
        "_reset",
    )
    updated_df = (
        update_where(flagged_df, is_reset, initial_state)
        .withColumn("_redrive_action", F.when(is_reset, "reset").otherwise("kept"))
        .drop("_reset")
    )
    inserted_df = candidates.join(
        distinct_keys(requests, REQUEST_KEY), list(REQUEST_KEY), "left_anti"
    ).withColumns(
        {
            **initial_state,
            "created_at": timestamp_literal(clock),
            "_redrive_action": F.lit("inserted"),
        }
    )
    return updated_df.unionByName(inserted_df, allowMissingColumns=True)
