"""The steps of a run as standalone jobs, for recovery and debugging."""

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.states import is_retryable, route
from reknock.functions.times import timestamp_literal
from reknock.operators.dead_letters import candidate_keys, new_dead_letters
from reknock.operators.messages import build_messages
from reknock.operators.resolve import mark_resolved
from reknock.operators.retries import (
    bump_retries,
    select_due,
    select_exhausted,
    select_retryable,
    select_sendable,
)
from reknock.operators.skew import repartition_single_file
from reknock.operators.triggers import with_trigger_acceptance
from reknock.policy import REQUEST_KEY
from reknock.schemas import DEAD_LETTERS_SCHEMA
from reknock.session import run_concurrently
from reknock.sources.table import Table
from reknock.sources.workspace import Workspace

log = logging.getLogger(__name__)


def gate_triggers(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the event name of each trigger and whether it starts a run."""
    workspace = Workspace(spark, data_dir, **settings)
    triggers = with_trigger_acceptance(workspace.read("run_triggers"), workspace.policy)
    return triggers.select("trigger_id", "event_name", "accepted")


def resolve_requests_merge(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Mark requests whose identifier has a profile as successful, and return the saved queue."""
    workspace = Workspace(spark, data_dir, **settings)
    requests = repartition_single_file(workspace.queue.read_placed())
    merged = mark_resolved(
        requests, workspace.read("profile_index"), workspace.clock, workspace.policy
    )
    return workspace.queue.replace(merged).read()


def select_due_requests(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the requests that the next run will process, with their route and remaining retries.

    ``route`` is ``create``, ``force_create``, ``reject`` or ``exhausted``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    due = select_due(
        workspace.read("requests"), workspace.read("profile_index"), workspace.policy
    )
    return due.select(
        *REQUEST_KEY,
        F.when(is_retryable(workspace.policy), route())
        .otherwise("exhausted")
        .alias("route"),
        F.try_subtract(F.lit(workspace.policy.max_retries), "retry_count").alias(
            "retries_left"
        ),
    )


def publish_retry_messages(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Write a message to the outbox for each unresolved request with retries left, and return them.

    Requests with a null ``force_create`` are written to the rejects output instead. Retry counts
    are incremented separately by ``bump_retry_counters``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    requests = workspace.read("requests")
    profile_index = workspace.read("profile_index")
    sendable = select_sendable(
        repartition_single_file(requests), profile_index, workspace.policy
    )
    unflagged = requests.filter(F.col("force_create").isNull())
    rejected = select_retryable(unflagged, profile_index, workspace.policy)
    messages, rejects = run_concurrently(
        spark,
        lambda: workspace.outbox.put(
            workspace.run_id,
            build_messages(sendable, workspace.clock, workspace.policy),
        ),
        lambda: workspace.outbox.rejects(workspace.run_id).write(rejected),
    )
    log.info(
        "%d messages, %d rejects", messages.summary["n_rows"], rejects.summary["n_rows"]
    )
    return messages.read().select(
        *REQUEST_KEY, F.col("value").cast("string").alias("payload")
    )


def bump_retry_counters(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Increment the retry count of pending requests with retries left, and return the saved queue.

    Use this when a run published its messages but did not update the counts. Idempotent per run id.
    """
    workspace = Workspace(spark, data_dir, **settings)
    bumped = bump_retries(
        repartition_single_file(workspace.read("requests")),
        workspace.clock,
        workspace.policy,
    )
    return workspace.queue.replace(bumped, f"bump-{workspace.run_id}").read()


def record_dead_letters(workspace: Workspace, table: Table) -> None:
    """Append exhausted requests whose keys are not yet in ``table``. Idempotent per run id.

    The table is created if missing. The number of rows added is written to ``reports``.
    """
    exhausted = select_exhausted(
        workspace.read("requests"), workspace.read("profile_index"), workspace.policy
    )
    table.create()
    new_rows = new_dead_letters(
        exhausted, table.read(), timestamp_literal(workspace.clock), workspace.policy
    )
    workspace.report(
        table.location.name,
        n_added=table.append(new_rows, f"record-{workspace.run_id}"),
    )


def append_dead_letters(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Record the requests that exhausted their retries, and return the full dead-letter table."""
    workspace = Workspace(spark, data_dir, **settings)
    record_dead_letters(workspace, workspace.dead_letters)
    return workspace.dead_letters.read().select(*DEAD_LETTERS_SCHEMA.names)


def bootstrap_dead_letters(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "fresh_dead_letters",
    **settings,
) -> DataFrame:
    """Create a dead-letter table from scratch and return it after two runs one day apart.

    The second run skips keys written by the first, so it adds only rows with a null key column.
    """
    workspace = Workspace(spark, data_dir, **settings)
    table = workspace.table(table_name, DEAD_LETTERS_SCHEMA)
    next_day_workspace = replace(
        workspace,
        clock=workspace.clock + timedelta(days=1),
        run_id=f"{workspace.run_id}-again",
    )
    for run_workspace in (workspace, next_day_workspace):
        record_dead_letters(run_workspace, table)
    return table.read()


def candidate_dead_letter_keys(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return stored dead-letter keys whose two columns each match some exhausted request."""
    workspace = Workspace(spark, data_dir, **settings)
    exhausted = select_exhausted(
        workspace.read("requests"), workspace.read("profile_index"), workspace.policy
    )
    return candidate_keys(exhausted, workspace.read("dead_letters"))
