"""Execute runs in response to a stream of triggers."""

import logging
from collections.abc import Iterator
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reknock.functions.times import from_micros, to_micros
from reknock.operators.triggers import select_accepted_calls, make_run_id
from reknock.plans.backfill import get_backfilled_run_ids
from reknock.plans.cycle import Run, RunTables
from reknock.policy import Policy
from reknock.sources.workspace import Workspace
from reknock.streaming.runner import run_stream

log = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = (
    "trigger_id bigint, received_at timestamp, newly_resolved bigint, creates bigint,"
    " force_creates bigint, rejects bigint, new_dead_letters bigint"
)


def stream_triggered_cycles(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Stream calls to the entry point, execute one run per accepted call, and return ``run_log``.

    Each run takes its timestamp and id from its call, so a micro-batch replayed after a restart
    skips completed runs and resumes the interrupted one. Calls already covered by a backfill are
    skipped. A call from a late-arriving file is run out of order, with a warning.
    """
    workspace = Workspace(spark, data_dir, **settings)
    schema = StructType.fromDDL(_RUN_LOG_SCHEMA)
    run_log = workspace.table("run_log", schema)

    def process_batch(calls_df: DataFrame, batch_id: int) -> None:
        if entries := list(
            _execute_runs(
                calls_df, RunTables.of(workspace.reopened()), workspace.policy
            )
        ):
            arrow_table = pa.Table.from_pylist(entries).select(schema.names)
            label = f"batch-{batch_id}"
            end_micros = to_micros(entries[-1]["received_at"])
            prev_end_micros = [
                c.output.summary["to"]
                for c in run_log.changes()[-1:]
                if c.label != label
            ]
            if (
                prev_end_micros
                and to_micros(entries[0]["received_at"]) < prev_end_micros[0]
            ):
                log.warning(
                    "batch %d has a call that is older than a run already made",
                    batch_id,
                )
            run_log.append(
                spark.createDataFrame(arrow_table, schema).coalesce(1),
                label,
                to=end_micros,
            )

    run_stream(
        workspace, "triggered_cycles", workspace.stream("run_triggers"), process_batch
    )
    return run_log.read_or_empty()


def _execute_runs(
    calls_df: DataFrame, tables: RunTables, policy: Policy
) -> Iterator[dict]:
    """Execute one run per accepted call and yield its log entry.

    Each run depends on the previous one, so the calls are processed sequentially on the driver.
    Only two integers are fetched per call.
    """
    backfilled_ids = get_backfilled_run_ids(tables.queue)
    previous_run = None
    for trigger_id, received_micros in select_accepted_calls(
        calls_df, policy
    ).toLocalIterator():
        if make_run_id(trigger_id) in backfilled_ids:
            continue
        run = Run(
            tables,
            make_run_id(trigger_id),
            from_micros(received_micros),
            policy,
            follows=previous_run,
        )
        # A run started before a restart may have seen a stale index, so the next run must re-read it.
        previous_run = None if run.has_begun() else run
        yield {
            "trigger_id": trigger_id,
            "received_at": run.clock,
            **asdict(run.finish()),
        }
