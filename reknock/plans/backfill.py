"""Backfill of missed runs.

Each pass replays many runs at once. Like a single run, it first stages the resulting queue as a
draft, derives all other outputs from that draft, and commits the draft last.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.operators.replay import RUN_NO, Replay
from reknock.operators.skew import repartition_single_file
from reknock.operators.triggers import select_accepted_calls, make_run_id
from reknock.plans.arrivals import get_arrivals_output, loaded_arrivals
from reknock.plans.cycle import get_finished_run_ids
from reknock.policy import REQUEST_KEY
from reknock.session import run_concurrently
from reknock.sources.output import write_split_by_column
from reknock.sources.table import Table
from reknock.sources.workspace import Workspace

log = logging.getLogger(__name__)

_LABEL_PREFIX = "backfill-"


def catch_up_cycles(
    spark: SparkSession, data_dir: str, runs_per_pass: int = 250, **settings
) -> DataFrame:
    """Replay one run per accepted call, applying both feeds in between, and return the final queue.

    Each run writes its own outbox and rejects and appends its dead letters. Calls already processed
    and feed rows already loaded are skipped. All others are included, even from late-arriving
    files. Rerun an interrupted backfill to resume it.

    For each request, ``messages`` counts the messages sent by this backfill and
    ``dead_lettered_at`` is the time of the first backfilled run that dead-lettered it. If the queue
    is modified between two passes, both columns cover only the passes after that change.
    """
    if runs_per_pass < 1:
        raise ValueError("a pass must make at least one run")
    workspace = Workspace(spark, data_dir, **settings)
    interrupted_label = workspace.queue.unfinished(_LABEL_PREFIX)
    base_label = (
        interrupted_label.rpartition(".")[0]
        if interrupted_label
        else _LABEL_PREFIX + workspace.run_id
    )
    previous_label = None
    for label in (f"{base_label}.{pass_number}" for pass_number in count(1)):
        if not workspace.queue.find(label):
            if not workspace.queue.drafted(label).exists():
                _draft_final_queue(workspace, label, previous_label, runs_per_pass)
            _save_run_outputs(workspace, label)
            workspace.queue.adopt(label)
        if workspace.queue.find(label).summary["is_last"]:
            break
        previous_label = label

    return _read_replay_history(workspace, label).select(
        *REQUEST_KEY,
        "profile_status",
        "retry_count",
        "updated_at",
        F.col("_messages").alias("messages"),
        F.col("_dead_lettered_at").alias("dead_lettered_at"),
    )


def get_backfilled_run_ids(queue: Table) -> set[str]:
    """Return the IDs of all runs completed by backfills."""
    summaries = [
        c.output.summary for c in queue.changes() if c.label.startswith(_LABEL_PREFIX)
    ]
    return {run_id for summary in summaries for run_id in summary["run_ids"]}


def _read_replay_history(workspace: Workspace, label: str) -> DataFrame:
    queue_output = workspace.queue.find(label)
    replay = Replay(queue_output.summary["clocks"], workspace.policy)
    later_changes = workspace.dead_letters.changes()[
        queue_output.summary["n_dead_letter_changes"] :
    ]
    existing_dead_letters = workspace.dead_letters.read(
        before=later_changes[0].label if later_changes else None
    )
    return replay.history(queue_output.read(), existing_dead_letters)


def _draft_final_queue(
    workspace: Workspace, label: str, previous_label: str | None, max_runs: int
) -> None:
    completed_run_ids = get_finished_run_ids(workspace.queue) | get_backfilled_run_ids(
        workspace.queue
    )
    calls = select_accepted_calls(workspace.read("run_triggers"), workspace.policy)
    earliest_runs = [
        (make_run_id(trigger_id), clock)
        for trigger_id, clock in calls.take(len(completed_run_ids) + max_runs + 1)
    ]
    pending_runs = [run for run in earliest_runs if run[0] not in completed_run_ids]
    run_ids = [run_id for run_id, _ in pending_runs[:max_runs]]
    clocks = [clock for _, clock in pending_runs[:max_runs]]

    requests = repartition_single_file(workspace.read("requests"))
    if workspace.queue.is_as_left_by(previous_label):
        requests = _read_replay_history(workspace, previous_label)
    profile_index = workspace.read("profile_index")
    index_feed = workspace.read("index_feed")
    has_arrived = F.unix_micros("received_at") <= max(clocks, default=None)
    arrived_df = workspace.read("request_feed").filter(has_arrived)
    unloaded_df = arrived_df.join(loaded_arrivals(workspace), "arrival_id", "left_anti")

    workspace.dead_letters.create()
    workspace.queue.claim(label)
    # Persist the run plan with its feed rows so that a restart replays the same pass.
    plan = {
        "clocks": clocks,
        "run_ids": run_ids,
        "is_last": len(pending_runs) <= max_runs,
    }
    arrivals_output = get_arrivals_output(workspace, label).write(
        unloaded_df, plan=plan
    )
    plan = arrivals_output.summary["plan"]
    replay = Replay(plan["clocks"], workspace.policy)
    final_queue = replay.final_queue(
        requests, arrivals_output.read(), profile_index, index_feed
    )
    n_changes = len(workspace.dead_letters.changes())
    workspace.queue.draft(final_queue, label, n_dead_letter_changes=n_changes, **plan)


def _save_run_outputs(workspace: Workspace, label: str) -> None:
    draft = workspace.queue.drafted(label)
    replay = Replay(draft.summary["clocks"], workspace.policy)
    final_queue = draft.read()
    outboxes = dict(enumerate(map(workspace.outbox.messages, draft.summary["run_ids"])))
    reject_outputs = dict(
        enumerate(map(workspace.outbox.rejects, draft.summary["run_ids"]))
    )
    existing_dead_letters = workspace.dead_letters.read(before=label)
    run_concurrently(
        workspace.spark,
        lambda: write_split_by_column(replay.messages(final_queue), RUN_NO, outboxes),
        lambda: write_split_by_column(
            replay.rejects(final_queue), RUN_NO, reject_outputs
        ),
        lambda: workspace.dead_letters.append(
            replay.new_dead_letters(final_queue, existing_dead_letters), label
        ),
    )
    log.info("backfilled %d runs", len(outboxes))
