"""Tracking of already loaded feed rows, shared by all jobs that load the queue."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from reknock.schemas import LOG_SCHEMAS
from reknock.sources.batches import BatchLog
from reknock.sources.output import AtomicOutput, empty_dataframe
from reknock.sources.workspace import Workspace


def get_routed_arrivals_log(workspace: Workspace) -> BatchLog:
    """Return the log of rows processed by the routing stream, each with its ``route``."""
    schema = StructType(
        [*LOG_SCHEMAS["request_feed"], StructField("route", StringType())]
    )
    return workspace.batch_log("routed_requests", schema)


def get_arrivals_output(workspace: Workspace, label: str) -> AtomicOutput:
    """Return the output where a batch job records the rows it loads.

    The rows only count as loaded once the queue change with the same label is committed.
    """
    return AtomicOutput(workspace.folder("loaded_arrivals") / label)


def read_batch_loaded_arrival_ids(workspace: Workspace) -> DataFrame:
    """Return the ``arrival_id`` of each row loaded by an upsert or a backfill."""
    committed_labels = {change.label for change in workspace.queue.changes()}
    labels = [
        label
        for label in workspace.folder("loaded_arrivals").names()
        if label in committed_labels
    ]
    loaded_dfs = [
        get_arrivals_output(workspace, label).read().select("arrival_id")
        for label in labels
    ]
    return reduce(
        DataFrame.union,
        loaded_dfs,
        empty_dataframe(workspace.spark, LOG_SCHEMAS["request_feed"][:1]),
    )


def loaded_arrivals(workspace: Workspace) -> DataFrame:
    """Return the ``arrival_id`` of each row processed by any batch or streaming loader."""
    return read_batch_loaded_arrival_ids(workspace).union(
        get_routed_arrivals_log(workspace).read().select("arrival_id")
    )
