"""Runs that publish their results to catalog tables, so they can be queried with SQL."""

from dataclasses import replace

from pyspark.sql import SparkSession

from reknock.operators.triggers import should_start_run
from reknock.plans.cycle import Run, RunReport, RunTables
from reknock.session import run_concurrently
from reknock.sources.inputs import TABLE_PREFIX
from reknock.sources.output import AtomicOutput
from reknock.sources.workspace import Workspace

# Update the queue last, so a request never appears exhausted before its dead letter exists.
_UPDATED_TABLES = ("dead_letters", "requests")


def run_on_named_tables(
    trigger_body: str | bytes | None, workspace: Workspace
) -> RunReport | None:
    """Like ``run_cycle``, but update the catalog tables given in ``workspace.locations``.

    The queue and dead letters must be unpartitioned Parquet tables, specified as ``table:NAME``.
    The dead-letter table is created if missing. Each table is rewritten in the work directory and
    its catalog location is then swapped atomically, so readers always see a complete table. Other
    writers may insert between calls, but not during one. If an earlier run was interrupted, it is
    resumed instead of starting a new one.
    """
    spark = workspace.spark
    runs_dir = workspace.folder("named")
    if not should_start_run(spark, trigger_body, workspace.policy):
        return None
    names = [
        _resolve_updatable_table(spark, workspace.locations.get(table, table))
        for table in _UPDATED_TABLES
    ]
    unfinished_runs = [
        run for run in runs_dir.names() if not (runs_dir / run / "done").exists()
    ]
    run_id = min(unfinished_runs, default=workspace.run_id)
    locations = {**workspace.locations, "outbox": workspace.outbox.location.path}
    run_workspace = replace(
        workspace, work_dir=(runs_dir / run_id).path, run_id=run_id, locations=locations
    )

    report = Run(
        RunTables.of(run_workspace), run_id, run_workspace.clock, run_workspace.policy
    ).finish()
    if not run_workspace.folder("done").exists():

        def write_snapshot(table: str) -> AtomicOutput:
            snapshot = AtomicOutput(run_workspace.folder(f"published/{table}"))
            return (
                snapshot
                if snapshot.exists()
                else snapshot.write(run_workspace.read(table))
            )

        snapshots = run_concurrently(
            spark,
            *[lambda table=table: write_snapshot(table) for table in _UPDATED_TABLES],
        )
        for name, snapshot in zip(names, snapshots):
            _set_table_location(spark, name, snapshot)
        run_workspace.folder("done").write_text_once("")
    return report


def _resolve_updatable_table(spark: SparkSession, address: str) -> str:
    """Return the table name in ``address``, validating that its location can be swapped."""
    name = address.removeprefix(TABLE_PREFIX)
    if name == address:
        raise ValueError(f"{address} must be given as {TABLE_PREFIX}NAME")
    if spark.catalog.tableExists(name):
        describe_rows = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": name}
        ).collect()
        metadata = {key: value for key, value, _ in describe_rows}
        if (
            metadata.get("Provider", "").lower() != "parquet"
            or "# Partition Information" in metadata
        ):
            raise ValueError(f"{name} is not an unpartitioned Parquet table")
    return name


def _set_table_location(spark: SparkSession, name: str, snapshot: AtomicOutput) -> None:
    if spark.catalog.tableExists(name):
        alter_sql = "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder"
        spark.sql(alter_sql, {"name": name, "folder": snapshot.location.qualified})
    else:
        spark.catalog.createTable(
            name, snapshot.location.qualified, "parquet", snapshot.read().schema
        )
