"""Helpers for running streaming queries and persisting their output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reknock.session import default_settings, is_single_machine
from reknock.sources.workspace import Workspace

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch until the stream catches up or is stopped.

    ``process_batch`` also receives the batch ID. A batch replayed after a restart keeps its ID,
    so output keyed by batch ID is written exactly once.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", workspace.folder(f"checkpoints/{name}").path)
        .foreachBatch(process_batch)
    )
    if workspace.poll_seconds:
        writer = writer.trigger(processingTime=f"{workspace.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with default_settings(workspace.spark, _get_state_store_settings(workspace.spark)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def materialize_stream(
    workspace: Workspace, name: str, stream_df: DataFrame, key: Sequence[str] = ()
) -> DataFrame:
    """Write a stateful stream to the table ``name``, and return the table once caught up.

    Rows are upserted by ``key`` if one is given, and appended otherwise.
    """
    table = workspace.batch_log(name, stream_df.schema, key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.batch(batch_id).exists():
            commit_state(batch_df)
        else:
            table.batch(batch_id).write(batch_df)

    run_stream(workspace, name, stream_df, process_batch, "update" if key else "append")
    return table.read()


def commit_state(batch_df: DataFrame) -> None:
    """Run a replayed batch into a no-op sink, since Spark commits state only if it is computed."""
    batch_df.write.format("noop").mode("append").save()


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for the state store.

    RocksDB keeps state on disk, since no watermark evicts it. A single machine uses its default
    parallelism instead of 200 state partitions.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_single_machine(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
