"""SCD Type 2 history of the queue's states, which allows old snapshots to be expired."""

from collections.abc import Mapping
from functools import reduce
from itertools import batched, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reknock.policy import REQUEST_KEY
from reknock.sources.output import MarkedOutput, count_where
from reknock.sources.table import Table
from reknock.sources.workspace import Workspace

_STATE_COLUMNS = (*REQUEST_KEY, "profile_status", "retry_count")
_HISTORY_SCHEMA = (
    "iden_no string, event_id string, profile_status string, retry_count bigint,"
    " from_version int, to_version int, copies bigint"
)

# Each version in a pass adds a counter to every shuffled row, so long backlogs are batched.
_VERSIONS_PER_PASS = 32


def record_queue_history(
    spark: SparkSession, data_dir: str, expire: bool = False, **settings
) -> DataFrame:
    """Merge the queue snapshots into ``queue_history`` and return that table.

    Version 0 is the input, and each full rewrite of the queue creates the next version. A row
    records that ``copies`` requests shared a key, status and retry count from ``from_version``
    (inclusive) to ``to_version`` (exclusive, null if still current). If ``expire`` is set, all
    snapshots before the current one are then expired; see ``expire_old_queues``.
    """
    return update_history(Workspace(spark, data_dir, **settings), expire)


def update_history(workspace: Workspace, expire: bool = False) -> DataFrame:
    """Update the history incrementally, reading only missing versions, and return all of it."""
    queue = workspace.queue
    history = workspace.table("queue_history", StructType.fromDDL(_HISTORY_SCHEMA))
    snapshots = _list_queue_snapshots(queue)
    history_changes = history.changes()

    def read_version(version: int) -> DataFrame:
        if version:
            return queue.scan([snapshots[version - 1]])
        return queue.seed.scan_of(
            snapshots[0].summary["taken"] if snapshots else list(queue.seed)
        )

    missing_versions = range(
        history_changes[-1].output.summary["n_versions"] if history_changes else 0,
        len(snapshots) + 1,
    )
    for batch in batched(missing_versions, _VERSIONS_PER_PASS):
        extended = extend_history(
            history.read_or_empty(), {n: read_version(n) for n in batch}
        )
        history.replace(extended, n_versions=batch[-1] + 1)
    if expire:
        expire_old_queues(workspace, snapshots[:-1])
    return history.read()


def extend_history(history: DataFrame, versions: Mapping[int, DataFrame]) -> DataFrame:
    """Extend ``history`` with the consecutive ``versions`` that follow it.

    A single shuffle produces one row per state, holding its count in the last version of
    ``history`` and in each new version. Validity ranges are derived from that row, avoiding a sort.
    """
    first_version = min(versions)
    version = F.col("version")
    open_ranges = history.filter(F.col("to_version").isNull())
    combined = reduce(
        DataFrame.union,
        [
            df.select(*_STATE_COLUMNS, F.lit(n), F.lit(None))
            for n, df in versions.items()
        ],
        open_ranges.select(
            *_STATE_COLUMNS, F.col("from_version").alias("version"), "copies"
        ),
    )
    counts = [
        F.zeroifnull(F.max("copies")),
        *[count_where(version == n) for n in sorted(versions)],
    ]
    states = combined.groupBy(*_STATE_COLUMNS).agg(
        F.max(F.when(version < first_version, version)).alias("open_since"),
        F.array(*counts).alias("counts"),
        F.array(F.lit(True), *[a != b for a, b in pairwise(counts)]).alias("breaks"),
    )

    step = F.col("step")
    start = step + (first_version - 1)
    length = F.array_position(F.slice("breaks", step + 2, len(versions)), True).cast(
        "int"
    )
    ranges = (
        states.select("*", F.posexplode("counts").alias("step", "copies"))
        .filter((F.col("copies") > 0) & F.col("breaks")[step])
        .withColumn(
            "from_version", F.when(step == 0, F.col("open_since")).otherwise(start)
        )
        .withColumn("to_version", F.when(length > 0, start + length))
    )
    return history.filter(F.col("to_version").isNotNull()).union(
        ranges.select(history.columns)
    )


def expire_old_queues(workspace: Workspace, snapshots: list[MarkedOutput]) -> None:
    """Expire queue snapshots that are no longer read.

    Snapshots written by this workspace are deleted. Jobs never delete data they did not create, so
    the rest are listed in ``reports/expired_queues`` for the storage administrator to remove.
    """
    remaining = [
        s.location for s in snapshots if not s.discard() and s.location.exists()
    ]
    workspace.report(
        "expired_queues", to_remove=[location.path for location in remaining]
    )


def _list_queue_snapshots(queue: Table) -> list[MarkedOutput]:
    return [change.output for change in queue.changes() if change.kind == "replace"]
