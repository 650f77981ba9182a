"""Spark session configuration and the directory shared by all executors."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Defaults that jobs apply unless the session already sets them. They affect only query planning.
SQL_DEFAULTS = {
    # At the default of 4 MB, a table of a few megabytes is read by only a few cores.
    "spark.sql.files.openCostInBytes": "1m",
    # Use a shuffled hash join when lookup partitions are small, to avoid sorting the wide queue.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Defaults applied only while a job writes, so that the session's other writes are unaffected.
FILE_DEFAULTS = {
    # Parquet data skipping on timestamp filters does not work with INT96 timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    # Write a task's few output partitions (one per run or month) concurrently to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # Clean up shuffle files after each write so that they do not accumulate across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Settings that can only be set before the application starts.
STARTUP_SETTINGS = {
    # Above 2,000 partitions Spark averages block sizes, which hides skew from adaptive joins.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Runs and micro-batches repeat their plans, which generate more than the default 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "reknock", web_ui: bool = False) -> SparkSession:
    """Get or create a session. Master, resources and shared directory come from spark-submit."""
    settings = {**STARTUP_SETTINGS, "spark.ui.enabled": web_ui}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all tasks run on this machine."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reknock-"))
    return sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. Once all finish, return the results or raise."""
    # Apply the write defaults around all actions, or the first write to finish would unset them.
    with (
        default_settings(spark, FILE_DEFAULTS),
        ThreadPoolExecutor(len(actions)) as pool,
    ):
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply the ``defaults`` that the session has not already set, and return their keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Like ``set_defaults``, but only for the duration of the ``with`` block."""
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
