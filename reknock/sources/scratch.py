"""Scratch space on shared storage, where intermediate results survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reknock.session import get_shared_dir
from reknock.sources.files import Location


def new_work_dir_path(spark: SparkSession) -> Location:
    """Return a unique work directory path under the shared directory."""
    return _home(spark) / f"work-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> Location:
    """Create a directory on shared storage that is deleted when the application exits."""
    return _home(spark).scratch(prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet on shared storage until the application exits.

    Unlike a checkpoint, a Parquet table supports column pruning and has a known size. A
    checkpoint would inherit the inflated size estimate of its upstream joins.
    """
    return _write_and_read_back(
        rows, create_scratch_dir(rows.sparkSession, "pinned") / "rows"
    )


@contextmanager
def pinned(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the ``with`` block only, so long streams don't accumulate files."""
    with _home(rows.sparkSession).staging("pinned") as folder:
        yield _write_and_read_back(rows, folder)


def _home(spark: SparkSession) -> Location:
    return Location(spark, get_shared_dir(spark)) / "reknock"


def _write_and_read_back(rows: DataFrame, folder: Location) -> DataFrame:
    folder.write_rows(rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
