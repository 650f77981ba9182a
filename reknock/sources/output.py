"""Write-once output directories with atomic commits."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reknock.sources.files import Location

_SUMMARY_FILE = "_summary.json"


class AtomicOutput:
    """An output that is written to a hidden staging directory and committed by renaming it.

    A job that fails mid-write never exposes partial results to readers or restarts, and committed
    output is never overwritten or deleted. A summary file next to the data stores the schema and
    the metrics observed during the write, so a restarted job can report them without a scan.
    """

    def __init__(self, location: Location) -> None:
        self.location = location
        self._marker = location / _SUMMARY_FILE

    def exists(self) -> bool:
        """Return whether the output has been committed."""
        return self._marker.exists()

    def write(
        self,
        df: DataFrame,
        *,
        figures: Mapping[str, Column] | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        approve: Callable[[int], bool] = lambda n_rows: True,
        **metadata: Any,
    ) -> Self:
        """Write ``df`` unless the output already exists.

        Args:
            figures: Numeric metrics to observe during the write, in addition to ``n_rows``.
            partition_by: Columns to partition the output by.
            approve: Callback that takes the written row count and returns whether to commit.
            metadata: Additional JSON-serializable values to store in the summary.
        """
        if self.exists():
            return self
        observation = Observation()
        aggregates = {"n_rows": F.count("*"), **(figures or {})}
        observed_df = df.observe(
            observation, *[c.alias(name) for name, c in aggregates.items()]
        )
        with self._staging() as staging_dir:
            staging_dir.write_rows(observed_df, *partition_by, file_format=file_format)
            metrics = observation.get
            if approve(metrics["n_rows"]):
                self._publish(
                    staging_dir, df.schema, format=file_format, **metrics, **metadata
                )
        return self

    def read(self) -> DataFrame:
        """Read the output using its stored schema and format."""
        reader = self.location.spark.read.schema(
            StructType.fromJson(self.summary["schema"])
        )
        return reader.format(self.summary["format"]).load(self.location.path)

    @cached_property
    def summary(self) -> dict[str, Any]:
        """The schema, metrics and metadata stored with the output."""
        return json.loads(self._marker.read_text())

    def _staging(self) -> AbstractContextManager[Location]:
        return self.location.parent.staging()

    def _publish(self, folder: Location, schema: StructType, **summary: Any) -> None:
        (folder / _SUMMARY_FILE).write_text_once(
            json.dumps({**summary, "schema": schema.jsonValue()})
        )
        folder.move_to(self.location)


class MarkedOutput(AtomicOutput):
    """An output that is written in place under ``base_dir`` and committed with a marker file.

    The output is committed once ``marker`` points to its data directory. Unlike a directory
    rename, this is a single operation even on an object store, regardless of table size.
    """

    def __init__(self, marker: Location, base_dir: Location) -> None:
        self._marker = marker
        self._home = base_dir

    @property
    def location(self) -> Location:
        return self._home / self.summary["folder"]

    def share_with(
        self, other: "MarkedOutput", partition: tuple[str, str] | None = None
    ) -> None:
        """Point ``other`` at this output's data, or one partition of it, unless ``other`` exists."""
        summary = dict(self.summary)
        if partition:
            summary["folder"] += "/" + "=".join(partition)
            summary["schema"] = self.read().drop(partition[0]).schema.jsonValue()
            del summary["n_rows"]
            (self._home / summary["folder"]).make_folder()
        if not other.exists():
            other._marker.commit_text(json.dumps(summary))

    def discard(self) -> bool:
        """Delete the data if it was written through this ``base_dir``, and return whether it was."""
        return self._home.discard(self.summary["folder"])

    @contextmanager
    def _staging(self) -> Iterator[Location]:
        folder = self._home.own_folder("rows")
        try:
            yield folder
        finally:
            if not (self.exists() and self.summary["folder"] == folder.name):
                self._home.discard(folder.name)

    def _publish(self, folder: Location, schema: StructType, **summary: Any) -> None:
        summary |= {"schema": schema.jsonValue(), "folder": folder.name}
        self._marker.commit_text(json.dumps(summary))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def count_where(condition: Column) -> Column:
    """Count matching rows. Unlike ``count_if``, this avoids row copies when used in ``observe``."""
    return F.count(F.when(condition, 1))


def write_split_by_column(
    df: DataFrame, column: str, outputs: Mapping[int | str, AtomicOutput]
) -> None:
    """Write each row to the output keyed by its ``column`` value, in a single pass over ``df``.

    Existing outputs are skipped. Outputs with no matching rows are committed empty.
    """
    missing = {
        value: output for value, output in outputs.items() if not output.exists()
    }
    if not missing:
        return
    schema = df.drop(column).schema
    with next(iter(missing.values())).location.parent.staging() as staging_dir:
        staging_dir.write_rows(df.filter(F.col(column).isin(*missing)), column)
        for value, output in missing.items():
            output._publish(staging_dir / f"{column}={value}", schema, format="parquet")
