"""Streaming output with one directory per micro-batch, so writing a batch never reads another."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reknock.sources.files import Location
from reknock.sources.output import AtomicOutput, empty_dataframe


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table partitioned by ``batch``. With a ``key``, reads keep each key's latest row."""

    location: Location
    schema: StructType
    key: Sequence[str] = ()

    def batch(self, batch_id: int) -> AtomicOutput:
        return AtomicOutput(self.location / f"batch={batch_id}")

    def numbers(self) -> list[int]:
        """Return the IDs of the saved batches in ascending order."""
        partition_dirs = [
            name for name in self.location.names() if name.startswith("batch=")
        ]
        return sorted(int(name.removeprefix("batch=")) for name in partition_dirs)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        batch_ids = self.numbers() if batch_ids is None else batch_ids
        if not batch_ids:
            return empty_dataframe(self.location.spark, self.schema)
        reader = self.location.spark.read.schema(self.schema).option(
            "basePath", self.location.path
        )
        df = reader.parquet(
            *[self.batch(batch_id).location.path for batch_id in batch_ids]
        )
        if self.key and len(batch_ids) > 1:
            latest_row = F.max_by(F.struct(*self.schema.names), "batch")
            df = df.groupBy(*self.key).agg(latest_row.alias("last")).select("last.*")
        return df.select(*self.schema.names)
