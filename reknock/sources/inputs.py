"""Readers for inputs stored as Parquet files, or as tables or views in the session catalog."""

import re
import uuid
from collections.abc import Collection, Iterator
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reknock.schemas import check_schema
from reknock.sources.files import Location

# Prefix that marks an address as a catalog name, as in ``table:staging.requests``.
TABLE_PREFIX = "table:"

# Captures the partition directories and file name, which identify a file at any table location.
_FILE_NAME_PATTERN = r"/((?:[^/]*=[^/]*/)*[^/]+)$"


class InputRewrittenError(RuntimeError):
    """Raised when an input changed so that new rows cannot be distinguished from ingested ones."""


class InputSource:
    """An externally written, read-only input that must have the columns of ``expected_schema``."""

    def __init__(
        self, spark: SparkSession, address: str, expected_schema: StructType
    ) -> None:
        self.spark = spark
        self.address = address
        self._declared = expected_schema
        self._is_table = address.startswith(TABLE_PREFIX)
        self._name = address.removeprefix(TABLE_PREFIX)

    def exists(self) -> bool:
        if self._is_table:
            return self.spark.catalog.tableExists(self._name)
        return Location(self.spark, self._name).exists()

    def read(self) -> DataFrame:
        """Read all columns. Raise ``SchemaError`` if a declared column is missing or mistyped."""
        reader = self.spark.read
        if self._is_table:
            # The session caches a table's file listing and would miss files from other writers.
            self.spark.catalog.refreshTable(self._name)
        df = reader.table(self._name) if self._is_table else reader.parquet(self._name)
        check_schema(self.address, df.schema, self._declared)
        return df

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the declared columns as a stream, oldest files first."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._is_table:
            self.read()
            return reader.table(self._name).select(*self._declared.names)

        source = Location(self.spark, self._name)
        if any(not entry.startswith(("_", ".")) for entry in source.names()):
            # Validate the schema with a batch read: a stream would fill missing columns with nulls.
            self.read()
        # The file source requires a directory or glob, so pass a single file as a glob.
        path = f"{source.parent}/{{{source.name}}}" if source.is_file() else source.path
        return reader.schema(self._declared).parquet(path)


class InputSnapshot(InputSource):
    """A snapshot of an append-only input, taken on first access. Iterating yields its file names.

    Args:
        expires: Whether old files may be deleted while new files, with only new rows, are added.
            Otherwise this is treated as a rewrite, which would re-ingest every row.
    """

    def __init__(
        self,
        spark: SparkSession,
        address: str,
        expected_schema: StructType,
        expires: bool = False,
    ) -> None:
        super().__init__(spark, address, expected_schema)
        self._expires = expires

    def __str__(self) -> str:
        return self.address

    def __iter__(self) -> Iterator[str]:
        return iter(self._files)

    @cached_property
    def rows(self) -> DataFrame | None:
        """All rows, or None if the input does not exist."""
        return self.read() if self.exists() else None

    @cached_property
    def tells_places(self) -> bool:
        """Whether ``_metadata`` exposes each row's file path and row index, as for Parquet."""
        if self.rows is None:
            return True
        try:
            metadata_schema = (
                self.rows.select(self.rows.metadataColumn("_metadata"))
                .schema[0]
                .dataType
            )
        except AnalysisException:
            return False
        is_metadata_hidden = self._is_view or "_metadata" in self.rows.columns
        return not is_metadata_hidden and {"file_path", "row_index"} <= set(
            metadata_schema.names
        )

    def scan_of(self, files: Collection[str]) -> DataFrame:
        """Return the rows in the given files. Spark prunes all other files from the scan."""
        if self.rows is None:
            raise FileNotFoundError(f"there is no table at {self}")
        if self._files <= set(files):
            return self.rows
        return self.rows.filter(
            F.regexp_extract("_metadata.file_path", _FILE_NAME_PATTERN, 1).isin(*files)
        )

    def scans_beyond(self, ingested_files: Collection[str] | None) -> list[DataFrame]:
        """Return a list with one scan of the files not yet ingested, or empty if there are none."""
        if ingested_files is None:
            return [] if self.rows is None else [self.rows]
        new_files = self._files - set(ingested_files)
        removed_files = set(ingested_files) - self._files
        if new_files and removed_files and (self._is_view or not self._expires):
            raise InputRewrittenError(
                f"{self} is a view or was rewritten, so its new rows cannot be told from those that"
                " the work folder has. Give a table that only gets new files, or set inputs_expire"
                " if old files are merely deleted."
            )
        return [self.scan_of(new_files)] if new_files else []

    @cached_property
    def _is_view(self) -> bool:
        physical_table_types = ("MANAGED", "EXTERNAL")
        return (
            self._is_table
            and self.spark.catalog.getTable(self._name).tableType
            not in physical_table_types
        )

    @cached_property
    def _files(self) -> set[str]:
        if self.rows is None:
            return set()
        if self._is_view:
            return {f"view as of {uuid.uuid4().hex}"}
        if not self._is_table and (file := Location(self.spark, self._name)).is_file():
            return {f"{file.name} of {file.size()} bytes"}
        return {
            re.search(_FILE_NAME_PATTERN, path)[1] for path in self.rows.inputFiles()
        }
