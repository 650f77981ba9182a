"""Parquet tables backed by an append-only commit log.

Parquet cannot be updated in place, and overwriting a directory while reading it destroys the data.
Each change is therefore written to its own directory and committed by a numbered marker file such
as ``00000003-replace-run-42.json``. A table consists of the last ``replace``, the changes after it,
and any input files that no ``replace`` has ingested yet. Each change has a label that acts as an
idempotency key, so jobs are safe to rerun.

A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reknock.schemas import check_schema
from reknock.sources.files import Location
from reknock.sources.inputs import InputSnapshot
from reknock.sources.output import MarkedOutput, empty_dataframe

# Holds each row's position in its source file, so ``operators.in_place`` can avoid shuffling it.
ROW_POSITION_COLUMN = "_place"

_LABEL_PATTERN = r"[^\W_][\w.-]*"
_CHANGE_FILE_PATTERN = re.compile(rf"(\d+)-([a-z]+)-({_LABEL_PATTERN})\.json")


class UnfinishedJobError(RuntimeError):
    """Another job holds a claim on the table and must finish before the table can be modified."""


class ConcurrentChangeError(RuntimeError):
    """Another job modified the table after this job read it. Restart this job."""


class Change(NamedTuple):
    kind: str
    label: str
    output: MarkedOutput


class Table:
    """A table whose changes are stored under ``path``.

    Args:
        declared_schema: The required columns. If omitted, the first write determines the schema.
        seed: The input that this table is a working copy of. Columns that are not in
            ``declared_schema`` are preserved.

    A written DataFrame may have extra columns, called annotations. They are stored with the change
    and can be read from its output, but are not part of the table schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared_schema: StructType | None = None,
        *,
        seed: InputSnapshot | None = None,
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.seed = seed
        self._declared = declared_schema or StructType()
        self._n_seen: int | None = None

    def exists(self) -> bool:
        return self._schema(self.changes()) is not None

    def check(self) -> None:
        """Raise ``SchemaError`` if a declared column is missing or mistyped in the input."""
        self._schema([])

    def changes(self) -> list[Change]:
        """Return all committed changes, oldest first."""
        matches = filter(
            None, map(_CHANGE_FILE_PATTERN.fullmatch, self.location.names())
        )
        return [Change(match[2], match[3], self._output(match[0])) for match in matches]

    def find(self, label: str) -> MarkedOutput | None:
        """Return the output of the change with this label, or None if it is not committed."""
        return _find_output_by_label(self.changes(), label)

    def last_replace(self) -> Change | None:
        """Return the latest ``replace`` change, if any."""
        return next((c for c in reversed(self.changes()) if c.kind == "replace"), None)

    def read(
        self,
        *,
        before: str | None = None,
        without: tuple[str, ...] = (),
        row_id: str | None = None,
        annotated: bool = False,
    ) -> DataFrame:
        """Read the current contents of the table.

        Args:
            before: Exclude the change with this label and all later ones, so that a restarted
                job does not read its own writes.
            without: Exclude changes whose labels start with any of these prefixes.
            row_id: Name of a row ID column to add, unique even across exact duplicates. The ID
                is the row's position in its file, so it is stable across task retries.
            annotated: Include the annotation columns of the last ``replace``. They are null for
                rows added later.
        """
        changes = self.changes()
        self._n_seen = len(changes)
        changes = list(takewhile(lambda change: change.label != before, changes))
        active = [
            c
            for c in _changes_since_last_replace(changes)
            if not c.label.startswith(without)
        ]
        if unknown := [c.label for c in active if c.kind not in ("append", "replace")]:
            raise ValueError(
                f"{unknown[0]} in {self.location} is a change of an unknown kind"
            )
        annotated_outputs = [
            c.output for c in active if annotated and c.kind == "replace"
        ]
        plain_outputs = [c.output for c in active if c.output not in annotated_outputs]
        scans = (
            self.seed.scans_beyond(_get_ingested_files(changes)) if self.seed else []
        )
        scans += [self.scan(plain_outputs)] if plain_outputs else []
        scans += [output.read() for output in annotated_outputs]
        if not scans:
            raise FileNotFoundError(
                f"there is no table at {self.seed or self.location}"
            )
        if row_id:
            scans = [scan.withColumn(row_id, row_position()) for scan in scans]
        return reduce(
            lambda acc, df: df.unionByName(acc, allowMissingColumns=True), scans
        )

    def read_placed(self, **options: Any) -> DataFrame:
        """Read with ``ROW_POSITION_COLUMN``, unless the input (e.g. a view) lacks file metadata."""
        has_positions = not self.seed or self.seed.tells_places
        return self.read(
            row_id=ROW_POSITION_COLUMN if has_positions else None, **options
        )

    def read_or_empty(self, **options: Any) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist yet."""
        try:
            return self.read(**options)
        except FileNotFoundError:
            return empty_dataframe(self.spark, self._declared)

    def scan(self, outputs: Sequence[MarkedOutput]) -> DataFrame:
        """Read the given outputs using the table schema, which excludes annotation columns."""
        reader = self.spark.read.schema(
            StructType.fromJson(outputs[-1].summary["table_schema"])
        )
        return reader.parquet(
            *[o.location.path for o in outputs], recursiveFileLookup=True
        )

    def is_as_left_by(self, label: str | None) -> bool:
        """Return whether the table is unchanged since the ``replace`` with this label."""
        changes = self.changes()
        is_last = bool(changes) and changes[-1].label == label
        return is_last and not (
            self.seed and self.seed.scans_beyond(_get_ingested_files(changes))
        )

    def appended(self, label: str) -> DataFrame:
        """Return the rows appended under this label, or an empty DataFrame if there are none."""
        output = self.find(label)
        return output.read() if output else self.read_or_empty().limit(0)

    def create(self) -> None:
        """Create an empty table with the declared schema if the table does not exist."""
        if not self.exists():
            self.replace(empty_dataframe(self.spark, self._declared), "create")

    def append(self, df: DataFrame, label: str, **options: Any) -> int:
        """Append ``df`` and return its row count. An empty append to an existing table is a no-op."""
        output = self._write("append", df, label, **options)
        return output.summary["n_rows"] if output.exists() else 0

    def replace(
        self, df: DataFrame, label: str | None = None, **options: Any
    ) -> MarkedOutput:
        """Replace the table contents with ``df``. Omit the label if the write is safe to repeat."""
        return self._write("replace", df, label or uuid.uuid4().hex, **options)

    def claim(self, label: str) -> Location:
        """Lock the table against other changes until the one with this label is committed.

        A job with multiple writes claims its tables first, so they are unchanged if it restarts.
        Returns a directory for the job's intermediate state.
        """
        self._check_turn(label, self.changes())
        claim_dir = self.location / "claims" / label
        claim_dir.make_folder()
        return claim_dir

    def unfinished(self, prefix: str) -> str | None:
        """Return the label of an open claim with this prefix, if any."""
        return min(
            (c for c in self._claims(self.changes()) if c.startswith(prefix)),
            default=None,
        )

    def draft(self, df: DataFrame, label: str, **options: Any) -> MarkedOutput:
        """Claim the table and stage ``df`` as its next version, hidden until ``adopt`` commits it."""
        metadata = self._notes("replace", df, self.changes())
        self.claim(label)
        return self.drafted(label).write(df, **metadata, **options)

    def draft_without(self, df: DataFrame, condition: Column, label: str) -> DataFrame:
        """Like ``draft``, but split off and return the rows matching ``condition`` in one pass."""
        tagged_df = df.withColumn(
            "_fate", F.when(condition, "leaves").otherwise("stays")
        )
        metadata = self._notes("replace", df, self.changes())
        self.claim(label)
        # Commit both partitions atomically so that a restart cannot reclassify a row.
        split_output = self._output(f"claims/{label}/parts.json")
        split_output.write(tagged_df, partition_by=["_fate"], **metadata)
        split_output.share_with(self.drafted(label), ("_fate", "stays"))
        return split_output.read().filter(F.col("_fate") == "leaves").drop("_fate")

    def drafted(self, label: str) -> MarkedOutput:
        """Return the output that ``draft`` writes to, which may not exist yet."""
        return self._output(f"claims/{label}/draft.json")

    def adopt(self, label: str) -> None:
        """Commit the draft with this label, replacing the table contents."""
        self.drafted(label).share_with(self._next("replace", label, self.changes()))
        self._n_seen = None

    def _output(self, marker: str) -> MarkedOutput:
        return MarkedOutput(self.location / marker, self.location)

    def _schema(self, changes: list[Change]) -> StructType | None:
        """Return the stored schema merged with the input schema, stored columns first."""
        stored_schema = (
            StructType.fromJson(changes[-1].output.summary["table_schema"])
            if changes
            else []
        )
        seed_schema = (
            self.seed.rows.schema if self.seed and self.seed.rows is not None else []
        )
        fields = {field.name: field for field in [*stored_schema, *seed_schema]}
        return StructType(list(fields.values())) if fields else None

    def _notes(self, kind: str, df: DataFrame, changes: list[Change]) -> dict[str, Any]:
        check_schema(f"rows for {self.location}", df.schema, self._declared)
        schema = self._schema(changes) or self._declared or df.schema
        metadata = {"table_schema": schema.jsonValue()}
        if kind == "replace":
            metadata["taken"] = sorted(
                {*(_get_ingested_files(changes) or ()), *(self.seed or ())}
            )
        return metadata

    def _write(
        self, kind: str, df: DataFrame, label: str, **options: Any
    ) -> MarkedOutput:
        changes = self.changes()
        if existing_output := _find_output_by_label(changes, label):
            return existing_output
        commit_if_empty = kind == "replace" or self._schema(changes) is None

        def should_commit(n_rows: int) -> bool:
            self._check_turn(label, self.changes())
            return commit_if_empty or n_rows > 0

        output = self._next(kind, label, changes)
        output.write(
            df, approve=should_commit, **self._notes(kind, df, changes), **options
        )
        self._n_seen = None
        return output

    def _next(self, kind: str, label: str, changes: list[Change]) -> MarkedOutput:
        self._check_turn(label, changes)
        self._n_seen = len(changes)
        return self._output(f"{len(changes) + 1:08d}-{kind}-{label}.json")

    def _claims(self, changes: list[Change]) -> set[str]:
        return set((self.location / "claims").names()) - {
            change.label for change in changes
        }

    def _check_turn(self, label: str, changes: list[Change]) -> None:
        """Raise on an invalid label, another job's open claim, or a concurrent modification."""
        check_label(label)
        if other_claims := self._claims(changes) - {label}:
            raise UnfinishedJobError(
                f"finish {min(other_claims)} first by starting it again,"
                f" or give it up by removing its folder in {self.location}/claims"
            )
        if self._n_seen not in (None, len(changes)):
            raise ConcurrentChangeError(
                f"{changes[-1].label} changed {self.location} meanwhile"
            )


def row_position() -> Column:
    """Return a struct locating a row in a Parquet scan by ``file`` (path hash) and ``row_index``.

    Unlike ``file``, the ``stamp`` field also changes when a file is rewritten at the same path.
    """
    path_hash = F.xxhash64("_metadata.file_path")
    fingerprint = F.xxhash64(
        path_hash, "_metadata.file_size", "_metadata.file_modification_time"
    )
    return F.struct(
        path_hash.alias("file"), "_metadata.row_index", fingerprint.alias("stamp")
    )


def check_label(label: str) -> None:
    """Raise ``ValueError`` unless ``label`` is safe to use as a directory name."""
    if not re.fullmatch(_LABEL_PATTERN, label):
        raise ValueError(
            f"{label!r} may hold only letters, digits and, after one, '.', '_' or '-'"
        )


def _find_output_by_label(changes: list[Change], label: str) -> MarkedOutput | None:
    return next((change.output for change in changes if change.label == label), None)


def _get_ingested_files(changes: list[Change]) -> list[str] | None:
    """Return the input files ingested as of the last ``replace``, or None if there is none."""
    return next(
        (c.output.summary["taken"] for c in reversed(changes) if c.kind == "replace"),
        None,
    )


def _changes_since_last_replace(changes: list[Change]) -> list[Change]:
    start = max(
        (i for i, change in enumerate(changes) if change.kind == "replace"), default=0
    )
    return changes[start:]
