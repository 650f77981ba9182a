"""Helpers for comparing results as multisets of rows, ignoring row order."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reknock.schemas import LOG_SCHEMAS

TABLES = ("requests", "profile_index", "dead_letters", *LOG_SCHEMAS)


def to_records(rows: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts, with timezone-aware timestamps."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def to_multiset(rows: DataFrame | pa.Table | Iterable[dict], *columns: str) -> Counter:
    """Count each row, or each combination of ``columns``, rounding floats to 10 significant digits."""
    if isinstance(rows, DataFrame | pa.Table):
        rows = to_records(rows)
    return Counter(
        tuple(_normalize_value(row[name]) for name in columns or row) for row in rows
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value: object) -> object:
    return float(f"{value:.10g}") if isinstance(value, float) else value
