"""Helpers for capturing and inspecting a job's physical plans."""

import re
from collections.abc import Callable
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

# Cartesian and nested-loop joins, row-at-a-time Python UDFs, and aggregates that buffer a whole group in one task.
_UNSCALABLE_PATTERN = (
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|collect_set|percentile\("
)


def run_with_plans(job: Callable[[], DataFrame]) -> tuple[DataFrame, list[str]]:
    """Run the job and return its result and physical plans: one per write, then the result's."""
    write_plans = []

    def capture_plan(write: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, *args, **kwargs):
            write_plans.append(_get_executed_plan(writer._df))
            return write(writer, *args, **kwargs)

        return wrapper

    save = capture_plan(DataFrameWriter.save)
    parquet = capture_plan(DataFrameWriter.parquet)
    with patch.multiple(DataFrameWriter, save=save, parquet=parquet):
        result = job()
    return result, [*write_plans, _get_executed_plan(result)]


def find_unscalable_operators(plans: list[str]) -> list[str]:
    return re.findall(_UNSCALABLE_PATTERN, "".join(plans))


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the FileScan lines that have an Exchange ancestor in the plan tree."""
    scans, exchange_depths = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        exchange_depths = [d for d in exchange_depths if d < depth]
        if re.match(r"\w*Exchange", node):
            exchange_depths.append(depth)
        elif exchange_depths and node.startswith("FileScan"):
            scans.append(node)
    return scans


def _get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
