"""Job discovery and lookup by name.

A job is a public function whose first two parameters are ``spark`` and ``data_dir``. It accepts
the fields of ``Workspace`` as additional keyword arguments and returns a DataFrame.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "audits",
    "matching",
    "models",
    "plans",
    "reports",
    "sketches",
    "streaming",
)


def jobs() -> dict[str, Job]:
    """Return all request queue jobs, keyed by name and ordered by module."""
    jobs_by_name = {}
    for package in (
        importlib.import_module(f"reknock.{name}") for name in _JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if _is_job(name, member) and member.__module__ == module.name:
                    jobs_by_name[name] = member
    return jobs_by_name


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of the job with default settings, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_path = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
