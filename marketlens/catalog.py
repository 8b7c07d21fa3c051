"""Job discovery, and reference SQL for the jobs that produce exact results."""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

_ROOT = Path(__file__).parent
_JOB_PACKAGES = (
    "plans.retail",
    "plans.storefront",
    "plans.engagement",
    "plans.visibility",
    "plans.segments",
    "plans.taxonomy",
    "streaming",
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name. Each takes a SparkSession and the input data directory."""
    return discover_jobs(
        *(import_module(f"marketlens.{package}.jobs") for package in _JOB_PACKAGES)
    )


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = [
        _ROOT.joinpath(*name.split("."), "sql") for name in ("sources", *_JOB_PACKAGES)
    ]
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for sql_dir in sql_dirs
        for path in sorted(sql_dir.glob("*.sql"))
    }


def with_shared_ctes(statement: str) -> str:
    """Wrap a statement with the shared CTEs defined in SQL files prefixed with ``_``."""
    ctes = ",\n".join(sql for name, sql in _load_sql_files().items() if name[0] == "_")
    return f"WITH\n{ctes}\nSELECT * FROM (\n{statement}\n)"


def load_sql_statements() -> dict[str, str]:
    """Return a reference DuckDB query over the input tables for each job with an exact result.

    The queries favour readability over performance and share no code with the jobs.
    """
    return {
        name: with_shared_ctes(sql)
        for name, sql in _load_sql_files().items()
        if name[0] != "_"
    }
