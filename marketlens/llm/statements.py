"""Simple DuckDB reference queries that define the expected output of some corpus jobs."""

from pathlib import Path


def get_sql_statement(job_name: str) -> str:
    """Return the reference SQL for a job in ``marketlens.llm.jobs`` with its default settings."""
    return (
        Path(__file__)
        .with_name("sql")
        .joinpath(f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )
