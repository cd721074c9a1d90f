"""Jobs: one function per query, taking a SparkSession and the raw-feed folder."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def sql_text(filename: str) -> str:
    """A DuckDB statement kept beside the jobs as a reference for what a query returns."""
    return (SQL_DIR / filename).read_text()
