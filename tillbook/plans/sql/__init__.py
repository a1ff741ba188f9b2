"""DuckDB reference queries that define each job's expected output for its default arguments.

The queries share no code with the jobs and favour clarity over performance. Tests run them
against the source tables, registered as views, and compare the results with the jobs' output.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def with_shared_ctes(statement: str) -> str:
    """Wrap `statement` in a query that defines the shared CTEs."""
    shared_ctes = (_SQL_DIR / "_shared.sql").read_text(encoding="utf-8")
    return f"WITH\n{shared_ctes}SELECT * FROM (\n{statement})"


def load_statements() -> dict[str, str]:
    """Return the available reference queries, including the shared CTEs, keyed by job name."""
    files = sorted(_SQL_DIR.glob("[!_]*.sql"))
    return {
        file.stem: with_shared_ctes(file.read_text(encoding="utf-8")) for file in files
    }
