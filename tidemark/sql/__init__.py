"""Reference SQL for the register jobs, one ``.sql`` file per job.

Each file states, in plain SQL over the input tables registered as views
under their table names, what the job of the same name returns.  The test
suite runs them with DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The reference SQL of one job."""
    return (_HERE / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """Every job that has reference SQL, by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
