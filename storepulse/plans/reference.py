"""Reference SQL statements that state what a job returns.

Each ``sql/<job>.sql`` file is a DuckDB statement over views named after the
eight tables.  They document a job's result in plain SQL and let tests check
the Spark plan against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    folder = resources.files("storepulse.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference statement of job ``name``."""
    return (resources.files("storepulse.plans") / "sql" / f"{name}.sql").read_text()
