"""DuckDB statements that state what the exact jobs return, one .sql file per job.

They run over the same Parquet tables registered as views under their table names, and serve as
independent oracles in the tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored as `sql/<name>.sql` beside the jobs."""
    return resources.files("tablelearn.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs that have a reference statement."""
    folder = resources.files("tablelearn.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
