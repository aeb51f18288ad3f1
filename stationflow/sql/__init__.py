"""Reference SQL for reports whose result plain SQL can state.

Each ``{name}.sql`` file computes, in standard SQL over the stored tables
(registered as views under their table names), what the job of the same name
in :mod:`stationflow.jobs` returns.  The test suite runs them on DuckDB and
compares the rows with the Spark jobs.  They are specifications, not an
execution path: the jobs never run them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
