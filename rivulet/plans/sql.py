"""Access to the reference SQL statements stored beside the jobs.

Each ``<job>.sql`` file in this package states, in DuckDB SQL over the same
tables, what the job of that name returns.  They are used as independent checks.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("rivulet.plans").joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files("rivulet.plans").iterdir()
        if p.name.endswith(".sql")
    )
