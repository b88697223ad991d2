"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file ``sql/<job>.sql`` reads views named like the raw tables
(``taxi_trips``, ``trip_corrections``, ``trip_csv``, ``order_items``,
``taxi_zones``).  Money is compared in integer hundredths so that rounding
half away from zero is exact on both sides.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text for job ``name``."""
    return resources.files("martwright.plans").joinpath("sql", f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    """Every job that has reference SQL, keyed by job name."""
    folder = resources.files("martwright.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
