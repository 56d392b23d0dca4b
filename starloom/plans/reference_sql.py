"""Independent SQL statements of what the star builders and reports compute.

Each ``sql/<query>.sql`` file holds the final SELECT of one query; ``sql/star_base.sql`` holds the
shared definitions (consolidated lines, stacked headers, fact, dimensions) it builds on. The
statements are written for DuckDB over the source tables registered as views under their names,
and serve as test oracles for the Spark plans.
"""

from __future__ import annotations

from importlib import resources

BASE = "star_base"


def _read(name: str) -> str:
    return resources.files("starloom.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    """The full statement for one query: the shared definitions, then its SELECT."""
    base = "\n".join(line for line in _read(BASE).splitlines() if not line.startswith("--"))
    return f"WITH {base}\n{_read(name)}"


def reference_sql() -> dict[str, str]:
    """Every query that has a reference statement, by query name."""
    folder = resources.files("starloom.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] != BASE)
    return {name: statement(name) for name in names}
