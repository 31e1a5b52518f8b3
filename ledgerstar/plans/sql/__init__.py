"""Reference SQL (DuckDB dialect) stating what each query returns.

``star.sql`` defines the star schema over the raw extracts as common table
expressions; each ``<query>.sql`` is a final ``SELECT`` over them. Tests
run both the Spark query and this SQL over the same small tables and compare.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "star.sql")


def star_sql(body: str) -> str:
    """``body`` (a final SELECT, optionally led by more CTEs) over the star definitions."""
    star = "\n".join(l for l in _read("star.sql").splitlines() if not l.startswith("--"))
    return f"WITH {star.strip()}\n{body.strip().rstrip(';')}"


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for query ``name`` over tables named like the extracts."""
    return star_sql(_read(f"{name}.sql"))
