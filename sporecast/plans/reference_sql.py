"""Reference SQL for the specimen jobs, written for DuckDB.

Each ``<query>.sql`` file beside this module states, independently of the
Spark code, what the job of the same name returns, over views named after
the tables (``specimens``, ``predict_requests``, ...).  Shared definitions
live in ``<name>.cte.sql`` fragments; a query that needs them starts with
``-- with: name, ...`` and is expanded into one ``WITH`` statement.

The tests run these statements in DuckDB and compare their results with the
Spark jobs'.  Jobs whose result is an estimate (sketches) have an exact
statement under a different name, compared within the allowed error.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _fragment(name: str) -> str:
    return (_HERE / f"{name}.cte.sql").read_text().strip()


def reference_sql(name: str) -> str:
    """The expanded statement of ``<name>.sql``."""
    text = (_HERE / f"{name}.sql").read_text()
    lines = text.splitlines()
    if lines and lines[0].startswith("-- with:"):
        names = [n.strip() for n in lines[0][len("-- with:"):].split(",")]
        body = "\n".join(lines[1:]).strip()
        ctes = ",\n".join(_fragment(n) for n in names)
        # A body may open with ", more_ctes AS (...)" to extend the shared ones.
        return f"WITH {ctes}\n{body}"
    return text.strip()


def all_reference_sql() -> dict[str, str]:
    """Every query statement by job name (fragments excluded)."""
    names = sorted(p.name[: -len(".sql")] for p in _HERE.glob("*.sql") if not p.name.endswith(".cte.sql"))
    return {n: reference_sql(n) for n in names}
