"""Reference SQL for queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside this module computes what the query of the
same name returns, over views named after the input tables, in a dialect both
Spark SQL and DuckDB accept where possible. Tests run them on DuckDB and
compare with the DataFrame results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every reference SQL file."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
