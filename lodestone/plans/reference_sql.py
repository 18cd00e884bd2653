"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is a DuckDB query over the tables registered
as views under their own names.  It states what the query returns, written
independently of the Spark implementation, and the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every bundled ``.sql`` file."""
    folder = resources.files("lodestone.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
