"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each query's SQL lives in ``sql/<query>.sql`` beside this module and reads
the tables as views named after them. The tests compare each query with its
SQL; the two share no code.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("bedside.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
