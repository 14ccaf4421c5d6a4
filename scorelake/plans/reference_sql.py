"""Reference SQL of the jobs whose result SQL can state, for DuckDB.

Each ``sql/{job}.sql`` computes, over the landed feed tables registered as
views under their own names, what the job of the same name returns.  Tests
run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("scorelake.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
