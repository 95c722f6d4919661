"""Reference SQL of the jobs, for tests.

Each ``sql/<job>.sql`` file states in DuckDB SQL what the job of that name returns,
over the input tables registered as views under their own names.  Tests run the SQL
and the Spark job on the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL of its result."""
    folder = resources.files("factorpanel.jobs").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
