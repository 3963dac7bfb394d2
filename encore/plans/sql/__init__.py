"""SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file beside this one computes the job of the same name
from the data folder's tables, registered as views under their table names.
Times are read in UTC. The tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Job name to the SQL text of its expected result."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
