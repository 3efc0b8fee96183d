"""DuckDB statements of what some jobs return, used to test them.

Each ``sql/<name>.sql`` file states the result of the job ``<name>`` over
the input tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL, for every job with a stated result."""
    folder = resources.files("sessionlens.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
