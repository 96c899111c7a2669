"""DuckDB statements stating what some jobs return, one ``<job name>.sql`` file each.

They are written over the landed tables registered as views under their own
names, and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text for every statement in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
