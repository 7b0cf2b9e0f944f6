"""DuckDB statements of what some queries return, used to test them.

Each lives in a ``<query>.sql`` file beside the operator module that computes
the query, and reads the feed tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def load(name: str) -> str:
    """The statement for query ``name``, found anywhere under the package."""
    matches = sorted(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0].read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
