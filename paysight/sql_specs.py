"""Plain-SQL statements of what the deterministic queries return.

Each ``<query>.sql`` file sits next to the module that implements the query. It is written
for DuckDB over the stored tables as views named after them (``card_transactions``,
``model_scores``, ``sql_requests``, ...), pins the run date to 2027-01-01 where ages are
involved, and serves as an independent statement of the query's result in the tests.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def spec_files() -> dict[str, Path]:
    """Query name to its SQL file, over the whole package."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def spec_sql(name: str) -> str:
    return spec_files()[name].read_text()


def all_specs() -> dict[str, str]:
    return {name: path.read_text() for name, path in spec_files().items()}
