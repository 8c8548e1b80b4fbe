"""DuckDB SQL stating what some queries return, used to test the Spark jobs.

Each ``<query>.sql`` file reads the catalog tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def duckdb_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
