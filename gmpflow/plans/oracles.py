"""DuckDB SQL that states the result of the jobs expressible as plain SQL.

Each ``sql/<job>.sql`` file reads the stored tables registered as views under their
own names and returns exactly the job's columns. Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
