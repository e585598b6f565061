"""Reference SQL for the catalog's jobs, one DuckDB file per job in ``sql/``.

Each file states what its job returns, computed straight from the three
input tables registered as views (page_lines, entity_lines, entity_feed).
The queries share no code with the Spark jobs, so tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def query(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_queries() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
