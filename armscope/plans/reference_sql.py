"""Reference SQL (DuckDB dialect) stating what each catalog analysis returns.

The SQL is an independent, row-at-a-time statement of the same rules, written against
views named ``web_events``, ``order_line_items`` and ``arm_labels``. Tests run it on
small tables and compare its rows with the Spark plans. Not every analysis has one. Every
statement shares the CTEs in ``sql/_prelude.sql`` (first exposure, valid events); a statement's own text either continues that ``WITH`` list or is its final
``SELECT``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the analyses that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The complete statement for analysis ``name``."""
    return _text("_prelude").rstrip() + "\n" + _text(name)
