"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file reads the landed tables as views named after
them (``sentiment_docs``, ``stream_messages``...) and returns the job's rows.
They serve as an independent statement of the job's result in tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
