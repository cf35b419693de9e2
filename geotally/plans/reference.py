"""Reference SQL of the jobs, for checking them with an independent engine.

Each ``sql/<job>.sql`` file states in plain DuckDB SQL what the job of that
name returns, over views named after the stored tables (``geo_tweets``,
``tweet_feed_lines``, ``stop_words``, ``query_texts``). DuckDB's ``lower``
differs from Python's on the dotted capital I and on a final capital sigma,
so the files apply those two rules explicitly before lower-casing.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL of the job ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def jobs_with_reference_sql() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
