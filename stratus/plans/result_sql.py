"""DuckDB SQL stating what each query returns, over views named after the tables.

Each file in ``sql/`` is a second, independent statement of a query's result,
used by the test suite to check the Spark jobs. The checks and the flattening of
replies are stated once, in ``shared/replies.sql``, and put in where a file asks for them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
REPLIES = "-- WITH as in shared/replies.sql\n"


def result_sql(name: str) -> str:
    """The SQL text of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text().replace(REPLIES, (SQL_DIR / "shared" / "replies.sql").read_text())


def available() -> list[str]:
    """Names of every query that has result SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
