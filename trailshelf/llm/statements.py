"""Reference DuckDB queries that give tests the exact expected results of corpus jobs expressible in SQL.

The queries require ``documents`` and ``benchmark`` views and are not designed to scale.
"""

from __future__ import annotations

from importlib.resources import files


def load_sql_statement(job_name: str) -> str | None:
    """Return the contents of ``sql/<job_name>.sql``, or ``None`` if the file does not exist."""
    sql_file = files(__package__) / "sql" / f"{job_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
