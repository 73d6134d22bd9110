"""DuckDB SQL reference queries that define the exact expected results of the jobs.

``sql/<job>.sql`` is a simple, unoptimised implementation that the tests compare with the job's
output. A ``${name}`` placeholder expands to the shared steps in ``sql/steps/<name>.sql``.
The statements expect the warehouse's tables as views of the same names.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def _expand_step_placeholders(sql: str) -> str:
    def load_step(match: re.Match) -> str:
        return _expand_step_placeholders(
            (_SQL_DIR / "steps" / f"{match[1]}.sql")
            .read_text(encoding="utf-8")
            .rstrip()
        )

    return re.sub(r"\$\{(\w+)\}", load_step, sql)


def load_sql_statement(job_name: str) -> str | None:
    """Load a job's SQL with placeholders expanded, or return ``None`` if it has no exact reference query."""
    sql_file = _SQL_DIR / f"{job_name}.sql"
    return (
        _expand_step_placeholders(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
