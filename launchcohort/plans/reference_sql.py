"""Reference SQL (DuckDB dialect) stating what some queries return, used by the tests.

Each ``NAME.sql`` file beside the job code holds the SQL for the query NAME over views named
after the stored tables. ``{NAME}`` stands for the SQL of another file, here or in ``parts/``, and ``{NAME:table=other}`` for
the same SQL over another table.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_OTHER = re.compile(r"\{([a-z]\w*)(?::(\w+)=(\w+))?\}")


def sql_for(name: str) -> str:
    path = _HERE / f"{name}.sql"
    text = (path if path.exists() else _HERE / "parts" / f"{name}.sql").read_text()

    def other(match: re.Match) -> str:
        sql = sql_for(match[1])
        return re.sub(rf"\b{match[2]}\b", match[3], sql) if match[2] else sql

    return _OTHER.sub(other, text)


def all_sql() -> dict[str, str]:
    return {p.stem: sql_for(p.stem) for p in sorted(_HERE.glob("*.sql"))}
