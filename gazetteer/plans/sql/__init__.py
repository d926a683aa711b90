"""Plain-SQL statements of what the jobs compute, for checking them.

Each ``NAME.sql`` is one query over the parsed views of
``parsed_tables.sql``, written for DuckDB with the landed tables registered as
views under their table names. They are a second, independent statement of
the rules, used by the tests; the jobs themselves run on Spark.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
PRELUDE = "parsed_tables"


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != PRELUDE)


def statement(name: str) -> str:
    """The full statement for ``name``: the parsed views, then its query."""
    prelude = (_HERE / f"{PRELUDE}.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    return prelude.rstrip() + "\n" + body
