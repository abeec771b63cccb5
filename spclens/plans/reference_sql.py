"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each file in `sql/` computes one query's result from the source tables,
registered as views under their own names, with the deployment's scope
written as literals. Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


_INCLUDE = re.compile(r"\{\{(\w+)((?:; [^;}]+ -> [^;}]+)*)\}\}")


def reference_sql(name: str) -> str:
    """The reference statement of query `name`.

    A statement may embed another query's statement as a sub-query by writing
    its name in double braces, e.g. `WITH mt AS ({{measurement_table}})`. Literals of the
    embedded statement can be exchanged: `{{measurement_table; 'T%' -> 'TC%'}}`.
    """
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(_embedded, text)


def _embedded(match: re.Match[str]) -> str:
    text = reference_sql(match.group(1))
    for change in match.group(2).split("; ")[1:]:
        text = text.replace(*change.split(" -> "))
    return text


def reference_names() -> list[str]:
    """Names of all queries that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
