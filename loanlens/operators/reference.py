"""Reference SQL of the queries, for checking the DataFrame jobs.

Each ``<name>.sql`` file beside this module states, in plain SQL over the
landing tables (``application_train``, ``bureau``, ``previous_application``,
``credit_card_balance``), what one relation or query returns. A file may
name other relations of this folder; :func:`reference_sql` inlines those as
common table expressions so the result runs on its own in any engine that
reads the landing tables, such as DuckDB.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent

# Relations that other SQL files may name, in dependency order.
SHARED_RELATIONS = (
    "stg_applications", "stg_bureau", "stg_previous_applications", "stg_credit_card_balance",
    "int_application_metrics", "int_bureau_metrics", "int_credit_card_metrics",
    "int_bureau_aggregated", "int_previous_applications_aggregated", "int_credit_card_aggregated",
    "application_features",
    "check_bureau_orphans", "check_positive_amounts", "check_duplicate_applications",
    "check_age_range", "quality_failure_rows",
)


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _references(text: str) -> set[str]:
    return {r for r in SHARED_RELATIONS if re.search(rf"\b{r}\b", text)}


def reference_sql(name: str) -> str:
    """Self-contained SQL of ``name`` with every relation it names inlined."""
    body = sql_text(name)
    needed: set[str] = set()
    pending = _references(body) - {name}
    while pending:
        rel = pending.pop()
        if rel in needed:
            continue
        needed.add(rel)
        pending |= _references(sql_text(rel)) - needed - {rel}
    ctes = [f"{rel} AS (\n{sql_text(rel)}\n)" for rel in SHARED_RELATIONS if rel in needed]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n) AS result"
