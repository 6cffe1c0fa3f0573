"""Reference SQL: each job stated as DuckDB SQL over the raw tables.

The SQL files beside this module restate what a job returns in plain set-based
SQL (a global ``row_number`` for ids, correlated subqueries for repeats) so the
Spark plans can be checked against an independent formulation.  Most reports
share ``warehouse_views.sql``, which builds stage, dimensions and fact as
common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
VIEWS_FILE = "warehouse_views.sql"

# Jobs whose SQL reads only the raw tables.
RAW_ONLY = frozenset({
    "district_lookups_load", "export_overlap_estimates", "export_repeat_report", "export_year_inventory", "feed_column_profile",
})


def _compose(views: str, query: str) -> str:
    body = query.strip()
    if body.upper().startswith("WITH "):
        return f"{views.rstrip()},\n{body[5:]}"
    return f"{views.rstrip()}\n{body}"


def reference_queries() -> dict[str, str]:
    """Job name to complete DuckDB SQL."""
    views = (SQL_DIR / VIEWS_FILE).read_text()
    out: dict[str, str] = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        name = path.stem
        if path.name == VIEWS_FILE:
            continue
        text = path.read_text()
        out[name] = text.strip() if name in RAW_ONLY else _compose(views, text)
    return out
