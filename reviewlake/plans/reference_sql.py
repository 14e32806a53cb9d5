"""Reference SQL (DuckDB dialect) stating what the exact queries return.

Each ``sql/<query>.sql`` file holds the final SELECT of one query; the
shared derived tables in ``sql/analysis_tables.sql`` are prepended as common
table expressions. Tables are referenced by their stored names.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "analysis_tables.sql"


def _sql_dir():
    return resources.files("reviewlake.plans").joinpath("sql")


def with_shared_tables(body: str) -> str:
    """Prefix a query's SQL with the shared derived tables."""
    prelude = _sql_dir().joinpath(_PRELUDE).read_text()
    body = body.strip().rstrip(";")
    if body[:4].upper() == "WITH":
        # The query's own common table expressions extend the shared list.
        body = "," + body[4:]
    return f"WITH {prelude}\n{body}"


def reference_sql() -> dict[str, str]:
    """Query name -> complete SQL over the stored tables."""
    out = {}
    for item in sorted(_sql_dir().iterdir(), key=lambda p: p.name):
        if not item.name.endswith(".sql") or item.name == _PRELUDE:
            continue
        out[item.name[:-4]] = with_shared_tables(item.read_text())
    return out
