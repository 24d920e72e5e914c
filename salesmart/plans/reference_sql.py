"""Reference SQL by query name: the shared WITH list plus the query's statement."""

from __future__ import annotations

from salesmart.plans import baskets_sql, corrections_sql, evidence_sql, ingest_sql, loads_sql, marts_sql, quality_sql, reports_sql

_MODULES = (loads_sql, marts_sql, reports_sql, quality_sql, ingest_sql, baskets_sql, corrections_sql, evidence_sql)


def all_reference_sql() -> dict[str, str]:
    """Complete DuckDB statements keyed by query name."""
    out = {}
    for module in _MODULES:
        for attr, text in vars(module).items():
            if attr.endswith("_SQL") and attr not in ("LOADED_TABLES_SQL", "NORMALIZED_TIME_SQL") \
                    and isinstance(text, str):
                body = text if text.lstrip().startswith(",") else "\n" + text
                out[attr[:-4].lower()] = loads_sql.LOADED_TABLES_SQL + body
    return out


def reference_sql(name: str) -> str:
    return all_reference_sql()[name]
