"""Reference SQL of the queries whose results plain SQL can state, for checking the Spark jobs.

Each statement runs in DuckDB over the raw tables registered as views under their own names.
They restate what a job returns, independently of how the job computes it; the statements live
in ``*_sql`` modules beside the operators they check.
"""

from __future__ import annotations


def all_queries() -> dict[str, str]:
    """Query name -> SQL text."""
    from adresnik.operators import normalize_sql, profiles_sql, reconcile_sql
    from adresnik.sources import landing_sql, xml_records_sql

    out: dict[str, str] = {}
    for module in (normalize_sql, profiles_sql, reconcile_sql, xml_records_sql, landing_sql):
        out.update(module.QUERIES)
    return out
