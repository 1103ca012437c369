"""Independent reference queries in DuckDB SQL for cross-checking job results.

Each job's query is stored in the ``sql`` directory next to its module and assumes default settings.
It runs against views named after the tables and may use the CTEs in ``plans/sql/shared``. To
override the input of those CTEs, start the query with lines like ``-- input_tickets = file_tickets``.
Timestamps are returned in UTC, without a time zone.
"""

import re
from collections.abc import Mapping
from importlib.resources import files

from citeflow.catalog import Job

_SHARED_SQL_DIR = files("citeflow.plans") / "sql" / "shared"


def get_reference_sql(job: Job) -> str | None:
    """Return the job's self-contained reference query, or None if its result is not exact."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return (
        prepend_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query depends on."""
    input_overrides = dict(re.findall(r"^-- (\w+) = (\w+)$", query, re.MULTILINE))
    ctes = _resolve_ctes(query, input_overrides)
    with_clause = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {with_clause}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_ctes(query: str, input_overrides: Mapping[str, str]) -> dict[str, str]:
    """Recursively collect the CTEs that a query needs, in dependency order."""
    ctes = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
        cte_file = _SHARED_SQL_DIR / f"{name}.sql"
        if name in input_overrides:
            cte_sql = f"SELECT * FROM {input_overrides[name]}\n"
        elif cte_file.is_file():
            cte_sql = cte_file.read_text(encoding="utf-8")
        else:
            continue
        ctes |= {**_resolve_ctes(cte_sql, input_overrides), name: cte_sql}
    return ctes
