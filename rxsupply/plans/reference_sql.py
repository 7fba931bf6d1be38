"""Reference SQL: an independent DuckDB statement of what each query returns.

Each ``sql/<query>.sql`` file is a SELECT over the common table expressions in
``sql/base_tables.sql`` (the base tables, the enriched table and the uncleaned notebook
tables, all derived from the landed sources). :func:`reference_sql` joins the two into one
runnable statement over views named ``ndc_directory``, ``shortage_notices`` and
``shortage_revisions``. Tests run these statements and compare the Spark results with them.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("rxsupply.plans").joinpath("sql")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name != "base_tables.sql")


def reference_sql(name: str) -> str:
    base = _SQL.joinpath("base_tables.sql").read_text()
    body = _SQL.joinpath(f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH\n{base}\nSELECT * FROM (\n{body}\n) AS result"
