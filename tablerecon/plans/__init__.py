"""Ready-made jobs over a data folder of Parquet tables.

Each job is a function ``(spark, data_dir) -> DataFrame``. Jobs that write a
table take ``out_dir`` (default: the session's output root, see
:mod:`tablerecon.session`) and return the table read back.

* :mod:`.ledger`: reconciling ledger entries against bank statement lines.
* :mod:`.matching`: proposed matches, changes between cut-offs, fitting columns.
* :mod:`.settlement`: settling open lines one to one, mistyped and quoted references, control totals.
* :mod:`.requests`: stored reconciliation requests (parsing, checks, batch runs).
* :mod:`.stock`: refining raw stock and partner loads from the ingest config.
* :mod:`.columns`: the column registry and table and column inventories.
* :mod:`.work`: work tables, projections and previews.

Beside some jobs lies a ``<job>.sql`` file: the same result written as plain
SQL over views named after the tables, which the tests run in DuckDB as an
independent check.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    """The plain-SQL statement of a job, if it has one."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
