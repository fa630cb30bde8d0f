"""Work tables, projections and previews over the project tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablerecon.operators.preview import preview, select_columns as project
from tablerecon.operators.worktable import work_table
from tablerecon.sources.sinks import save_work_table
from tablerecon.sources.tables import read_table

# The ledger balances work table: per account and currency, accounts first.
BALANCES_NAME = "Saldos por Cuenta"
BALANCES_GROUPS = ("account_code", "currency")
BALANCES_ORDER = (("account_code", "ASC"), ("currency", "DESC"))


def build_work_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows per ledger account and currency (raw values, NULL its own group),
    ordered and numbered, written as ``w_table_saldosPorCuenta``."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    table = work_table(ledger, group_by=BALANCES_GROUPS, order_by=BALANCES_ORDER)
    return save_work_table(table, BALANCES_NAME, out_dir)


def work_table_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw stock load per raw category and region."""
    raw = read_table(spark, data_dir, "raw_inventory")
    return work_table(raw, group_by=("category", "region"))


def work_table_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bank line, ordered by value date newest first, then line id
    (a lower-case 'desc' counts as ascending), with its position."""
    bank = read_table(spark, data_dir, "bank_lines")
    return work_table(bank, order_by=(("value_at", "DESC"), ("line_id", "desc")))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger projected onto a column list as a user typed it."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    return project(ledger, [" currency ", "", "entry_id", "amount"])


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten bank lines with the smallest line id, tagged with their origin."""
    bank = read_table(spark, data_dir, "bank_lines")
    return preview(bank, "finanzas", "bank_lines", n=10, order_by=["line_id"])
