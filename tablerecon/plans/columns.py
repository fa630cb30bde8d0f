"""The column registry of the four data tables, and what a data folder holds.

The registry tracks the columns of ``ledger_entries``, ``bank_lines``,
``raw_inventory`` and ``raw_partners``: which are new, which vanished, one
sample value each, and user notes that survive every sync.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.functions.text import is_identifier
from tablerecon.operators import registry as G
from tablerecon.session import output_root
from tablerecon.sources.sinks import latest_snapshot, write_snapshot
from tablerecon.sources.tables import column_inventory as list_columns
from tablerecon.sources.tables import read_table
from tablerecon.sources.tables import stored_tables, table_inventory as list_tables

REGISTRY = "column_registry"
SYNCED_TABLES = ("ledger_entries", "bank_lines", "raw_inventory", "raw_partners")
FOLDER_TABLES = (
    "ledger_entries", "bank_lines", "raw_inventory", "raw_partners",
    "ingest_config", "column_registry", "recon_requests",
)
HEADER_COLUMN = "header"
SNAPSHOTS, DRIFT = "column_registry_snapshots", "column_registry_drift"
SEEN_AT = "2026-07-01 00:00:00"


def _seen_at():
    return F.to_timestamp_ntz(F.lit(SEEN_AT))


def _sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in SYNCED_TABLES}


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRY)


def registry_transpose_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid columns of the four data tables as rows, from their schemas."""
    return G.transpose_headers(spark, _sources(spark, data_dir))


def registry_sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sample value per column, all from the row with the smallest first-column value."""
    return G.sample_values(_sources(spark, data_dir))


def registry_classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live column marked new or known to the registry."""
    heads = G.transpose_headers(spark, _sources(spark, data_dir))
    return G.classify_columns(heads, _registry(spark, data_dir))


def registry_deprecate_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with vanished columns of the synced tables marked not current."""
    heads = G.transpose_headers(spark, _sources(spark, data_dir))
    return G.deprecate_missing(_registry(spark, data_dir), heads, SYNCED_TABLES)


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with every live column inserted or refreshed."""
    spark_sources = _sources(spark, data_dir)
    live = G.live_columns(spark, spark_sources)
    return G.upsert_registry(_registry(spark, data_dir), live, _seen_at(), HEADER_COLUMN)


def _sync(spark: SparkSession, data_dir: str) -> G.SyncResult:
    return G.sync_registry(_registry(spark, data_dir), _sources(spark, data_dir), _seen_at(), HEADER_COLUMN)


def _write_sync(result: G.SyncResult, root: str) -> DataFrame:
    written = write_snapshot(result.registry, f"{root}/{SNAPSHOTS}")
    write_snapshot(result.summary, f"{root}/{DRIFT}")
    return written


def sync_delivery(registry: DataFrame, sources: dict[str, DataFrame], seen_at: Column, out_dir: str) -> DataFrame:
    """Sync the newest registry snapshot under ``out_dir`` with a delivery of
    the source tables; the first run starts from ``registry``.

    The new registry becomes the next snapshot, and the drift against the one
    before is written beside it, so each run reports only what changed since
    the last.
    """
    last = latest_snapshot(registry.sparkSession, f"{out_dir}/{SNAPSHOTS}")
    start = registry if last is None else last
    return _write_sync(G.sync_registry(start, sources, seen_at, HEADER_COLUMN), out_dir)


def registry_sync(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sync the registry and write the result as a new snapshot version of
    ``column_registry_snapshots``; the previous version stays readable until
    the new one is complete. The drift summary is written beside it."""
    root = out_dir or output_root(spark)
    return _write_sync(_sync(spark, data_dir), root)


def registry_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per synced table: columns detected, new, refreshed and deprecated by a sync."""
    return _sync(spark, data_dir).summary


def valid_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which registered column names are plain SQL identifiers."""
    reg = _registry(spark, data_dir)
    return reg.select("table_name", "source_column", is_identifier(F.col("source_column")).alias("valid"))


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared columns of the seven project tables, valid names only."""
    return list_columns(spark, {t: read_table(spark, data_dir, t) for t in FOLDER_TABLES})


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project's base tables that the data folder holds, sorted, valid names only."""
    return list_tables(stored_tables(spark, data_dir).where(F.col("name").isin(*FOLDER_TABLES)))
