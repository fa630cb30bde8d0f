"""The column registry: one row per (table, source column), tracking drift.

A sync turns the headers of the source tables into rows, takes one sample
value per column (all from the same row of each table), and merges them into
the registry in one full outer join on ``(table_name, source_column)``:

* live columns are registered or refreshed: header, sample, time, current;
* registry rows of synced tables whose column vanished are deprecated
  (``is_current`` false), never deleted;
* rows of other tables and every user column (such as ``note``) are kept.

Headers come from schemas, so their size is the number of columns, not rows.
Samples are a global ``min_by`` aggregate per table: partial aggregation in
every task, one row per table at the end, and still one row for an empty
table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tablerecon.scratch import written

KEY = ("table_name", "source_column")
REQUIRED_COLUMNS = ("table_name", "source_column", "sample_value", "last_seen_at", "is_current")
# The header column may be any column of the registry except these.
RESERVED_HEADER_COLUMNS = ("table_name", "sample_value", "last_seen_at", "is_current")
KNOWN, NEW = "known", "new"
LIVE_SCHEMA = "table_name string, source_column string, header string, ordinal int, sample_value string"
_UNSET = object()


def check_registry(registry: DataFrame, header_column: str) -> None:
    missing = [c for c in REQUIRED_COLUMNS if c not in registry.columns]
    if missing:
        raise ValueError(f"the registry lacks required columns: {', '.join(missing)}")
    if header_column in RESERVED_HEADER_COLUMNS:
        raise ValueError(f"{header_column!r} is reserved and cannot be the header column")
    if header_column not in registry.columns:
        raise ValueError(f"the header column {header_column!r} is not a registry column")


def check_sources(sources: Mapping[str, DataFrame | None]) -> None:
    """A missing source table would deprecate all its columns: refuse it."""
    gone = [t for t, df in sources.items() if df is None]
    if gone:
        raise ValueError(f"source tables not found: {', '.join(gone)}")


def smallest_key(df: DataFrame, order_by: str | None = None):
    """The smallest value of ``order_by`` (default: the first column), or
    None for an empty table: one column read, partial aggregation in every
    task, one value back."""
    key = order_by or df.columns[0]
    return df.agg(F.min(key)).collect()[0][0]


# Tables whose smallest key is looked up at the same time; each lookup is a
# Spark job of its own, so small tables do not wait on each other.
CONCURRENT_LOOKUPS = 8


def classify_columns(headers: DataFrame, registry: DataFrame) -> DataFrame:
    """Mark each live column ``known`` (any registry row, deprecated ones
    included) or ``new``. Names compare exactly."""
    known = registry.select(*KEY).distinct().withColumn("__known", F.lit(True))
    return headers.join(known, list(KEY), "left").select(
        *KEY, F.when(F.col("__known"), F.lit(KNOWN)).otherwise(F.lit(NEW)).alias("status")
    )


def _synced(tables: Sequence[str]) -> Column:
    return F.col("table_name").isin(*tables)


def _incoming(headers: DataFrame) -> DataFrame:
    cols = [*KEY, F.lit(True).alias("__live")]
    if "sample_value" in headers.columns:
        cols.append(F.col("sample_value").alias("__sample"))
    return headers.select(*cols)


def deprecate_missing(registry: DataFrame, headers: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Set ``is_current`` false on rows of the synced ``tables`` whose column is
    gone and whose flag is true or NULL; everything else stays as it was."""
    live = headers.select(*KEY).distinct().withColumn("__live", F.lit(True))
    joined = registry.join(live, list(KEY), "left")
    gone = _synced(tables) & F.col("__live").isNull() & ~F.col("is_current").eqNullSafe(False)
    return joined.select(
        *[F.when(gone, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current" else F.col(c) for c in registry.columns]
    )


@dataclass
class SyncResult:
    registry: DataFrame
    summary: DataFrame


def _merge(
    registry: DataFrame,
    live: DataFrame,
    tables: Sequence[str],
    header_column: str,
    seen_at: Column,
    deprecate: bool,
) -> DataFrame:
    """The full outer merge behind upsert and sync, plus change markers."""
    old = registry.withColumn("__old", F.lit(True))
    incoming = _incoming(live)
    joined = old.join(incoming, list(KEY), "full")
    is_live = F.col("__live").isNotNull()
    gone = (
        F.col("__old").isNotNull() & ~is_live & _synced(tables) & ~F.col("is_current").eqNullSafe(False)
        if deprecate
        else F.lit(False)
    )
    cols = []
    for c in registry.columns:
        if c in KEY:
            cols.append(F.col(c))
        elif c == header_column:
            cols.append(F.when(is_live, F.col("source_column")).otherwise(F.col(c)).alias(c))
        elif c == "sample_value":
            cols.append(F.when(is_live, F.col("__sample")).otherwise(F.col(c)).alias(c))
        elif c == "last_seen_at":
            cols.append(F.when(is_live, seen_at).otherwise(F.col(c)).alias(c))
        elif c == "is_current":
            cols.append(F.when(is_live, F.lit(True)).when(gone, F.lit(False)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    cols += [
        is_live.alias("__is_live"),
        (is_live & F.col("__old").isNull()).alias("__is_new"),
        gone.alias("__is_deprecated"),
    ]
    return joined.select(*cols)


def upsert_registry(
    registry: DataFrame,
    live: DataFrame,
    seen_at: Column,
    header_column: str = "header",
) -> DataFrame:
    """Insert or refresh live columns on (table_name, source_column): header,
    sample (a NULL sample replaces an old one), time and current flag. Rows
    matching no live column stay exactly as they were."""
    check_registry(registry, header_column)
    merged = _merge(registry, live, (), header_column, seen_at, deprecate=False)
    return merged.select(*registry.columns)


def drift_summary(merged: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Per synced table: columns detected, new, updated (detected minus new)
    and deprecated by this run."""
    spark = merged.sparkSession
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    counts = merged.filter(_synced(tables)).groupBy("table_name").agg(
        F.count_if("__is_live").alias("columns_detected"),
        F.count_if("__is_new").alias("new_columns"),
        F.count_if("__is_deprecated").alias("deprecated_columns"),
    )
    out = names.join(counts, "table_name", "left").select(
        "table_name",
        F.coalesce("columns_detected", F.lit(0)).cast("bigint").alias("columns_detected"),
        F.coalesce("new_columns", F.lit(0)).cast("bigint").alias("new_columns"),
        F.coalesce("deprecated_columns", F.lit(0)).cast("bigint").alias("deprecated_columns"),
    )
    return out.select(
        "table_name", "columns_detected", "new_columns",
        (F.col("columns_detected") - F.col("new_columns")).alias("updated_columns"),
        "deprecated_columns",
    )
