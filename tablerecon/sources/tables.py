"""Reading tables and listing what a data folder or catalog holds.

A *data folder* is a directory with one Parquet dataset per table, named
``<table>.parquet``. Catalog tables (``spark.table``) work the same way for
every operator, since all of them take DataFrames.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablerecon.functions.text import is_identifier, name_is_identifier

# Schemas already inferred for local Parquet paths, keyed by path, modification
# time and size, so reopening an unchanged table skips the footer-reading job.
_SCHEMAS: dict[tuple, StructType] = {}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _local_stamp(path: str) -> tuple | None:
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        return None
    try:
        st = os.stat(parsed.path if parsed.scheme else path)
    except OSError:
        return None
    return (path, st.st_mtime_ns, st.st_size)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """``spark.read.parquet(path)``, reusing the schema of an unchanged local path."""
    stamp = _local_stamp(path)
    if stamp is not None:
        key = (*stamp, spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled", "true"))
        schema = _SCHEMAS.get(key)
        if schema is not None:
            return spark.read.schema(schema).parquet(path)
        df = spark.read.parquet(path)
        _SCHEMAS[key] = df.schema
        return df
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str | None, table: str, schema: str | None = None) -> DataFrame:
    """Scan one table: ``<data_dir>/<table>.parquet``, or the catalog table
    ``schema.table`` when no folder is given. Filters and projections applied
    later are pushed into the Parquet scan by the optimizer."""
    if data_dir is None:
        return spark.table(f"{schema}.{table}" if schema else table)
    return read_parquet(spark, table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in tables}


def column_inventory(spark: SparkSession, tables: dict[str, DataFrame], identifiers_only: bool = True) -> DataFrame:
    """One row per column of each table: ``table_name``, 1-based ``ordinal``
    (counted over all declared columns), ``column_name`` as declared.

    Only schemas are read. Names that are not plain identifiers are left out
    unless ``identifiers_only`` is false.
    """
    rows = [
        (table, ordinal, field.name)
        for table, df in tables.items()
        for ordinal, field in enumerate(df.schema.fields, start=1)
        if not identifiers_only or name_is_identifier(field.name)
    ]
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string")


def stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``name`` of every table in a data folder, found by listing the folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    listed = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [entry.getPath().getName() for entry in listed]
    return spark.createDataFrame([(n.removesuffix(".parquet"),) for n in names if n.endswith(".parquet")], "name string")


def table_inventory(names: DataFrame, identifiers_only: bool = True) -> DataFrame:
    """Base tables sorted by name with their 1-based ``position``.

    ``names`` comes from ``stored_tables`` or ``catalog_tables``. Names that
    are not plain identifiers are left out unless ``identifiers_only`` is false.
    """
    kept = names.where(is_identifier(F.col("name"))) if identifiers_only else names
    # One namespace's table names fit one task.
    return kept.distinct().select(F.col("name").alias("table_name"), F.row_number().over(Window.orderBy("name")).alias("position"))


def folder_tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """The given tables of a data folder, each opened lazily (schemas only)."""
    return {n: read_table(spark, data_dir, n) for n in names}


def catalog_tables(spark: SparkSession, schema: str | None = None) -> DataFrame:
    """Base tables of a catalog namespace (views excluded), as a DataFrame."""
    listed = spark.catalog.listTables(schema) if schema else spark.catalog.listTables()
    rows = [(t.name, t.tableType) for t in listed if not t.isTemporary]
    df = spark.createDataFrame(rows, "name string, table_type string")
    return df.filter(F.col("table_type").isin("MANAGED", "EXTERNAL")).select("name")


def schema_inventory(spark: SparkSession) -> DataFrame:
    """Non-system namespaces of the session catalog, sorted, with their total.

    Falls back to the namespaces that own tables when the listing is empty.
    """
    names = [d.name for d in spark.catalog.listDatabases()]
    if not names:
        names = sorted({t.namespace[0] for t in spark.catalog.listTables() if t.namespace})
    kept = sorted(n for n in names if not n.startswith("pg_") and n not in ("information_schema", "sys"))
    return spark.createDataFrame([(n, len(kept)) for n in kept], "schema_name string, total_schemas int")
