"""Relational databases as sources: partitioned table reads and catalog listings.

A JDBC read is split into ``num_partitions`` range queries on a numeric or
date column, so every executor pulls its own slice in parallel. The bounds
come from one ``min``/``max`` query that the database answers itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYSTEM_SCHEMAS = ("information_schema",)
SYSTEM_PREFIX = "pg_"


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def check_port(port: int) -> int:
    if not 1 <= int(port) <= 65535:
        raise ValueError(f"port must lie in 1-65535, not {port}")
    return int(port)


def postgres_url(host: str, port: int, database: str) -> str:
    if not host or not database:
        raise ValueError("host and database are required")
    return f"jdbc:postgresql://{host}:{check_port(port)}/{database}"


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 64,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole table, in parallel range partitions when a partition column is given."""
    reader = _reader(spark, url, properties).option("fetchsize", str(fetch_size))
    if partition_column is None:
        return reader.option("dbtable", table).load()
    bounds = (
        _reader(spark, url, properties)
        .option("query", f"SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {table}")
        .load()
        .collect()[0]
    )
    if bounds["lo"] is None:
        return reader.option("dbtable", table).load()
    return (
        reader.option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"]))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def jdbc_schemas(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Non-system schemas, sorted, with their total; falls back to the schemas
    that own tables when the schema listing is empty or fails."""
    def listing(query: str) -> DataFrame:
        return _reader(spark, url, properties).option("query", query).load()

    def non_system(df: DataFrame) -> DataFrame:
        name = F.col("schema_name")
        return df.filter(~name.startswith(SYSTEM_PREFIX) & ~name.isin(*SYSTEM_SCHEMAS)).distinct()

    try:
        names = non_system(listing("SELECT schema_name FROM information_schema.schemata"))
        if names.limit(1).count() == 0:
            raise LookupError("no schemas listed")
    except Exception:
        names = non_system(listing("SELECT DISTINCT table_schema AS schema_name FROM information_schema.tables"))
    total = names.count()
    return names.orderBy("schema_name").withColumn("total_schemas", F.lit(total))


def jdbc_tables(spark: SparkSession, url: str, schema: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Base tables of one schema (views excluded), sorted."""
    query = (
        "SELECT table_name FROM information_schema.tables "
        f"WHERE table_schema = '{schema.replace(chr(39), chr(39) * 2)}' AND table_type = 'BASE TABLE'"
    )
    return _reader(spark, url, properties).option("query", query).load().orderBy("table_name")
