"""Column projection and table preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def check_columns(df: DataFrame, columns: Sequence[str], role: str = "") -> None:
    """Raise when a named column is not in ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        what = f"{role} columns" if role else "columns"
        raise ValueError(f"unknown {what}: {', '.join(missing)}")


def clean_column_list(columns: Sequence[str | None]) -> list[str]:
    """Trim names and drop blank entries, keeping the given order."""
    return [c.strip() for c in columns if c is not None and c.strip()]


def select_columns(df: DataFrame, columns: Sequence[str | None]) -> DataFrame:
    """Project ``df`` onto a user's column list: names trimmed, blanks skipped,
    order kept. An unknown name is an error."""
    names = clean_column_list(columns)
    if not names:
        raise ValueError("the column list names no column")
    check_columns(df, names)
    return df.select(*names)


def preview(
    df: DataFrame,
    schema: str,
    table: str,
    n: int = 10,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Up to ``n`` rows, each tagged with ``_watcher``: schema, tableName,
    0-based rowIndex and rowCount (rows in the preview).

    With ``order_by`` the preview is the first ``n`` rows in that order (a
    top-k: each task keeps its own best ``n`` before one task merges them);
    without it, any ``n`` rows. An empty table gives an empty preview.
    """
    if order_by:
        check_columns(df, order_by)
        head = df.orderBy(*order_by).limit(n)
        order = [F.col(c) for c in order_by]
    else:
        head = df.limit(n)
        order = [F.monotonically_increasing_id()]
    w = Window.orderBy(*order)
    # The window runs over at most n rows.
    tagged = head.withColumn("__index", F.row_number().over(w) - 1).withColumn(
        "__count", F.count(F.lit(1)).over(Window.partitionBy())
    )
    watcher = F.struct(
        F.lit(schema).alias("schema"),
        F.lit(table).alias("tableName"),
        F.col("__index").cast("int").alias("rowIndex"),
        F.col("__count").cast("int").alias("rowCount"),
    )
    return tagged.select(*df.columns, watcher.alias("_watcher"))
