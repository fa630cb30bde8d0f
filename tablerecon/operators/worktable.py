"""Work tables: one side of a reconciliation, grouped and ordered.

``work_table`` groups by zero or more columns, counting rows (plus any extra
aggregates), then orders the result by a list of rules and numbers the rows.
Without group columns the rows are copied as they are.

Numbering deals the rows into ranges of the order, whose bounds are sampled
once, sorts each range in parallel and adds up the ranges' row counts, so no
single task holds the whole table and no copy of it is stored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.operators.preview import check_columns
from tablerecon.scratch import written

#: Rows sampled for each range of an order.
SAMPLED = 40


def order_column(column: str, direction: str | None) -> Column:
    """Only a direction of exactly 'DESC' sorts descending, NULLs first;
    anything else sorts ascending with NULLs last (PostgreSQL's order)."""
    if direction == "DESC":
        return F.col(column).desc_nulls_first()
    return F.col(column).asc_nulls_last()


def _hashable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _hashable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_hashable(f.dataType) for f in dtype.fields)
    return True


def row_tiebreak(df: DataFrame) -> Column:
    """A hash of each row's values, to order rows whose sort keys are equal.

    It is deterministic (a re-run cuts the same ranges) and spreads one
    heavily repeated sort value over many ranges instead of one task.
    """
    cols = [F.col(f.name) for f in df.schema.fields if _hashable(f.dataType)]
    return F.xxhash64(*cols) if cols else F.lit(0)


def _sorts_before(order: Sequence[tuple[str, str]], one: Column, other: Column) -> Column:
    """Whether struct ``one`` comes before ``other`` by the rules; false where they tie."""
    before = F.lit(False)
    for i, (_, direction) in reversed(list(enumerate(order))):
        a, b = one[f"k{i}"], other[f"k{i}"]
        if direction == "DESC":
            first = F.coalesce(a > b, a.isNull() & b.isNotNull())
        else:
            first = F.coalesce(a < b, a.isNotNull() & b.isNull())
        before = first | (a.eqNullSafe(b) & before)
    return before


def range_of(df: DataFrame, order: Sequence[tuple[str, str]], ranges: int) -> Column:
    """The number, from 0, of the range of the order that a row of ``df`` falls in.

    The bounds are quantiles of the sort keys, read once from a seeded sample
    of about ``SAMPLED`` rows a range and then fixed in the expression. So it gives a
    row the same range wherever it is evaluated, and every row of a range
    comes before those of the next one. Each row is placed by binary search.
    """
    keys = F.struct(*(F.col(c).alias(f"k{i}") for i, (c, _) in enumerate(order)))
    rows = df.count() if ranges > 1 else 0
    if not rows:
        return F.lit(0)
    share = SAMPLED * ranges / rows
    sample = df if share >= 1 else df.sample(share, seed=7)
    found = [r[0] for r in sample.orderBy(*(order_column(c, d) for c, d in order)).select(F.to_json(keys)).collect()]
    cuts = sorted({len(found) * i // ranges for i in range(1, ranges)} - {0})
    if not cuts:
        return F.lit(0)
    types = df.select(keys.alias("keys")).schema["keys"].dataType
    bounds = F.from_json(F.lit("[" + ",".join(found[i] for i in cuts) + "]"), T.ArrayType(types))
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))))

    def step(at: Column, size: Column) -> Column:
        reached = F.exists(F.array(F.get(bounds, at + size - 1)), lambda bound: ~_sorts_before(order, keys, bound))
        return F.when((at + size <= len(cuts)) & reached, at + size).otherwise(at)

    return F.aggregate(steps, F.lit(0), step)


def number_rows(
    df: DataFrame,
    order: Sequence[tuple[str, str]],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based place of each row, ordered by rules ``(column, direction)``.

    A window without a partition clause would pull every row into one task.
    Instead the rows are dealt into ranges of the order with fixed bounds
    (:func:`range_of`), by default two for each of ``spark.sql.shuffle.partitions``,
    and numbered within each. The row counts of the ranges, one row each,
    become offsets that are broadcast back. Counts and rows read ``df``
    separately, so nothing is copied; ``df`` should be cheap to read again.

    Rows with equal sort keys are further ordered by a hash of their values
    (:func:`row_tiebreak`), so a sort value shared by a third of the rows is
    cut into many ranges rather than sent to one task. Only rows that are
    equal throughout stay together.
    """
    spark = df.sparkSession
    ranges = partitions or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    rules = [*order, ("__tie", "ASC")]
    tied = df.withColumn("__tie", row_tiebreak(df))
    ranged = tied.withColumn("__range", range_of(tied, rules, ranges))
    running = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, 0)
    sizes = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__range", (F.sum("__n").over(running) - F.col("__n")).alias("__offset"))
    within = Window.partitionBy("__range").orderBy(*(order_column(c, d) for c, d in rules))
    placed = ranged.withColumn("__place", F.row_number().over(within))
    return placed.join(F.broadcast(offsets), "__range", "left").select(*columns, (F.col("__offset") + F.col("__place")).alias(name))


def work_table(
    df: DataFrame,
    group_by: Sequence[str] = (),
    order_by: Sequence[tuple[str, str]] = (),
    aggs: Mapping[str, Column] | None = None,
    position: bool = True,
) -> DataFrame:
    """Group ``df`` by ``group_by`` with ``row_count`` (and ``aggs``), then order
    by ``order_by`` rules ``(column, direction)`` and add ``position``.

    Group columns must exist in ``df``; order columns must exist after grouping.
    """
    check_columns(df, group_by, "group")
    if group_by:
        measures = [F.count(F.lit(1)).alias("row_count")]
        measures += [c.alias(n) for n, c in (aggs or {}).items()]
        out = df.groupBy(*group_by).agg(*measures)
    else:
        out = df
    check_columns(out, [c for c, _ in order_by], "order")
    if not order_by:
        return out
    if position:
        # Numbering reads its input more than once; groups are few, rows are not copied.
        return number_rows(written(out) if group_by else out, order_by)
    return out.orderBy(*(order_column(c, d) for c, d in order_by))
