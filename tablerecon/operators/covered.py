"""Which entries a combined payment covers.

A payment of several entries is found by its sum: two or three different
entries of one group whose amounts add up to its total.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's code with the search, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Entries of one slice of a group. Sums of pairs take memory by its square.
SLICE = 1000
#: Entries of one amount that are searched. A set takes three of them at most,
#: so with more there is always a second set of the same sum.
ALIKE = 4


def _cents(amount: Column) -> Column:
    return (amount * 100).try_cast("long")


def _slice_count(rows: Column, size: int) -> Column:
    """Slices of a group: a number without a factor of 10, so round amounts spread too."""
    least = F.greatest(F.ceil(rows / size), F.lit(1))
    return F.filter(F.sequence(least, least + 3), lambda n: (n % 2 != 0) & (n % 5 != 0))[0]


def _up_to(last: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), last))


def sets_of_sum(cents: np.ndarray, pairs: tuple[np.ndarray, np.ndarray, np.ndarray], third: np.ndarray, total: int) -> np.ndarray:
    """At most a few of the sets that add up to ``total``, and always two where there are two.

    ``pairs`` holds the sorted sums of two entries and their places, ``third``
    the places of further entries; place -1 stands for none. One row per set.
    """
    sums, one, other = pairs
    wanted = total - np.where(third >= 0, cents[third], 0)
    first = np.searchsorted(sums, wanted, "left")
    # A pair may hold the third entry itself, but no more than ALIKE of them can.
    found = np.minimum(np.searchsorted(sums, wanted, "right") - first, ALIKE + 2)
    at = np.repeat(first, found) + np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    sets = np.stack([one[at], other[at], np.repeat(third, found)], axis=1)
    sets = sets[(sets[:, 2] != sets[:, 0]) & (sets[:, 2] != sets[:, 1])]
    return np.unique(np.sort(sets, axis=1), axis=0)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, totals, counts, ids = [], [], [], []
        for row, task in enumerate(batch.column("task").to_pylist()):
            entries = batch.column("entries")[row].values
            cents, names, slices = (entries.field(f).to_numpy(zero_copy_only=False) for f in ("cents", "entry_id", "slice"))
            a, b, c = (np.flatnonzero(slices == s) for s in task)
            if task[0] == task[1]:
                i, j = np.triu_indices(len(a), 1)
                one, other = a[i], a[j]
            else:
                one, other = np.repeat(a, len(b)), np.tile(b, len(a))
            sums = cents[one] + cents[other]
            order = np.argsort(sums, kind="stable")
            pairs = sums[order], one[order], other[order]
            third = np.append(c, -1) if task[2] == 0 else c
            for total in batch.column("totals")[row].as_py():
                found = sets_of_sum(cents, pairs, third, total)
                if len(found):
                    rows.append(row)
                    totals.append(total)
                    counts.append(min(len(found), 2))
                    ids.append(sorted(int(names[p]) for p in found[0] if p >= 0))
        yield pa.RecordBatch.from_arrays(
            [batch.column("scope").take(pa.array(rows, pa.int64())), pa.array(totals, pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.list_(pa.int64()))],
            names=["scope", "cents", "sets", "entry_ids"],
        )


def covered_entries(payments: DataFrame, entries: DataFrame, group: list[str], size: int = SLICE) -> DataFrame:
    """The two or three ``entries`` that each of ``payments`` covers.

    ``payments`` has ``payment_id``, ``total`` and the ``group`` columns,
    ``entries`` has ``entry_id`` (unique), ``amount`` and the same columns.
    Returns ``payment_id``, ``total``, ``ambiguous`` (more than one set of
    entries has this sum) and ``entry_ids``, the only set, ascending. It is null
    where there are several or none; a null in a group column matches nothing.

    Large groups are cut into slices by the remainder of the amount in cents.
    Two slices and a total leave one slice for the third entry, so each task
    searches three slices for its share of the totals. All sets are searched.
    """
    scope = F.struct(*group).alias("scope")
    whole = lambda rows: rows.dropna(subset=group)
    paid = whole(payments).select(scope, _cents(F.col("total")).alias("cents")).where("cents is not null").distinct()
    alike = F.row_number().over(Window.partitionBy("scope", "cents").orderBy("entry_id"))
    known = whole(entries).select(scope, "entry_id", _cents(F.col("amount")).alias("cents")).where("cents is not null")
    known = known.join(paid.select("scope").distinct(), "scope", "left_semi").withColumn("alike", alike).where(F.col("alike") <= ALIKE)

    rows = known.groupBy("scope").count().union(paid.groupBy("scope").count())
    slices = rows.groupBy("scope").agg(_slice_count(F.max("count"), size).alias("slices"))
    task = lambda *parts: F.sort_array(F.array(*parts), asc=False).alias("task")
    spread = lambda side: side.join(slices, "scope").withColumn("x", _up_to(F.col("slices") - 1)).withColumn("y", _up_to(F.col("x")))
    place = F.pmod("cents", "slices")
    held = spread(known).select("scope", task(place, "x", "y"), F.struct("cents", "entry_id", place.alias("slice")).alias("entry"))
    rest = F.pmod(F.col("cents") - F.col("x") - F.col("y"), F.col("slices"))
    asked = spread(paid).where(rest <= F.col("y")).select("scope", task("x", "y", rest), "cents")

    tasks = held.groupBy("scope", "task").agg(F.collect_list("entry").alias("entries")).join(
        asked.groupBy("scope", "task").agg(F.collect_list("cents").alias("totals")), ["scope", "task"]
    )
    kinds = f"scope {tasks.schema['scope'].dataType.simpleString()}, cents long, sets long, entry_ids array<long>"
    found = tasks.mapInArrow(_search, kinds).groupBy("scope", "cents").agg(F.sum("sets").alias("sets"), F.min("entry_ids").alias("entry_ids"))
    asked_for = payments.select("payment_id", "total", scope, _cents(F.col("total")).alias("cents"))
    return asked_for.join(found, ["scope", "cents"], "left").select(
        "payment_id", "total", F.coalesce(F.col("sets") > 1, F.lit(False)).alias("ambiguous"), F.when(F.col("sets") == 1, F.col("entry_ids")).alias("entry_ids")
    )
