"""Mixing sources to target weights by balanced sampling.

Each source gets a share of the words to take. A document is then taken a
whole number of times, plus once more with a probability. The cube method
settles these probabilities: it moves those of a few documents at a time along
a direction that changes neither the expected number of documents nor the
expected number of words, until one of them is 0 or 1. So the sample meets
both totals, not only on average.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablerecon.scratch import written

WEIGHTS = (3.0, 1.0, 2.0)
#: Words to take, as a share of all words; and times that a document is taken at most.
SHARE, MOST = 1.5, 2.0
#: Documents that one task balances together. What it can't settle goes on to the next round.
GROUP = 1000
#: Documents of a group, from the largest to the smallest, that are left for
#: last. Some choice of them meets almost any total.
HELD_BACK = 10


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``n_docs``, ``target``.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null
    last, weigh 3, 1, 2 and so on. They share ``SHARE`` of all words by
    weight, but none more than ``MOST`` times its own; the rest is shared
    again by weight. All targets are then min(cap, level * weight), and the
    level is the largest that any set of capped sources gives. One row per
    source is ordered in one task, never the documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")))
    weighed = weighed.withColumn("cap", MOST * F.col("source_size"))
    everything = Window.partitionBy()
    below = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * SHARE
    capped = lambda column: F.coalesce(F.sum(column).over(below), F.lit(0.0))
    level = (total - capped("cap")) / (F.sum("weight").over(everything) - capped("weight"))
    weighed = weighed.withColumn("level", level)
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return weighed.select("source", "source_size", "n_docs", target.alias("target"))


def _move(units: list[int], direction: tuple[float, ...], chance: list[float], draw: float) -> list[int]:
    """Step along a direction, either way, until a unit is settled; returns the others.

    The two ways are drawn so that no probability changes on average.
    """
    ahead = [((1 - chance[u]) if d > 0 else chance[u]) / abs(d) for u, d in zip(units, direction, strict=True) if d]
    back = [(chance[u] if d > 0 else (1 - chance[u])) / abs(d) for u, d in zip(units, direction, strict=True) if d]
    step = min(ahead) if draw * (min(ahead) + min(back)) < min(back) else -min(back)
    for u, d in zip(units, direction, strict=True):
        moved = chance[u] + step * d
        chance[u] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
    return [u for u in units if 0 < chance[u] < 1]


def settle(chance: np.ndarray, size: np.ndarray, random: np.random.Generator, land: bool) -> np.ndarray:
    """Move probabilities to 0 or 1 by the cube method, in the given order.

    Three documents have one direction that keeps both the sum of their
    probabilities and of the words they stand for. So at most two of them stay
    between 0 and 1, beside ``HELD_BACK`` that aren't moved. With ``land`` this
    small rest is settled too, by the choice among all whose words, and then
    number, come nearest to what is expected of them.
    """
    chance, sizes = chance.tolist(), size.tolist()
    draws = random.random(len(chance))
    active: list[int] = []
    held = set(np.linspace(0, len(chance) - 1, HELD_BACK).astype(int).tolist())
    for unit in range(len(chance)):
        if 0 < chance[unit] < 1 and unit not in held:
            active.append(unit)
        if len(active) == 3:
            a, b, c = (sizes[u] for u in active)
            active = _move(active, (float(c - b), float(a - c), float(b - a)) if not a == b == c else (1.0, -1.0, 0.0), chance, draws[unit])
    settled = np.array(chance)
    if land:
        rest = np.flatnonzero((settled > 0) & (settled < 1))
        choices = (np.arange(1 << len(rest))[:, None] >> np.arange(len(rest))) & 1
        words, number = np.abs((choices - settled[rest]) @ size[rest]), np.abs((choices - settled[rest]).sum(1))
        settled[rest] = choices[np.lexsort([number, np.round(words, 6)])[0]]
    return settled


def mix(documents: DataFrame, seed: int = 11) -> DataFrame:
    """How often to take each document so that every source meets its target.

    ``documents`` has ``doc_id``, ``source`` and ``size`` (its words); other
    columns are ignored. Returns these with ``source_size``, ``target`` (both
    of the source) and ``copies``. Rows equal in all three columns are one
    unit: one row comes back for them, and its copies hold for each. Null ids
    and sources are values like others, a null size counts as 0. Reruns give
    the same copies. Sources of any size are balanced in groups of ``GROUP``
    documents, whose unsettled probabilities are grouped again, round by round.
    """
    units = written(documents.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")))
    targets = written(source_targets(units))
    rounds, largest = 1, targets.agg(F.max("n_docs")).first()[0] or 0
    while largest > GROUP:
        rounds, largest = rounds + 1, (HELD_BACK + 2) * -(-largest // GROUP)

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = units.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")).withColumnRenamed("source", "from")
    units = units.join(targets, F.col("from").eqNullSafe(F.col("source"))).drop("from").withColumn("ratio", F.greatest(F.lit(0.0), F.least(ratio, F.lit(MOST))))
    units = units.select("doc_id", "source", "size", "rows", "source_size", "target", F.ceil(F.col("n_docs") / GROUP).alias("groups"), F.floor("ratio").alias("copies"), (F.col("ratio") - F.floor("ratio")).alias("chance"))
    schema = units.schema

    def balance(land: bool):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
            random = np.random.default_rng([seed, len(group), int(group["size"].sum())])
            settled = settle(group["chance"].to_numpy(), (group["size"] * group["rows"]).to_numpy(), random, land)
            return group.assign(copies=group["copies"] + (settled == 1), chance=np.where(settled == 1, 0.0, settled))

        return run

    done = None
    for last in [False] * (rounds - 1) + [True]:
        grouped = units.groupBy("source", F.pmod(F.xxhash64("doc_id", "size"), "groups").alias("group"))
        settled = grouped.applyInPandas(balance(last), schema)
        if last:
            return (done.union(settled) if done is not None else settled).drop("rows", "groups", "chance")
        settled = written(settled)
        done = settled.where("chance = 0") if done is None else done.union(settled.where("chance = 0"))
        units = settled.where("chance > 0").withColumn("groups", F.ceil(F.col("groups") * (HELD_BACK + 2) / GROUP))


def take(documents: DataFrame, mixed: DataFrame, size) -> DataFrame:
    """``documents`` with each row repeated as often as ``mixed`` takes it.

    ``size`` is the column expression that gave ``mix`` its sizes.
    """
    taken = mixed.where("copies > 0").select(F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_from"), F.col("size").alias("taken_size"), F.col("copies").alias("taken_copies"))
    same = documents["doc_id"].eqNullSafe(F.col("taken_id")) & documents["source"].eqNullSafe(F.col("taken_from")) & (size == F.col("taken_size"))
    repeated = documents.join(taken, same).withColumn("taken_copy", F.explode(F.sequence(F.lit(1), F.col("taken_copies").cast("int"))))
    return repeated.select(*(documents[c] for c in documents.columns))
