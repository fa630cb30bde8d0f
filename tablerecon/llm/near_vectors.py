"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Vectors are compared inside the cell of their nearest centre. Two close
vectors can lie on either side of the border between two cells; then at least
one of them is near the border, and such vectors also visit the cell beyond.
So no pair is lost, whatever the centres are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.llm.components import connected_components
from tablerecon.scratch import written

#: Vectors that the centres are fitted to at most, and the largest number of centres.
SAMPLE, MOST_CELLS = 20_000, 1024
#: Vectors in a block. Two blocks of a cell are compared by one task.
BLOCK = 2048


def _unit(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors scaled to length 1 in double precision, filled up with zeros."""
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.sqrt((out**2).sum(1, keepdims=True))


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means: centres of length 1. A cell left empty keeps its centre."""
    centres = sample[np.linspace(0, len(sample) - 1, cells).astype(int)].copy()
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.sqrt((sums**2).sum(1))
        centres[length > 1e-9] = sums[length > 1e-9] / length[length > 1e-9, None]
    return centres


def cells_of(unit: np.ndarray, centres: np.ndarray, reach: float) -> list[list[int]]:
    """For each vector its own cell, then those it visits.

    A vector visits a cell if the border lies within half of ``reach``, the
    largest distance of a pair: the way between the two crosses the border, so
    one of them is that close to it.
    """
    near = unit @ centres.T
    own = near.argmax(1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    margin = near[np.arange(len(unit)), own][:, None] - near
    visits = margin <= apart[own] * (reach / 2 + 1e-6) + 1e-9
    visits[np.arange(len(unit)), own] = False
    return [[int(o), *np.flatnonzero(v).tolist()] for o, v in zip(own, visits, strict=True)]


def _compare(group: pd.DataFrame, size: int, least: float) -> pd.DataFrame:
    """Links between two blocks of a cell, or inside one.

    Returns, per vector with a link, the number of rows it links with and the
    smallest vector it reaches here. A pair that meets in two cells counts in
    the home cell of its smaller vector.
    """
    cell, first, second = (int(group[c].iloc[0]) for c in ("cell", "first", "second"))
    blocks = [group[group["block"] == b] for b in dict.fromkeys((first, second))]
    (left, right) = (blocks[0], blocks[-1])
    vectors = [_unit(b["vector"], size) for b in blocks]
    ids = [b["vec"].to_numpy() for b in (left, right)]
    copies = [b["copies"].to_numpy() for b in (left, right)]
    cells = [b["cells"].tolist() for b in (left, right)]
    home = [np.array([c[0] == cell for c in side], bool) for side in cells]
    links: dict[int, int] = {}
    root: dict[int, int] = {}

    def find(v: int) -> int:
        while root.setdefault(v, v) != v:
            root[v] = root[root[v]]
            v = root[v]
        return v

    for start in range(0, len(left), 256):
        close = vectors[0][start : start + 256] @ vectors[-1].T >= least
        close &= home[0][start : start + 256, None] | home[1][None, :]
        if first == second:
            close &= np.arange(start, start + close.shape[0])[:, None] < np.arange(len(right))[None, :]
        crossing = close & ~(home[0][start : start + 256, None] & home[1][None, :])
        for i, j in np.argwhere(crossing):
            a, b = cells[0][start + i], cells[1][j]
            # Both visit each other's home: only one of the two cells counts the pair.
            if a[0] in b[1:] and b[0] in a[1:] and cell != (a if ids[0][start + i] < ids[1][j] else b)[0]:
                close[i, j] = False
        for i in np.flatnonzero(close.any(1)):
            found = np.flatnonzero(close[i])
            a = int(ids[0][start + i])
            links[a] = links.get(a, 0) + int(copies[1][found].sum())
            for j in found:
                b = int(ids[1][j])
                links[b] = links.get(b, 0) + int(copies[0][start + i])
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return pd.DataFrame({"vec": list(links), "links": list(links.values()), "reached": [find(v) for v in links]}, columns=["vec", "links", "reached"])


def near_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors with the same label whose cosine is at least ``least``.

    Returns one row per row of ``embeddings``: ``vec_id``, ``n_links`` (other
    rows linked directly), ``component_id`` (the smallest id reachable by
    links) and ``kept`` (whether that is its own). Cosines are in double
    precision. Rows link with nothing if their id, label or vector is null,
    the vector is empty or zero, or holds a null, NaN or infinity. Vectors of
    different lengths never link. Equal vectors are compared once and count as
    often as they occur. Other columns are ignored.
    """
    sound = F.expr("size(embedding) > 0 and exists(embedding, x -> x != 0) and forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding").withColumn("sound", F.coalesce(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.lit(False)))
    distinct = rows.where("sound").groupBy("label", F.col("embedding").alias("vector")).agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"))
    distinct = written(distinct)
    count, size = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not count:
        return alone.withColumn("kept", F.lit(True))

    sample = distinct.orderBy(F.xxhash64("vec"), "vec").limit(SAMPLE).select("vector").toPandas()["vector"]
    centres = fit_centres(_unit(sample, size), max(1, min(MOST_CELLS, len(sample), math.isqrt(count) // 8)))
    reach = math.sqrt(2 - 2 * least)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cells=cells_of(_unit(batch["vector"], size), centres, reach))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    placed = distinct.mapInPandas(assign, f"{kinds}, cells array<int>").withColumn("length", F.size("vector"))
    placed = written(placed.withColumn("cell", F.explode("cells")))
    key = ["label", "length", "cell"]
    blocks = placed.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = placed.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("vec"), "blocks").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least(b, "block").alias("first"), F.greatest(b, "block").alias("second")))
    tasks = dealt.select("*", F.inline(pairs)).groupBy(*key, "first", "second")
    found = written(tasks.applyInPandas(lambda group: _compare(group, size, least), "vec long, links long, reached long"))

    joined = connected_components(found.select("vec", "reached"))
    links = found.groupBy("vec").agg(F.sum("links").alias("links")).join(joined, F.col("vec") == F.col("node"), "left").drop("node")
    classes = distinct.join(links, "vec", "left").select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component_id"))
    linked = rows.where("sound").join(classes, (rows["label"] == classes["label"]) & (rows["embedding"] == classes["vector"])).select("vec_id", "n_links", "component_id")
    result = linked.union(alone.where(~rows["sound"]))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
