"""Clustering integer vectors around centroids with bit planes.

A vector of 64 small integers is kept as one 64-bit word per binary digit:
word ``i`` holds digit ``i`` of all its components. The dot product of two
vectors is then the sum of the ones that their words have in common, each pair
of words weighted by its digits' values. All distances are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.scratch import discard, written

DIMENSIONS = 64
#: Components must lie within this many digits, so that squared distances fit 64 bits.
MOST_DIGITS = 28


def pack(vectors: np.ndarray, digits: int) -> np.ndarray:
    """The bit planes of integer vectors: one row of ``digits`` words for each.

    Numbers are in two's complement, so the last digit counts negative.
    """
    planes = [np.packbits(((vectors >> i) & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8") for i in range(digits)]
    return np.concatenate(planes, axis=1) if len(vectors) else np.zeros((0, digits), np.uint64)


def unpack(planes: np.ndarray) -> np.ndarray:
    """The integer vectors of bit planes."""
    vectors = np.zeros((len(planes), DIMENSIONS), np.int64)
    for i, value in enumerate(digit_values(planes.shape[1])):
        words = np.ascontiguousarray(planes[:, i]).astype("<u8").view(np.uint8).reshape(-1, 8)
        vectors += value * np.unpackbits(words, axis=1, bitorder="little").astype(np.int64)
    return vectors


def digit_values(digits: int) -> np.ndarray:
    """What a one is worth in each digit."""
    values = np.int64(1) << np.arange(digits, dtype=np.int64)
    values[-1] *= -1
    return values


def dot(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact dot products of the vectors of two sets of planes, row by row or broadcast."""
    values = digit_values(planes.shape[-1])
    total = np.int64(0)
    for i, one in enumerate(values):
        for j, two in enumerate(values):
            total = total + one * two * np.bitwise_count(planes[..., i] & other[..., j]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    apart = dot(planes, planes)[:, None] + dot(centroids, centroids)[None, :] - 2 * dot(planes[:, None, :], centroids[None, :, :])
    best = apart.argmin(1)
    return best, apart[np.arange(len(best)), best]


def _planes(column: pa.Array) -> np.ndarray:
    """The planes of an Arrow column of equally long binary values."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(len(column), -1)


def _scaled(column: pa.ListArray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold 64 finite components, and these as integers floor(scale * x)."""
    lengths = np.diff(column.offsets.to_numpy())
    full = column.is_valid().to_numpy(zero_copy_only=False) & (lengths == DIMENSIONS)
    kept = column.filter(pa.array(full))
    values = kept.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
    finite = np.isfinite(values).all(1)
    full[full] = finite
    scaled = np.floor(scale * values[finite])
    small = (np.abs(scaled) < 1 << MOST_DIGITS - 1).all(1)
    full[full] = small
    return full, scaled[small].astype(np.int64)


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` of k-means.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors are taken as integers
    ``floor(scale * x)``. Left out are those that don't have exactly 64 components, hold a
    null, NaN or infinite one, or one of 2^27 or more after scaling, whose distances don't fit
    64 bits. The first centroids are the vectors whose ids have the smallest hashes; fewer
    vectors than clusters make fewer clusters. A centroid becomes the floor of its
    vectors' mean, an empty one stays. Rows that repeat an id are vectors like any other.

    Returns ``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``. Each task adds up its own vectors, so a round sends
    only sums by cluster to Spark's driver.
    """

    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max((int(np.maximum(v, -1 - v).max(initial=0)) for v in (_scaled(b.column("embedding"), scale)[1] for b in batches)), default=0)
        yield pa.RecordBatch.from_pydict({"digits": pa.array([most.bit_length() + 1], pa.int32())})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full, values = _scaled(batch.column("embedding"), scale)
            planes = pa.array([row.tobytes() for row in pack(values, width).astype("<u8")], pa.binary())
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id").filter(pa.array(full)), "planes": planes})

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    width = rows.select("embedding").mapInArrow(digits, "digits int").agg(F.max("digits")).first()[0] or 1
    table = written(rows.mapInArrow(packed, "vec_id long, planes binary"))
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    seeds = table.orderBy(order, "planes").limit(clusters).toArrow()
    centroids = _planes(seeds.column("planes")) if len(seeds) else np.zeros((0, width), np.uint64)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((len(centroids), DIMENSIONS), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if len(batch):
                planes = _planes(batch.column("planes"))
                best = nearest(planes, centroids)[0]
                values = unpack(planes)
                for c in np.unique(best):
                    total[c] += values[best == c].sum(0)
                count += np.bincount(best, minlength=len(count))
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(count), dtype=np.int32), "count": count, "total": pa.array(list(total), pa.list_(pa.int64()))})

    for _ in range(rounds if len(centroids) else 0):
        found = table.mapInArrow(sums, "cluster int, count long, total array<long>").where("count > 0")
        found = found.groupBy("cluster").agg(F.sum("count"), F.array(*(F.sum(F.col("total")[i]) for i in range(DIMENSIONS)))).collect()
        means = unpack(centroids)
        for number, count, total in found:
            means[number] = [t // count for t in total]
        centroids = pack(means, width)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                best, apart = nearest(_planes(batch.column("planes")), centroids)
                yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "cluster": best.astype(np.int32), "distance": apart})

    assigned = written(table.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    discard(table)
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in unpack(centroids).tolist()]
    by_cluster = assigned.sparkSession.createDataFrame([(c, inertia[c], sum(inertia.values()), hashes[c]) for c in inertia], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(by_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
