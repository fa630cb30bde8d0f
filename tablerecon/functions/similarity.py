"""Jaro-Winkler similarity as an Arrow-batched pandas UDF.

Spark has no built-in Jaro-Winkler, so this is the one comparison method that
runs in Python. The UDF sees whole Arrow batches; callers null out inputs
that need no score (unmatched rows, equal strings) so the Python worker only
scores what it must.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Winkler's constants: common prefix counted up to 4 characters, scaling
# factor 0.1, applied only when the Jaro score exceeds 0.7.
PREFIX_LIMIT = 4
PREFIX_SCALE = 0.1
BOOST_THRESHOLD = 0.7

# Longest text whose characters have a bit each in one machine word, and a code
# point that no text holds.
WORD_BITS = 64
NO_CHARACTER = 0xFFFFFFFF


def jaro_winkler(a: str, b: str) -> float:
    """Jaro-Winkler similarity of two strings, by code point, case counting."""
    if a == b:
        return 1.0
    len_a, len_b = len(a), len(b)
    if len_a == 0 or len_b == 0:
        return 0.0
    window = max(len_a, len_b) // 2 - 1
    used_b = [False] * len_b
    matched_a = []
    for i, ch in enumerate(a):
        lo = max(0, i - window)
        hi = min(i + window + 1, len_b)
        # The first unused equal character inside the window.
        j = b.find(ch, lo, hi) if lo < hi else -1
        while j != -1 and used_b[j]:
            j = b.find(ch, j + 1, hi)
        if j != -1:
            used_b[j] = True
            matched_a.append(ch)
    m = len(matched_a)
    if m == 0:
        return 0.0
    matched_b = [b[j] for j in range(len_b) if used_b[j]]
    out_of_order = sum(1 for x, y in zip(matched_a, matched_b) if x != y)
    t = out_of_order // 2
    jaro = (m / len_a + m / len_b + (m - t) / m) / 3.0
    if jaro <= BOOST_THRESHOLD:
        return jaro
    prefix = 0
    for x, y in zip(a[:PREFIX_LIMIT], b[:PREFIX_LIMIT]):
        if x != y:
            break
        prefix += 1
    return jaro + prefix * PREFIX_SCALE * (1.0 - jaro)


def _code_points(texts: list[str], filler: int) -> tuple[np.ndarray, np.ndarray]:
    """One row of code points per text, filled up to the longest, and their lengths."""
    sizes = np.array([len(t) for t in texts])
    points = np.full((len(texts), max(8, sizes.max())), filler, np.uint32)
    points[np.arange(points.shape[1]) < sizes[:, None]] = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, sizes


def jaro_winkler_batch(first: list[str], second: list[str]) -> np.ndarray:
    """``jaro_winkler`` of many pairs at once, for texts of 1 to ``WORD_BITS`` characters.

    A 64-bit word per pair marks which characters of the second text are
    taken, so each character of the first texts finds its partners in all
    pairs in a few steps.
    """
    a, size_a = _code_points(first, NO_CHARACTER)
    b, size_b = _code_points(second, NO_CHARACTER - 1)
    one, window = np.uint64(1), np.maximum(size_a, size_b) // 2 - 1
    below = lambda place: (one << np.maximum(place, 0).astype(np.uint64)) - one
    taken = np.zeros(len(a), np.uint64)
    matched = np.zeros(a.shape, bool)
    equal = np.zeros((len(a), 8), np.uint8)
    for i in range(size_a.max()):
        packed = np.packbits(b == a[:, i : i + 1], axis=1, bitorder="little")
        equal[:, : packed.shape[1]] = packed
        free = equal.view("<u8")[:, 0] & ~taken & below(np.minimum(i + window + 1, WORD_BITS)) & ~below(i - window)
        matched[:, i] = free != 0
        taken |= free & (~free + one)
    pairs = matched.sum(1)
    used = np.unpackbits(taken.astype("<u8")[:, None].view(np.uint8), axis=1, bitorder="little")[:, : b.shape[1]].astype(bool)
    out_of_order = np.bincount(np.repeat(np.arange(len(a)), pairs), a[matched] != b[used], len(a)) // 2
    jaro = np.where(pairs > 0, (pairs / size_a + pairs / size_b + (pairs - out_of_order) / np.maximum(pairs, 1)) / 3.0, 0.0)
    prefix = np.cumprod(a[:, :PREFIX_LIMIT] == b[:, :PREFIX_LIMIT], axis=1).sum(1)
    score = np.where(jaro > BOOST_THRESHOLD, jaro + prefix * PREFIX_SCALE * (1.0 - jaro), jaro)
    return np.where([x == y for x, y in zip(first, second)], 1.0, score)


@F.pandas_udf(T.DoubleType())
def _jaro_winkler_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    pairs = list(zip(a.tolist(), b.tolist()))
    # Names repeat a lot, so each distinct pair of a batch is scored once.
    distinct = {p for p in pairs if None not in p}
    short = [p for p in distinct if 0 < min(map(len, p)) and max(map(len, p)) <= WORD_BITS]
    scores = dict(zip(short, jaro_winkler_batch(*map(list, zip(*short))).tolist())) if short else {}
    scores |= {p: jaro_winkler(*p) for p in distinct - scores.keys()}
    return pd.Series([scores.get(p) for p in pairs], dtype="float64")


def jaro_winkler_col(a: Column, b: Column) -> Column:
    """Score two string columns; equal strings give 1 without calling Python."""
    needs_score = a.isNotNull() & b.isNotNull() & (a != b)
    scored = _jaro_winkler_udf(F.when(needs_score, a), F.when(needs_score, b))
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(a == b, F.lit(1.0))
        .otherwise(scored)
    )
