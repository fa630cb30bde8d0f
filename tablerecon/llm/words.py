"""Splitting text into words and hashing them inside Spark's JVM."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null or blank text."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(bare) > 0, F.split(bare, SPACE_RUN)).otherwise(F.array().cast("array<string>"))


def word_hashes(text: Column) -> Column:
    """32-bit hashes of the lower-cased words of a text, in order."""
    return F.transform(words_of(F.lower(text)), lambda w: F.hash(w))


def parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Batches cut into smaller ones, so that what is made of each stays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def flat_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of an Arrow list column in one array, and where each row's start.

    Row ``i`` holds ``values[starts[i]:starts[i + 1]]``.
    """
    starts = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False)[starts[0] : starts[-1]], starts - starts[0]
