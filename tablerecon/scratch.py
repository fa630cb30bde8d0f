"""Intermediate tables that cut a long plan and survive the loss of executors.

A table written here is an ordinary Parquet folder under the session's shared
checkpoint folder, so every executor can read it again at any time. A job can
discard a table once what follows from it is written; the rest are removed
when the process ends.
"""

from __future__ import annotations

import atexit
import weakref
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablerecon.session import checkpoint_root, unique_suffix

#: Removes the shuffle files of a query once it has run.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: How many files a task of a partitioned write may keep open.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

_folder_of: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_made: dict[str, SparkSession] = {}


def _remove(path: str) -> None:
    spark = _made.pop(path, None)
    if spark is None:
        return
    try:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    except Exception:  # the session's JVM may already have ended
        return


@atexit.register
def _remove_all() -> None:
    for path in list(_made):
        _remove(path)


def scratch_folder(spark: SparkSession, root: str | None = None) -> str:
    """A new folder name on shared storage, or under ``root``, removed when this process ends."""
    path = f"{root or checkpoint_root(spark) + '/tables'}/{unique_suffix()}"
    _made[path] = spark
    return path


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def short_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """For writes: removes the shuffle files that a table was made from once it is complete."""
    return _setting(spark, _CLEAN_UP, "true")


def open_files(spark: SparkSession, number: int) -> AbstractContextManager[None]:
    """For partitioned writes: a task keeps up to ``number`` files open instead of sorting its rows."""
    return _setting(spark, _OPEN_FILES, str(number))


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once, written to shared storage and read back."""
    spark = df.sparkSession
    path = scratch_folder(spark)
    with short_shuffles(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folder_of[table] = path
    return table


def discard(*tables: DataFrame | str) -> None:
    """Remove tables that ``written`` returned, or folders from ``scratch_folder``.

    Only for those that no result still to be computed reads. Anything else
    than such a table or folder is left alone.
    """
    for table in tables:
        _remove(table if isinstance(table, str) else _folder_of.get(table, ""))
