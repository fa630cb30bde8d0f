"""A stored reconciliation that deliveries keep up to date.

The table is split into buckets by a hash of its key. A delivery writes the
buckets it touches into a new folder, together with the rows it brought, and
then adds that folder to a small log. Readers take each bucket's newest logged
folder, so they see a delivery whole or not at all.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.scratch import discard, written
from tablerecon.session import unique_suffix

FACTS = "join_key long, kind string, id long, value decimal(18,2), bucket int"
RESULT = "join_key long, match_status string, amount decimal(18,2), lines long, total decimal(28,2), changed_in_run int, bucket int"


def _log(spark: SparkSession, root: str) -> list[tuple[int, int, str]]:
    """Run, bucket and folder of all that was written, oldest first."""
    try:
        rows = spark.read.parquet(f"{root}/log").orderBy("at", "bucket").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [(r["at"], r["bucket"], r["folder"]) for r in rows]


def _read(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    """Buckets read back; the bucket's number is stored in its rows."""
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write(rows: DataFrame, path: str) -> None:
    rows.withColumn("part", F.col("bucket")).repartition("part").write.partitionBy("part").parquet(path)


def _result(spark: SparkSession, root: str, log: list[tuple[int, int, str]], buckets: set[int] | None = None) -> DataFrame:
    newest = {bucket: folder for _, bucket, folder in log if buckets is None or bucket in buckets}
    return _read(spark, RESULT, [f"{root}/{folder}/result/part={bucket}" for bucket, folder in newest.items()])


def stored_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The reconciliation after the last delivery that was taken in whole."""
    return _result(spark, root, _log(spark, root)).drop("bucket")


def take_delivery(entries: DataFrame, lines: DataFrame, run: int, root: str, buckets: int = 64) -> DataFrame:
    """Bring the reconciliation stored at ``root`` up to date with a delivery.

    ``entries`` has ``entry_id`` and ``amount``, ``lines`` has ``line_id``,
    ``entry_ref`` and ``total``; lines without a reference take no part. One row
    per ``join_key`` holds its ``match_status`` (both, only_a without a line,
    only_b without an entry), the entry's ``amount``, the number of ``lines``,
    their ``total`` and the last run that brought something new for it.

    Entries and lines already taken in are skipped, so a delivery that comes
    twice changes nothing. Only keys with something new are computed again, and
    only their buckets written. Use more buckets for larger tables, and the same
    number for each run. One run may write at a time.
    """
    spark = entries.sparkSession
    log = _log(spark, root)
    brought = entries.selectExpr("entry_id join_key", "'entry' kind", "entry_id id", "amount value").union(
        lines.selectExpr("entry_ref", "'line'", "line_id", "total")
    )
    bucket = F.pmod(F.xxhash64("join_key"), F.lit(buckets)).cast("int")
    brought = written(brought.where("join_key is not null").dropDuplicates(["kind", "id", "join_key"]).withColumn("bucket", bucket))
    touched = {r["bucket"] for r in brought.select("bucket").distinct().collect()}
    facts = lambda among: _read(spark, FACTS, [f"{root}/{folder}/facts/part={b}" for _, b, folder in log if b in among])
    fresh = written(brought.join(facts(touched), ["join_key", "kind", "id"], "left_anti"))
    touched = {r["bucket"] for r in fresh.select("bucket").distinct().collect()}
    if touched:
        keys = fresh.select("join_key").distinct()
        is_line = F.col("kind") == "line"
        n_lines, n_entries = F.count_if(is_line), F.count_if(~is_line)
        renewed = facts(touched).join(keys, "join_key", "left_semi").unionByName(fresh).groupBy("join_key", "bucket").agg(
            F.when(n_lines == 0, "only_a").when(n_entries == 0, "only_b").otherwise("both").alias("match_status"),
            F.max(F.when(~is_line, F.col("value"))).alias("amount"),
            n_lines.alias("lines"),
            F.sum(F.when(is_line, F.col("value"))).cast("decimal(28,2)").alias("total"),
        )
        untouched = _result(spark, root, log, touched).join(keys, "join_key", "left_anti")
        folder = unique_suffix()
        _write(fresh, f"{root}/{folder}/facts")
        _write(untouched.unionByName(renewed.withColumn("changed_in_run", F.lit(run))), f"{root}/{folder}/result")
        at = log[-1][0] + 1 if log else 0
        spark.createDataFrame([(at, b, folder) for b in sorted(touched)], "at int, bucket int, folder string").coalesce(1).write.mode("append").parquet(f"{root}/log")
    discard(brought, fresh)
    return stored_reconciliation(spark, root)
