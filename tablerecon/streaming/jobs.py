"""Streaming refinement of raw loads and streaming matching of bank lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablerecon.operators import refine as R
from tablerecon.operators.reconcile import BOTH, ONLY_B, comparable_key


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under the folder ``path`` as a stream.

    When ``path`` is a single Parquet file, its folder is watched for files of
    that name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target).isFile():
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start_file_sink(
    df: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append the stream to a Parquet table at ``sink_path``, exactly once.

    ``available_now`` processes what has arrived and stops (a restartable
    batch-style run); otherwise the query runs every ``processing_time``.
    """
    writer = df.writeStream.format("parquet").outputMode("append") \
        .option("path", sink_path).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def refine_stream(
    raw: DataFrame,
    specs: Sequence[R.ColumnSpec],
    table: str,
    passthrough: Sequence[str],
) -> DataFrame:
    """The streaming form of :func:`tablerecon.operators.refine.refine`: the same
    row-by-row projection, applied to each micro-batch."""
    return R.refine(raw, specs, table, passthrough=passthrough)


def match_bank_stream(
    lines: DataFrame,
    ledger: DataFrame,
    line_key: str = "entry_ref",
    ledger_key: str = "entry_id",
) -> DataFrame:
    """Bank lines (a stream or one batch of it) matched to the ledger.

    One row per line and matching ledger row; a line with a NULL or unknown
    ref gives one ``only_b`` row. Only the key and amount of the ledger are
    read, once: the lines are the outer side of a single join. As a
    stream-static join, each micro-batch joins against the current ledger;
    :func:`start_batch_matcher` is the form for a large ledger, which filters
    the ledger by each batch's refs instead of shuffling it.
    """
    line_type, ledger_type = lines.schema[line_key].dataType, ledger.schema[ledger_key].dataType
    book = ledger.select(comparable_key(F.col(ledger_key), ledger_type, line_type).alias("__entry"), "amount")
    ref = comparable_key(F.col(line_key), line_type, ledger_type)
    quoted = lines.select("line_id", F.col(line_key).alias("entry_ref"), "total", ref.alias("__ref"))
    matched = F.col("__entry").isNotNull()
    return quoted.join(book, F.col("__ref") == F.col("__entry"), "left").select(
        "line_id",
        "entry_ref",
        F.when(matched, F.lit(BOTH)).otherwise(F.lit(ONLY_B)).alias("match_status"),
        "amount",
        "total",
        F.when(matched, F.try_subtract(F.col("amount"), F.col("total"))).alias("amount_minus_total"),
    )


def ledger_rows_for_batch(
    lines: DataFrame,
    ledger: DataFrame,
    line_key: str = "entry_ref",
    ledger_key: str = "entry_id",
) -> DataFrame:
    """The ledger rows one batch of lines can match.

    A semi join with the batch's refs. Adaptive execution chooses from measured
    sizes whether to broadcast them, so a small batch never sorts the ledger.
    """
    line_type, ledger_type = lines.schema[line_key].dataType, ledger.schema[ledger_key].dataType
    refs = lines.select(comparable_key(F.col(line_key), line_type, ledger_type).alias("__ref")).where("__ref is not null").distinct()
    return ledger.join(refs, comparable_key(ledger[ledger_key], ledger_type, line_type) == refs["__ref"], "left_semi")


def start_batch_matcher(
    lines: DataFrame,
    load_ledger: Callable[[SparkSession], DataFrame],
    sink_path: str,
    checkpoint: str,
    line_key: str = "entry_ref",
    ledger_key: str = "entry_id",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Match each micro-batch of ``lines`` to the ledger and append the result
    to the table at ``sink_path``, partitioned by ``batch_id``.

    ``load_ledger`` reads the current ledger in the batch's session. Each
    batch is matched against only the ledger rows its refs name (see
    :func:`ledger_rows_for_batch`). A batch that is run again after a failure
    replaces its own ``batch_id`` partition, so every line is written exactly
    once; the checkpoint records which batches are done.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            book = ledger_rows_for_batch(batch, load_ledger(batch.sparkSession), line_key, ledger_key)
            out = match_bank_stream(batch, book, line_key, ledger_key).withColumn("batch_id", F.lit(batch_id))
            out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("batch_id").parquet(sink_path)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
