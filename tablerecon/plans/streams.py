"""Streaming jobs over the project tables.

Each job runs its stream until everything that has arrived is processed
(``availableNow``), then returns the sink table. Run it again with the same
folders and it resumes from its checkpoint: rows already written are not
written again, and new arrivals are picked up.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablerecon.operators import refine as R
from tablerecon.session import checkpoint_root, output_root
from tablerecon.sources.tables import read_table, table_path
from tablerecon.streaming.jobs import file_stream, refine_stream, start_batch_matcher, start_file_sink


# New files taken per micro-batch: enough that a backlog runs in few batches,
# few enough that one batch (and, for matching, its distinct refs) stays a
# moderate job.
FILES_PER_BATCH = 1000


def _tag(*parts: str) -> str:
    return hashlib.sha1("|".join(p.rstrip("/") for p in parts).encode()).hexdigest()[:10]


def _run(df: DataFrame, name: str, data_dir: str, out_dir: str | None, checkpoint_dir: str | None) -> DataFrame:
    """Run the stream to the end of what has arrived; return the sink table.

    The sink is named after the input folder, and its checkpoint after both
    the input and the sink, so progress is only ever resumed for the same
    input writing to the same table.
    """
    spark = df.sparkSession
    root = out_dir or output_root(spark)
    cp_root = checkpoint_dir or checkpoint_root(spark)
    sink = f"{root}/{name}_{_tag(data_dir)}"
    query = start_file_sink(df, sink, f"{cp_root}/{name}_{_tag(data_dir, sink)}")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    try:
        return spark.read.parquet(sink)
    except AnalysisException:
        # Nothing has arrived yet, so the sink holds no file.
        return spark.createDataFrame([], df.schema)


def refine_stream_raw_inventory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Refine raw stock files as they arrive, into ``stream_refined_raw_inventory_*``.

    The config is read once; the result equals the batch refinement row for row.
    """
    raw = read_table(spark, data_dir, "raw_inventory")
    specs = R.table_config(read_table(spark, data_dir, "ingest_config"), "raw_inventory")
    R.check_gate(specs, "raw_inventory")
    stream = file_stream(spark, table_path(data_dir, "raw_inventory"), raw.schema, max_files_per_trigger)
    refined = refine_stream(stream, specs, "raw_inventory", passthrough=["load_seq"])
    return _run(refined, "stream_refined_raw_inventory", data_dir, out_dir, checkpoint_dir)


def reconcile_stream_bank_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Match bank line files as they arrive against the ledger, appending to
    ``stream_bank_matches_*``: status and amount difference per line.

    Each micro-batch reads the current ledger and keeps only the rows its
    refs name before joining, so a batch costs one scan of the ledger's key
    and amount, not a shuffle of the ledger.
    """
    bank = read_table(spark, data_dir, "bank_lines")
    stream = file_stream(spark, table_path(data_dir, "bank_lines"), bank.schema, max_files_per_trigger)
    root = out_dir or output_root(spark)
    cp_root = checkpoint_dir or checkpoint_root(spark)
    sink = f"{root}/stream_bank_matches_{_tag(data_dir)}"
    query = start_batch_matcher(
        stream,
        lambda session: read_table(session, data_dir, "ledger_entries"),
        sink,
        f"{cp_root}/stream_bank_matches_{_tag(data_dir, sink)}",
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    columns = ["line_id", "entry_ref", "match_status", "amount", "total", "amount_minus_total"]
    try:
        return spark.read.parquet(sink).select(*columns)
    except AnalysisException:
        # Nothing has arrived yet, so the sink holds no file.
        return spark.createDataFrame([], "line_id bigint, entry_ref bigint, match_status string, "
                                         "amount decimal(18,2), total decimal(18,2), amount_minus_total decimal(19,2)")
