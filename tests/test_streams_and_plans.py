"""Streaming restarts, query plans, and every job over tables with odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from tablerecon.operators import refine as R
from tablerecon.plans import columns, ledger, stock
from tablerecon.sources.tables import read_table
from tablerecon.streaming.jobs import (
    file_stream,
    ledger_rows_for_batch,
    match_bank_stream,
    start_batch_matcher,
    start_file_sink,
)

from .conftest import data_root, scale_dir


def test_stream_restart_writes_each_row_once(spark, scratch_dir):
    raw = read_table(spark, scale_dir("0.001"), "raw_inventory")
    config = read_table(spark, scale_dir("0.001"), "ingest_config")
    specs = R.table_config(config, "raw_inventory")
    landing, sink, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts[:2]):
        part.write.parquet(f"{landing}/batch={i}")
    schema = raw.schema

    def run():
        stream = file_stream(spark, landing, schema, max_files_per_trigger=1)
        q = start_file_sink(R.refine(stream.drop("batch"), specs, "raw_inventory", ["load_seq"]), sink, checkpoint)
        q.awaitTermination()

    run()
    first = spark.read.parquet(sink).count()
    run()  # a restart with nothing new adds nothing
    assert spark.read.parquet(sink).count() == first
    parts[2].write.parquet(f"{landing}/batch=2")
    run()
    out = spark.read.parquet(sink)
    assert out.count() == raw.count()
    assert out.select("load_seq").distinct().count() == raw.count()
    batch = R.refine(raw, specs, "raw_inventory", ["load_seq"])
    assert out.select(*batch.columns).exceptAll(batch).count() == 0


def test_stream_matches_keep_unmatched_lines(spark, scratch_dir):
    d = scale_dir("0.001")
    bank = read_table(spark, d, "bank_lines")
    stream = file_stream(spark, f"{d}/bank_lines.parquet", bank.schema)
    q = start_file_sink(match_bank_stream(stream, read_table(spark, d, "ledger_entries")), f"{scratch_dir}/m", f"{scratch_dir}/c")
    q.awaitTermination()
    out = spark.read.parquet(f"{scratch_dir}/m")
    assert out.select("line_id").distinct().count() == bank.count()
    assert out.filter("match_status = 'only_b'").filter("amount_minus_total IS NOT NULL").count() == 0


def test_batch_matcher_restarts_and_equals_the_batch_join(spark, scratch_dir):
    d = scale_dir("0.001")
    bank = read_table(spark, d, "bank_lines")
    ledger_rows = read_table(spark, d, "ledger_entries")
    landing, sink, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    parts = bank.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts[:2]):
        part.write.parquet(f"{landing}/part={i}")

    def run():
        stream = file_stream(spark, landing, bank.schema, max_files_per_trigger=1).drop("part")
        q = start_batch_matcher(stream, lambda s: read_table(s, d, "ledger_entries"), sink, checkpoint)
        q.awaitTermination()
        assert q.exception() is None

    run()
    first = spark.read.parquet(sink).count()
    run()  # a restart with nothing new adds nothing
    assert spark.read.parquet(sink).count() == first
    parts[2].write.parquet(f"{landing}/part=2")
    run()
    out = spark.read.parquet(sink).drop("batch_id")
    expected = match_bank_stream(bank, ledger_rows)
    assert out.count() == expected.count()
    assert out.select(*expected.columns).exceptAll(expected).count() == 0
    assert out.select("line_id").distinct().count() == bank.count()


def test_batch_refs_filter_the_ledger(spark):
    d = scale_dir("0.001")
    lines = read_table(spark, d, "bank_lines").limit(50)
    book = ledger_rows_for_batch(lines, read_table(spark, d, "ledger_entries"))
    assert "LeftSemi" in plan_text(book)
    expected = read_table(spark, d, "ledger_entries").join(
        lines.select(F.col("entry_ref").alias("entry_id")).distinct(), "entry_id", "left_semi")
    assert book.exceptAll(expected).count() == 0 and expected.exceptAll(book).count() == 0


def test_a_batch_scans_the_ledger_once(spark):
    d = scale_dir("0.001")
    lines = read_table(spark, d, "bank_lines").limit(50)
    matched = match_bank_stream(lines, ledger_rows_for_batch(lines, read_table(spark, d, "ledger_entries")))
    scans = [line for line in plan_text(matched).splitlines() if "FileScan" in line and "ledger_entries" in line]
    assert len(scans) == 1


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reconciliation_plan_prunes_and_stays_in_the_jvm(spark):
    df = ledger.bank_reconciliation(spark, scale_dir("0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1 and plan.count("Join LeftOuter") == 2
    assert "FullOuter" not in plan
    physical = plan_text(df)
    assert "memo" not in physical and "narrative" not in physical
    assert "ArrowEvalPython" not in physical and "BatchEvalPython" not in physical


def test_reconciliation_shuffles_each_side_once(spark, scratch_dir):
    d = scale_dir("0.01")
    for t in ("ledger_entries", "bank_lines"):
        read_table(spark, d, t).repartition(16).write.parquet(f"{scratch_dir}/{t}.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = ledger.bank_reconciliation(spark, scratch_dir)
        df.collect()
        final = plan_text(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The inner join and both unmatched-row joins read one shuffle per side.
    assert final.count("ReusedExchange") == 2
    # Ledger rows with a NULL key reach the output without any shuffle: no
    # exchange between their scan and the union above it.
    lines = final.splitlines()
    scan = next(i for i, line in enumerate(lines) if "isnull(entry_id" in line and "FileScan" in line)

    def depth(line):
        return len(line) - len(line.lstrip(" :+-*|"))

    # Walk up to the union's branch (projection texts may span several lines).
    ancestors, level = [], depth(lines[scan])
    for line in reversed(lines[:scan]):
        if depth(line) < level:
            ancestors.append(line.strip())
            level = depth(line)
            if "Union" in line or level == 0:
                break
    assert any("Filter isnull(entry_id" in a for a in ancestors)
    assert not any("Exchange" in a for a in ancestors)


def test_jaro_winkler_is_the_only_python_step(spark):
    assert "ArrowEvalPython" in plan_text(ledger.method_fuzzy_jaro_winkler(spark, scale_dir("0.001")))
    assert "EvalPython" not in plan_text(ledger.method_fuzzy_levenshtein(spark, scale_dir("0.001")))


def test_refinement_has_no_shuffle_of_its_own(spark, scratch_dir):
    raw = read_table(spark, scale_dir("0.001"), "raw_inventory")
    specs = R.table_config(read_table(spark, scale_dir("0.001"), "ingest_config"), "raw_inventory")
    # A finely split input is refined where it is scanned.
    raw.repartition(16).write.parquet(f"{scratch_dir}/fine")
    fine = spark.read.parquet(f"{scratch_dir}/fine")
    assert fine.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert "Exchange" not in plan_text(R.refine(fine, specs, "raw_inventory", ["load_seq"]))
    # The operator never repartitions on its own, whatever its input.
    assert "Exchange" not in plan_text(R.refine(raw.coalesce(1), specs, "raw_inventory", ["load_seq"]))
    assert "Exchange" not in plan_text(stock.refine_table(spark, scale_dir("0.001"), "raw_inventory"))


def test_operators_do_not_run_their_inputs_while_planning(spark):
    # An input with a shuffle of its own: planning a reconciliation over it
    # must start no Spark job.
    a = spark.range(0, 1000, 1, 4).groupBy((F.col("id") % 100).alias("k")).agg(F.count("*").alias("n"))
    b = spark.range(0, 1000, 1, 4).select((F.col("id") % 150).alias("r"), F.col("id").alias("w"))
    from tablerecon.operators.pairing import assign_strict, pair_by_position
    from tablerecon.operators.reconcile import reconcile

    sc = spark.sparkContext
    sc.setJobGroup("planning-only", "jobs started while planning")
    try:
        out = reconcile(a, b, "k", "r", assign_strict(pair_by_position(["n"], ["w"]), ["math_sub"]))
        started = sc.statusTracker().getJobIdsForGroup("planning-only")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert started == []
    assert out.count() == 1000  # each b row once; every a key has b rows


def test_filters_reach_the_scan(spark):
    df = ledger.method_math_sub(spark, scale_dir("0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(entry_id)]" in plan or "IsNotNull(entry_id)" in plan


def test_status_counts_laws_over_odd_rows(spark):
    odd = os.path.join(data_root(), "odd")
    got = {(r["join_type"], r["match_status"]): r["rows"] for r in ledger.reconcile_status_counts(spark, odd).collect()}
    both = {got[(t, "both")] for t in ("full", "inner", "left", "right")}
    assert len(both) == 1
    full = sum(v for (t, _), v in got.items() if t == "full")
    left = sum(v for (t, _), v in got.items() if t == "left")
    right = sum(v for (t, _), v in got.items() if t == "right")
    assert full == left + right - got[("inner", "both")]
    assert ledger.bank_reconciliation(spark, odd).count() == full
    refined = stock.refine_table(spark, odd, "raw_inventory")
    assert refined.count() == read_table(spark, odd, "raw_inventory").count()
    assert refined.filter(F.col("is_valid") != (F.size("errors") == 0)).count() == 0


def test_a_text_reference_meets_a_numeric_key_in_a_batch(spark):
    lines = spark.createDataFrame([(1, "7", 2.0), (2, "abc", 3.0), (3, None, 4.0)], "line_id long, entry_ref string, total double")
    ledger = spark.createDataFrame([(7, 5.0), (8, 6.0)], "entry_id long, amount double")
    book = ledger_rows_for_batch(lines, ledger)
    assert [r["entry_id"] for r in book.collect()] == [7]
    found = {r["line_id"]: (r["match_status"], r["amount"]) for r in match_bank_stream(lines, book).collect()}
    assert found == {1: ("both", 5.0), 2: ("only_b", None), 3: ("only_b", None)}
