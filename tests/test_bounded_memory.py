"""Joins whose memory doesn't grow with the tables."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablerecon.operators.pairing import assign_global, pair_by_position
from tablerecon.operators.reconcile import reconcile


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reconciled_keys_are_not_copied_to_every_task(spark):
    a, b = (spark.range(n).select("id", F.col("id").alias("v")) for n in (5, 9))
    both = reconcile(a, b, "id", "id", assign_global(pair_by_position(["v"], ["v"])))
    assert "Broadcast" not in plan_of(both)
    assert sorted((r.join_key, r.match_status) for r in both.collect()) == [(i, "both" if i < 5 else "only_b") for i in range(9)]


@pytest.fixture()
def books(spark, scratch_dir):
    day = datetime(2026, 1, 5)
    ledger = [(1, "FAC-1", "EUR", Decimal(10), day, "Ana"), (2, "FAC-2", "EUR", Decimal(20), day, "Eva")]
    bank = [(7, 1, "pago", "EUR", Decimal(10), day, "Ana"), (8, None, "pago FAC-2", "EUR", Decimal(20), day, "Eva")]
    spark.createDataFrame(ledger, "entry_id long, reference string, currency string, amount decimal(18,2), posted_at timestamp_ntz, counterparty string").write.parquet(f"{scratch_dir}/ledger_entries.parquet")
    spark.createDataFrame(bank, "line_id long, entry_ref long, narrative string, currency string, total decimal(18,2), value_at timestamp_ntz, payee string").write.parquet(f"{scratch_dir}/bank_lines.parquet")
    return scratch_dir
