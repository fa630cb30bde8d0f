"""Keyed reconciliation on a small hand-built pair of tables."""

import os
from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablerecon.operators.pairing import (
    Pair,
    assign_by_label,
    assign_by_list,
    assign_global,
    assign_strict,
    pair_by_mapping,
    pair_by_position,
)
from tablerecon.operators.reconcile import reconcile, reconcile_many_long, status_counts

A_ROWS = [(1, D("100.00"), "Apple"), (2, D("50.00"), "Pear"), (3, None, None), (4, D("7.00"), "Fig"), (None, D("1.00"), "Kiwi")]
B_ROWS = [(1, D("100.00"), "Apple"), (2, D("45.00"), "pear"), (2, D("55.00"), "Pear"), (3, D("9.00"), None),
          (5, D("3.00"), "Plum"), (None, D("1.00"), "Kiwi")]


@pytest.fixture()
def sides(spark):
    a = spark.createDataFrame(A_ROWS, "id bigint, amount decimal(18,2), name string")
    b = spark.createDataFrame(B_ROWS, "ref bigint, total decimal(18,2), label string")
    return a, b


def comparisons():
    pairs = pair_by_position(["amount", "name"], ["total", "label"])
    return assign_strict(pairs, ["math_sub", "strict_equal"])


def test_full_join_statuses_and_results(sides):
    a, b = sides
    rows = reconcile(a, b, "id", "ref", comparisons()).collect()
    status = sorted(r["match_status"] for r in rows)
    assert status == ["both"] * 4 + ["only_a"] * 2 + ["only_b"] * 2
    matched = {(r["join_key"], r["p1_b"]): r for r in rows if r["match_status"] == "both"}
    assert matched[(1, D("100.00"))]["p1_math_sub"] == D("0.00")
    assert matched[(2, D("45.00"))]["p1_math_sub"] == D("5.00")
    assert matched[(2, D("55.00"))]["p1_math_sub"] == D("-5.00")
    assert matched[(3, D("9.00"))]["p1_math_sub"] is None
    assert [matched[k]["p2_strict_equal"] for k in sorted(matched)] == [True, False, True, True]
    for r in rows:
        if r["match_status"] != "both":
            assert r["p1_math_sub"] is None and r["p2_strict_equal"] is None
    # The null keys stay unmatched on both sides.
    assert sum(1 for r in rows if r["join_key"] is None) == 2


@pytest.mark.parametrize("how,count", [("full", 8), ("left", 6), ("right", 6), ("inner", 4)])
def test_join_types(sides, how, count):
    a, b = sides
    assert reconcile(a, b, "id", "ref", comparisons(), how=how).count() == count


def test_status_counts_without_join(sides):
    a, b = sides
    got = {(r["join_type"], r["match_status"]): r["rows"] for r in status_counts(a, b, "id", "ref").collect()}
    assert got == {
        ("full", "both"): 4, ("full", "only_a"): 2, ("full", "only_b"): 2,
        ("inner", "both"): 4, ("left", "both"): 4, ("left", "only_a"): 2,
        ("right", "both"): 4, ("right", "only_b"): 2,
    }


def test_long_layout(sides):
    a, b = sides
    rows = reconcile(a, b, "id", "ref", comparisons(), layout="long", analysis_name="Prueba").collect()
    assert len(rows) == 16
    r = [x for x in rows if x["join_key"] == "2" and x["pair_index"] == 1 and x["value_b"] == "45.00"][0]
    assert (r["pair_label"], r["method"], r["result"], r["analysis_name"]) == ("AMOUNT / TOTAL", "math_sub", "5.00", "Prueba")


def test_checks_before_reading(sides):
    a, b = sides
    bad = assign_strict([Pair(1, "amount", "missing")], ["math_sub"])
    with pytest.raises(ValueError, match="B.missing"):
        reconcile(a, b, "id", "ref", bad)
    with pytest.raises(ValueError):
        assign_strict(pair_by_position(["amount"], ["total"]), ["math_sub", "math_add"])
    with pytest.raises(ValueError):
        assign_strict(pair_by_position(["amount"], ["total"]), ["no_such_method"])


def test_pairing_and_assignment_rules():
    assert [p.label for p in pair_by_position(["x", "y", "z"], ["p", "q"])] == ["X / P", "Y / Q"]
    mapped = pair_by_mapping({"x": "q", "y": ""})
    assert [(p.index, p.label) for p in mapped] == [(1, "X / Q")]
    two = pair_by_position(["x", "y"], ["p", "q"])
    assert [c.method for c in assign_global(two)] == ["math_sub", "math_sub"]
    per_label = assign_by_label(two, [("X / P", "math_add"), ("x / p", "math_ratio"), ("NOPE / NOPE", "math_add")])
    assert [(c.method, c.method_source) for c in per_label] == [("math_ratio", "user"), ("strict_equal", "fallback_strict_equal")]
    three = pair_by_position(["x", "y", "z"], ["p", "q", "r"])
    assert [c.method for c in assign_by_list(three, ["math_add", "math_sub"])] == ["math_add", "math_sub", "math_sub"]
    assert assign_by_list(three, []) == []
    with pytest.raises(ValueError):
        pair_by_position([], ["p"])


def test_many_requests_share_one_join(sides):
    a, b = sides
    jobs = [(1, "uno", assign_strict(pair_by_position(["amount"], ["total"]), ["math_sub"])),
            (2, "dos", assign_strict(pair_by_position(["name"], ["label"]), ["normalized_equal"]))]
    out = reconcile_many_long(a, b, "id", "ref", jobs)
    assert out.count() == 16
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    # One matching join for every request, plus one unmatched-row join per side.
    assert plan.count("Join Inner") == 1 and plan.count("Join LeftOuter") == 2
    assert {r["analysis_name"] for r in out.select("analysis_name").distinct().collect()} == {"uno", "dos"}


def test_hot_key_rows_multiply_as_in_sql(spark):
    # One key holding most rows on both sides: every pair is a joined row.
    a = spark.range(30).select(F.lit(7).cast("bigint").alias("id"), F.col("id").cast("decimal(18,2)").alias("amount"))
    b = spark.range(20).select(F.lit(7).cast("bigint").alias("ref"), F.col("id").cast("decimal(18,2)").alias("total"))
    out = reconcile(a, b, "id", "ref", assign_global(pair_by_position(["amount"], ["total"])))
    assert out.count() == 600
    assert out.filter("match_status = 'both'").count() == 600


def write_ledger_and_bank(spark, folder):
    """Made-up ledger entries and bank lines: 1 is delivered twice and paid in
    two lines, 2 is paid once, 3 is unpaid and one line quotes nothing."""
    from datetime import datetime

    day = datetime(2026, 3, 2, 12)
    spark.createDataFrame(
        [(1, "A", D("10.00"), "EUR", day, "Ana"), (1, "A", D("10.00"), "EUR", day, "Ana"),
         (2, "A", None, "EUR", day, "Luz"), (3, "B", D("7.00"), "USD", day, None)],
        "entry_id bigint, account_code string, amount decimal(18,2), currency string, posted_at timestamp_ntz, counterparty string",
    ).write.parquet(f"{folder}/ledger_entries.parquet")
    spark.createDataFrame(
        [(1, 1, D("9.50"), "EUR", datetime(2026, 3, 1), " ANA "), (2, 1, D("2.00"), "eur", datetime(2026, 3, 4), "Eva"),
         (3, 2, D("5.00"), "EUR", day, "Luz"), (4, None, D("1.00"), "EUR", day, "Ana")],
        "line_id bigint, entry_ref bigint, total decimal(18,2), currency string, value_at timestamp_ntz, payee string",
    ).write.parquet(f"{folder}/bank_lines.parquet")


def test_account_exceptions_count_every_pair(spark, scratch_dir):
    from tablerecon.plans.ledger import exceptions_by_account

    write_ledger_and_bank(spark, scratch_dir)
    got = {r[0]: tuple(r)[1:] for r in exceptions_by_account(spark, scratch_dir).collect()}
    # Of the four pairs of entry 1, two are off by 8.00; entry 2 has no amount.
    assert got == {"A": (5, 3, 0), "B": (0, 0, 1)}


def test_batch_jobs_fall_back_to_the_first_item():
    from tablerecon.operators.pairing import batch_jobs

    assert batch_jobs(["s0", "s1", "s2"], ["m0", "m1"]) == [("s0", "m0"), ("s1", "m1"), ("s2", "m0")]
    assert batch_jobs(["s0"], ["m0", "m1"]) == [("s0", "m0"), ("s0", "m1")]
    with pytest.raises(ValueError):
        batch_jobs([], ["m0"])


def test_bank_lines_without_entry_ages_unquoted_lines(spark, scratch_dir):
    from datetime import datetime

    from tablerecon.plans.ledger import bank_lines_without_entry

    # Made-up ledger entries and bank lines, built for this test.
    ledger_rows = spark.createDataFrame(
        [(1, D("10.00")), (2, D("20.00")), (None, D("5.00"))], "entry_id bigint, amount decimal(18,2)")
    bank_rows = [
        (1, 1, datetime(2026, 6, 30), D("10.00")),     # quotes entry 1
        (2, None, datetime(2026, 6, 20), D("1.50")),   # no ref
        (3, 99, datetime(2026, 3, 1), D("2.50")),      # unknown ref, 122 days old
        (4, 99, datetime(2026, 3, 2), None),           # same unknown ref, no total
        (5, 7, datetime(2026, 7, 15), D("4.00")),      # dated after the cut-off
        (6, 8, datetime(2025, 1, 1), D("-3.00")),      # over 180 days
    ] + [(100 + i, 2, datetime(2026, 1, 1), D("1.00")) for i in range(20)]  # a hot ref that exists
    bank = spark.createDataFrame(bank_rows, "line_id bigint, entry_ref bigint, value_at timestamp_ntz, total decimal(18,2)")
    ledger_rows.write.parquet(f"{scratch_dir}/ledger_entries.parquet")
    bank.write.parquet(f"{scratch_dir}/bank_lines.parquet")
    got = {r["bucket"]: (r["lines"], r["amount_total"]) for r in bank_lines_without_entry(spark, scratch_dir).collect()}
    assert got == {"0-30": (2, D("5.50")), "91-180": (2, D("2.50")), "181+": (1, D("-3.00"))}


def test_late_ledger_arrivals_counts_each_entry_once(spark, scratch_dir):
    from datetime import datetime, timedelta

    from tablerecon.plans.ledger import late_ledger_arrivals

    # Made-up ledger entries, built for this test.
    posted = datetime(2026, 3, 31, 23, 0)
    rows = [
        (1, "GL-1", posted, posted + timedelta(days=20), D("10.00")),              # exactly 20 days: late
        (1, "GL-1", posted, posted + timedelta(days=20), D("10.00")),              # its re-delivered copy
        (2, "GL-1", posted, posted + timedelta(days=19, hours=23), D("99.00")),    # just under: on time
        (3, "GL-1", datetime(2026, 3, 1), datetime(2026, 6, 1), None),             # 92 days, no amount
        (4, "GL-2", datetime(2026, 4, 2), datetime(2026, 5, 2), D("-5.00")),       # next month, other account
        (5, "GL-2", datetime(2026, 4, 2), None, D("7.00")),                        # never loaded
    ]
    df = spark.createDataFrame(
        rows, "entry_id bigint, account_code string, posted_at timestamp_ntz, loaded_at timestamp_ntz, amount decimal(18,2)")
    df.write.parquet(f"{scratch_dir}/ledger_entries.parquet")
    got = {(r["account_code"], str(r["posted_month"])): (r["late_entries"], r["max_delay_days"], r["amount_total"])
           for r in late_ledger_arrivals(spark, scratch_dir).collect()}
    assert got == {("GL-1", "2026-03-01"): (2, 92, D("10.00")), ("GL-2", "2026-04-01"): (1, 30, D("-5.00"))}


def test_split_payment_check_sums_lines_per_entry(spark, scratch_dir):
    from datetime import datetime

    from tablerecon.plans.ledger import split_payment_check

    # Made-up ledger entries and bank lines, built for this test.
    ledger_rows = spark.createDataFrame(
        [(1, D("10.00")), (1, D("10.00")), (2, D("10.00")), (3, D("10.00")), (4, D("5.00")), (5, D("7.00")), (6, D("8.00")), (7, D("8.00"))],
        "entry_id bigint, amount decimal(18,2)")
    t = datetime(2026, 1, 1)
    bank = spark.createDataFrame([
        (1, 1, t, D("4.00")), (2, 1, t, D("6.00")),                      # exact split; entry delivered twice
        (3, 2, t, D("3.33")), (4, 2, t, D("3.33")), (5, 2, t, D("3.33")),  # one cent short: within
        (6, 3, t, D("5.00")), (7, 3, t, D("4.98")),                      # two cents short: outside
        (8, 4, t, None), (9, 4, t, None),                                # no totals at all
        (10, 5, t, D("7.00")),                                           # a single line is no split
        (11, None, t, D("1.00")), (12, None, t, D("2.00")),              # no ref
        (13, 9, t, D("1.00")), (14, 9, t, D("1.00")),                    # ref names no entry
        (15, 6, t, D("8.00")), (16, 6, t, None),                         # one total is missing
    ], "line_id bigint, entry_ref bigint, value_at timestamp_ntz, total decimal(18,2)").withColumn("currency", F.lit(" eur"))
    other = spark.createDataFrame([(17, 7, t, D("4.00"), "EUR"), (18, 7, t, D("4.00"), "USD")], bank.schema)  # two currencies
    bank = bank.withColumn("currency", F.when(F.col("line_id") % 2 == 0, "EUR").otherwise(F.col("currency"))).union(other)
    ledger_rows.write.parquet(f"{scratch_dir}/ledger_entries.parquet")
    bank.write.parquet(f"{scratch_dir}/bank_lines.parquet")
    got = {r["entry_id"]: (r["lines"], r["lines_total"], r["difference"], r["within_tolerance"])
           for r in split_payment_check(spark, scratch_dir).collect()}
    assert got == {
        1: (2, D("10.00"), D("0.00"), True),
        2: (3, D("9.99"), D("0.01"), True),
        3: (2, D("9.98"), D("0.02"), False),
        6: (2, None, None, None),
        7: (2, None, None, None),
        4: (2, None, None, None),
    }


def test_hot_key_on_the_second_side_is_split(spark):
    # One key holds a third of B's rows and only one row of A: the matching
    # join must still spread it over several tasks.
    a = spark.range(0, 3000, 1, 8).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    b = spark.range(0, 30000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 3000).alias("r"),
        F.col("id").alias("w"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        out = reconcile(a, b, "k", "r", assign_strict(pair_by_position(["v"], ["w"]), ["math_sub"]))
        rows = out.collect()
        final = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert "skew=true" in final
    hot_rows = b.filter("r = 7").count()
    assert hot_rows > 10000
    assert sum(1 for r in rows if r["match_status"] == "both" and r["join_key"] == 7) == hot_rows
    b_keys = {7} | {i % 3000 for i in range(30000) if i % 3}
    only_a = len(set(range(3000)) - b_keys)
    statuses = [r["match_status"] for r in rows]
    assert statuses.count("both") == 30000 and statuses.count("only_a") == only_a and len(rows) == 30000 + only_a


def _brute_join(a_rows, b_rows, how):
    a_keys = {k for k, _ in a_rows if k is not None}
    out = []
    for k, v in a_rows:
        partners = [w for r, w in b_rows if k is not None and r == k]
        out += [(k, "both", v, w) for w in partners]
        if not partners and how in ("full", "left"):
            out.append((k, "only_a", v, None))
    if how in ("full", "right"):
        out += [(r, "only_b", None, w) for r, w in b_rows if r is None or r not in a_keys]
    return sorted(out, key=repr)


keys = st.one_of(st.none(), st.integers(0, 4))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(keys, st.integers(-5, 5)), max_size=12),
       st.lists(st.tuples(keys, st.integers(-5, 5)), max_size=12),
       st.sampled_from(["full", "inner", "left", "right"]))
def test_reconcile_matches_a_brute_force_join(spark, a_rows, b_rows, how):
    # NULL and repeated keys on both sides, every join type.
    a = spark.createDataFrame(a_rows, "k int, v int")
    b = spark.createDataFrame(b_rows, "r int, w int")
    out = reconcile(a, b, "k", "r", assign_strict(pair_by_position(["v"], ["w"]), ["math_sub"]), how=how)
    got = sorted(((r["join_key"], r["match_status"], r["p1_a"], r["p1_b"]) for r in out.collect()), key=repr)
    assert got == _brute_join(a_rows, b_rows, how)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(keys, st.integers(-5, 5)), max_size=15),
       st.lists(st.tuples(keys, st.integers(-5, 5)), max_size=15))
def test_status_counts_match_the_brute_force_join(spark, a_rows, b_rows):
    a = spark.createDataFrame(a_rows, "k int, v int")
    b = spark.createDataFrame(b_rows, "r int, w int")
    got = {(r["join_type"], r["match_status"]): r["rows"] for r in status_counts(a, b, "k", "r").collect()}
    expected = {}
    for how in ("full", "inner", "left", "right"):
        for _, status, _, _ in _brute_join(a_rows, b_rows, how):
            expected[(how, status)] = expected.get((how, status), 0) + 1
    assert got == expected


@pytest.mark.parametrize(("kind", "keys"), [
    ("decimal(10,2)", ["7.00", "7.50", "9.25"]),
    ("double", ["7.0", "7.9", "1e-20"]),
    ("string", ["7", "abc", "7.9"]),
])
def test_keys_of_different_types_match_only_when_equal(spark, kind, keys):
    from tablerecon.operators.pairing import assign_strict, pair_by_position
    from tablerecon.operators.reconcile import reconcile, status_counts

    a = spark.createDataFrame([(7, 1), (9, 2), (0, 3)], "k bigint, v int")
    b = spark.createDataFrame([(k, 1) for k in keys], "k string, w int").select(F.col("k").cast(kind), "w")
    rows = reconcile(a, b, "k", "k", assign_strict(pair_by_position(["v"], ["w"]), ["strict_equal"])).collect()
    assert [r["join_key"] for r in rows if r["match_status"] == "both"] == ["7"]
    original = {r["k"] for r in b.select(F.col("k").cast("string")).collect()}
    only_b = {r["join_key"] for r in rows if r["match_status"] == "only_b"}
    assert len(only_b) == 2 and only_b < original
    counts = {r["match_status"]: r["rows"] for r in status_counts(a, b, "k", "k", ["full"]).collect()}
    assert counts == {"both": 1, "only_a": 2, "only_b": 2}
