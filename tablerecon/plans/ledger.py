"""Reconciling ledger entries (side A) against bank statement lines (side B).

The ledger is keyed by ``entry_id`` and the bank quotes it as ``entry_ref``.
Re-delivered ledger entries and bank lines split over several lines both
repeat a key, so joins multiply rows exactly as SQL does.

The ``method_*`` jobs run one comparison method over every matched pair
(an inner join); the ``reconcile_*`` jobs run whole reconciliations.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerecon.functions.methods import math_tolerance
from tablerecon.functions.text import strip
from tablerecon.operators.pairing import (
    SOURCE_USER,
    Comparison,
    Pair,
    assign_by_label,
    assign_by_list,
    assign_global,
    assign_strict,
    pair_by_mapping,
    pair_by_position,
)
from tablerecon.operators.reconcile import reconcile, status_counts
from tablerecon.sources.sinks import save_result
from tablerecon.sources.tables import read_table

LEDGER, BANK = "ledger_entries", "bank_lines"
LEDGER_KEY, BANK_KEY = "entry_id", "entry_ref"
LEDGER_ID, BANK_ID = "entry_id", "line_id"

# The standing quarterly bank reconciliation.
BANK_ANALYSIS = "Conciliación Banco Q1"
AMOUNT_TOLERANCE = "1.00"
ONE_DAY_SECONDS = 86400
REFERENCE_PATTERN = "^(FAC|NC)-20[0-9]{2}-"


def sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The ledger and the bank lines."""
    return read_table(spark, data_dir, LEDGER), read_table(spark, data_dir, BANK)


def matched_pairs(
    spark: SparkSession,
    data_dir: str,
    column_a: str,
    column_b: str,
    method: str,
    options: dict[str, Any] | None = None,
    bank_is_a: bool = False,
    show_b: bool = True,
) -> DataFrame:
    """One comparison over every matched ledger/bank pair (inner join).

    Columns: the A-side id, the B-side id, ``a``, ``b`` (unless ``show_b`` is
    false) and ``result``.
    """
    ledger, bank = sides(spark, data_dir)
    if bank_is_a:
        a, b, ka, kb, ida, idb = bank, ledger, BANK_KEY, LEDGER_KEY, BANK_ID, LEDGER_ID
    else:
        a, b, ka, kb, ida, idb = ledger, bank, LEDGER_KEY, BANK_KEY, LEDGER_ID, BANK_ID
    comparison = Comparison(Pair(1, column_a, column_b), method, SOURCE_USER, dict(options or {}))
    out = reconcile(a, b, ka, kb, [comparison], how="inner", keep_a=[ida], keep_b=[idb])
    cols = [F.col(f"a_{ida}").alias(ida), F.col(f"b_{idb}").alias(idb), F.col("p1_a").alias("a")]
    if show_b:
        cols.append(F.col("p1_b").alias("b"))
    cols.append(F.col(f"p1_{method}").alias("result"))
    return out.select(*cols)


# --- one method over matched pairs ----------------------------------------------

def method_diferencia(spark, data_dir):
    """Legacy difference, bank total minus ledger amount."""
    return matched_pairs(spark, data_dir, "amount", "total", "DIFERENCIA")


def method_igualdad(spark, data_dir):
    """Legacy equality of the currency codes (strict, null-safe)."""
    return matched_pairs(spark, data_dir, "currency", "currency", "IGUALDAD")


def method_math_add(spark, data_dir):
    return matched_pairs(spark, data_dir, "amount", "total", "math_add")


def method_math_sub(spark, data_dir):
    return matched_pairs(spark, data_dir, "amount", "total", "math_sub")


def method_math_diff_abs(spark, data_dir):
    return matched_pairs(spark, data_dir, "amount", "total", "math_diff_abs")


def method_math_diff_pct(spark, data_dir):
    return matched_pairs(spark, data_dir, "amount", "total", "math_diff_pct")


def method_math_tolerance(spark, data_dir):
    """Amounts that agree within 1.00."""
    return matched_pairs(spark, data_dir, "amount", "total", "math_tolerance", {"tolerance": AMOUNT_TOLERANCE})


def method_math_ratio(spark, data_dir):
    return matched_pairs(spark, data_dir, "amount", "total", "math_ratio")


def method_strict_equal(spark, data_dir):
    return matched_pairs(spark, data_dir, "counterparty", "payee", "strict_equal")


def method_normalized_equal(spark, data_dir):
    return matched_pairs(spark, data_dir, "counterparty", "payee", "normalized_equal")


def method_fuzzy_levenshtein(spark, data_dir):
    return matched_pairs(spark, data_dir, "counterparty", "payee", "fuzzy_levenshtein")


def method_fuzzy_jaro_winkler(spark, data_dir):
    return matched_pairs(spark, data_dir, "counterparty", "payee", "fuzzy_jaro_winkler")


def method_contains_check(spark, data_dir):
    """Whether the bank narrative quotes the ledger reference (bank is side A)."""
    return matched_pairs(spark, data_dir, "narrative", "reference", "contains_check", bank_is_a=True)


def method_regex_match(spark, data_dir):
    """Ledger references checked against the invoice and credit-note pattern."""
    return matched_pairs(
        spark, data_dir, "reference", "narrative", "regex_match",
        {"pattern": REFERENCE_PATTERN}, show_b=False,
    )


def method_date_diff_seconds(spark, data_dir):
    return matched_pairs(spark, data_dir, "posted_at", "value_at", "date_diff_seconds")


def method_date_diff_days(spark, data_dir):
    return matched_pairs(spark, data_dir, "posted_at", "value_at", "date_diff_days")


def method_date_equal(spark, data_dir):
    return matched_pairs(spark, data_dir, "posted_at", "value_at", "date_equal")


def method_date_tolerance(spark, data_dir):
    """Posting and value times within one day of each other."""
    return matched_pairs(spark, data_dir, "posted_at", "value_at", "date_tolerance", {"tolerance": ONE_DAY_SECONDS})


def method_array_intersection(spark, data_dir):
    return matched_pairs(spark, data_dir, "tags", "tags", "array_intersection")


def method_array_difference(spark, data_dir):
    return matched_pairs(spark, data_dir, "tags", "tags", "array_difference")


def method_array_jaccard(spark, data_dir):
    return matched_pairs(spark, data_dir, "tags", "tags", "array_jaccard")


def method_null_check(spark, data_dir):
    return matched_pairs(spark, data_dir, "amount", "total", "null_check")


def method_boolean_logic(spark, data_dir):
    """Approval flag AND cleared flag, the default operator."""
    return matched_pairs(spark, data_dir, "approved", "cleared", "boolean_logic")


# --- whole reconciliations ---------------------------------------------------------

def _bank_comparisons() -> list[Comparison]:
    pairs = pair_by_position(["amount", "currency", "counterparty"], ["total", "currency", "payee"])
    return assign_strict(pairs, ["math_sub", "normalized_equal", "fuzzy_levenshtein"])


def bank_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standing reconciliation, full outer join: amount against total by
    subtraction, currencies by normalized equality, counterparty against payee
    by Levenshtein similarity. Keys, columns and methods are checked before
    any data is read."""
    ledger, bank = sides(spark, data_dir)
    return reconcile(ledger, bank, LEDGER_KEY, BANK_KEY, _bank_comparisons())


def reconcile_ledger_bank(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """:func:`bank_reconciliation` written as ``c_results_conciliacionBancoQ1``.

    The table is replaced as a whole and the result is deterministic, so a
    rerun after a stop leaves exactly the same table.
    """
    return save_result(bank_reconciliation(spark, data_dir), BANK_ANALYSIS, out_dir)


def reconcile_long_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bank reconciliation with one text row per joined row and pair."""
    ledger, bank = sides(spark, data_dir)
    pairs = pair_by_position(["amount", "currency", "posted_at"], ["total", "currency", "value_at"])
    comparisons = assign_strict(pairs, ["math_sub", "normalized_equal", "date_diff_days"])
    return reconcile(ledger, bank, LEDGER_KEY, BANK_KEY, comparisons, layout="long", analysis_name=BANK_ANALYSIS)


def reconcile_by_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs from an explicit mapping; a blank target skips its entry, and the
    pair without an assigned method falls back to strict equality."""
    ledger, bank = sides(spark, data_dir)
    pairs = pair_by_mapping([("counterparty", "payee"), ("reference", ""), ("currency", "currency")])
    comparisons = assign_by_label(pairs, [("COUNTERPARTY / PAYEE", "normalized_equal")])
    return reconcile(ledger, bank, LEDGER_KEY, BANK_KEY, comparisons)


def reconcile_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two column lists zipped by position (the longer is cut), one global method."""
    ledger, bank = sides(spark, data_dir)
    pairs = pair_by_position(["amount", "currency", "counterparty", "tags"], ["total", "currency"])
    return reconcile(ledger, bank, LEDGER_KEY, BANK_KEY, assign_global(pairs, "null_check"))


def reconcile_default_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount against total with no method named: the default, subtraction."""
    ledger, bank = sides(spark, data_dir)
    pairs = pair_by_position(["amount"], ["total"])
    return reconcile(ledger, bank, LEDGER_KEY, BANK_KEY, assign_global(pairs))


def reconcile_method_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Methods assigned by pair label in order: the last assignment wins,
    unknown labels are ignored, unassigned pairs use strict equality."""
    ledger, bank = sides(spark, data_dir)
    pairs = pair_by_position(["amount", "counterparty"], ["total", "payee"])
    comparisons = assign_by_label(
        pairs,
        [("AMOUNT / TOTAL", "math_add"), ("amount / total", "math_ratio"), ("REFERENCE / NARRATIVE", "contains_check")],
    )
    return reconcile(ledger, bank, LEDGER_KEY, BANK_KEY, comparisons, with_method_source=True)


def reconcile_method_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """An ordered method list with options; pair i takes method i and the last
    method repeats for the remaining pairs."""
    ledger, bank = sides(spark, data_dir)
    pairs = pair_by_position(["amount", "posted_at", "loaded_at"], ["total", "value_at", "value_at"])
    comparisons = assign_by_list(
        pairs,
        [("math_tolerance", {"tolerance": AMOUNT_TOLERANCE}), ("date_tolerance", {"tolerance": ONE_DAY_SECONDS})],
    )
    return reconcile(ledger, bank, LEDGER_KEY, BANK_KEY, comparisons)


def reconcile_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per match status for the full, inner, left and right joins,
    counted from per-key row counts without building any join."""
    ledger, bank = sides(spark, data_dir)
    return status_counts(ledger, bank, LEDGER_KEY, BANK_KEY)


def exceptions_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger account: matched rows, matched rows whose amounts are missing
    or differ by more than 1.00, and ledger rows no bank line matches.

    Equal rows of each side are counted before the join and the counts
    multiplied after it, so a key repeated on both sides makes no row per pair.
    """
    ledger, bank = sides(spark, data_dir)
    entries = ledger.groupBy(LEDGER_KEY, "account_code", "amount").agg(F.count(F.lit(1)).alias("entries"))
    lines = bank.where(F.col(BANK_KEY).isNotNull()).groupBy(BANK_KEY, "total").agg(F.count(F.lit(1)).alias("lines"))
    amount, total = F.col("amount"), F.col("total")
    off = amount.isNull() | total.isNull() | (F.abs(F.try_subtract(amount, total)) > F.lit(AMOUNT_TOLERANCE).cast("decimal(18,2)"))
    pairs = F.coalesce(F.col("entries") * F.col("lines"), F.lit(0))
    return entries.join(lines, F.col(LEDGER_KEY) == F.col(BANK_KEY), "left").groupBy("account_code").agg(
        F.sum(pairs).alias("matched_rows"),
        F.sum(F.when(off, pairs).otherwise(0)).alias("mismatched_rows"),
        F.sum(F.when(F.col("lines").isNull(), F.col("entries")).otherwise(0)).alias("unmatched_rows"),
    )


AGING_BUCKETS = ((30, "0-30"), (90, "31-90"), (180, "91-180"))
AGING_LAST = "181+"


def unmatched_aging(spark: SparkSession, data_dir: str, as_of: date = date(2026, 7, 1)) -> DataFrame:
    """Ledger entries no bank line quotes, aged in day buckets as of ``as_of``.

    Each entry counts once however many copies the ledger holds. Both sides are
    reduced before their shuffle: distinct quoted refs, one row per entry.
    """
    ledger, bank = sides(spark, data_dir)
    quoted = bank.select(F.col(BANK_KEY).alias("ref")).where(F.col("ref").isNotNull()).distinct()
    entries = ledger.select(LEDGER_KEY, "posted_at", "amount").dropDuplicates([LEDGER_KEY])
    unmatched = entries.join(quoted, entries[LEDGER_KEY] == quoted["ref"], "left_anti")
    return unmatched.groupBy(_age_bucket("posted_at", as_of).alias("bucket")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("amount").alias("amount_total"),
    )


def open_items_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open ledger entries rolled forward month by month, per account and currency.

    An entry is open from its posting until the first bank line that quotes it.
    Every entry adds to the month it is posted in and is taken off in the month
    it is settled in, so only monthly sums are put in order.
    """
    ledger, bank = sides(spark, data_dir)
    paid = bank.where(F.col(BANK_KEY).isNotNull()).groupBy(F.col(BANK_KEY).alias("ref")).agg(F.min("value_at").alias("paid_at"))
    entries = ledger.where(F.col(LEDGER_KEY).isNotNull()).dropDuplicates([LEDGER_KEY])
    entries = entries.join(paid, entries[LEDGER_KEY] == paid["ref"], "left")
    # A line dated before the posting settles the entry as soon as it is posted.
    settled_at = F.when(F.col("paid_at").isNotNull(), F.greatest("paid_at", "posted_at"))
    move = lambda moment, sign: F.struct(F.to_date(F.date_trunc("month", moment)).alias("month"), F.lit(sign).alias("sign"))
    moves = entries.select("account_code", F.upper(strip(F.col("currency"))).alias("currency"), "amount", F.explode(F.array(move(F.col("posted_at"), 1), move(settled_at, -1))).alias("m"))
    by_month = moves.where("m.month is not null").groupBy("account_code", "currency", F.col("m.month").alias("month")).agg(
        F.count_if(F.col("m.sign") == 1).alias("posted"),
        F.count_if(F.col("m.sign") == -1).alias("settled"),
        F.sum(F.col("amount") * F.col("m.sign")).alias("moved"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("m.sign")).otherwise(0)).alias("priced"),
    )
    so_far = Window.partitionBy("account_code", "currency").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("posted") - F.col("settled")).over(so_far)
    amount = F.when(F.sum("priced").over(so_far) > 0, F.sum("moved").over(so_far)).cast("decimal(28,2)")
    rolled = by_month.select("account_code", "currency", "month", "posted", "settled", closing.alias("closing"), amount.alias("closing_amount"))
    opening = (F.col("closing") - F.col("posted") + F.col("settled")).alias("opening")
    return rolled.select("account_code", "currency", "month", opening, "posted", "settled", "closing", "closing_amount")


def _age_bucket(moment: str, as_of: date):
    age = F.datediff(F.lit(as_of), F.to_date(moment))
    bucket = F.lit(AGING_LAST)
    for limit, label in reversed(AGING_BUCKETS):
        bucket = F.when(age <= limit, F.lit(label)).otherwise(bucket)
    return bucket


def bank_lines_without_entry(spark: SparkSession, data_dir: str, as_of: date = date(2026, 7, 1)) -> DataFrame:
    """Bank lines that quote no ledger entry (a NULL ref or one that names no
    entry_id), aged by value date in day buckets as of ``as_of``, with their
    count and total: the bank-side twin of :func:`unmatched_aging`.

    Only the distinct ledger ids are shuffled against the lines that quote a
    ref (an anti join whose line side adaptive execution can split when one
    ref is hot); lines without a ref skip the shuffle. Every bank row counts,
    as the statement delivered it.
    """
    ledger, bank = sides(spark, data_dir)
    ids = ledger.select(F.col(LEDGER_KEY).alias("__id")).where(F.col("__id").isNotNull()).distinct()
    quoting = bank.where(F.col(BANK_KEY).isNotNull())
    # Lines without a ref can never match, so they skip the shuffle.
    lonely = quoting.join(ids, quoting[BANK_KEY] == ids["__id"], "left_anti") \
        .unionByName(bank.where(F.col(BANK_KEY).isNull()))
    return lonely.groupBy(_age_bucket("value_at", as_of).alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total").alias("amount_total"),
    )


# An entry that reaches the export this many days after its booking time is
# late for a month-end reconciliation cut-off.
LATE_AFTER_DAYS = 20


def late_ledger_arrivals(spark: SparkSession, data_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per account and posting month: entries loaded ``late_after_days`` or
    more after posting, the longest delay in calendar days and their amount.

    Late entries distort a reconciliation cut-off: the bank line is there, the
    entry is not yet. Re-delivered exact copies count once. Only the late rows
    are de-duplicated (one shuffle of a small share), then grouped with
    partial aggregation, so a dominant account costs no single large task.
    """
    ledger = read_table(spark, data_dir, LEDGER)
    late = ledger.where(
        F.col("loaded_at") >= F.col("posted_at") + F.make_dt_interval(F.lit(late_after_days))
    ).select(LEDGER_KEY, "account_code", "posted_at", "loaded_at", "amount").distinct()
    return late.groupBy(
        "account_code", F.trunc(F.to_date("posted_at"), "month").alias("posted_month")
    ).agg(
        F.count(F.lit(1)).alias("late_entries"),
        F.max(F.datediff(F.to_date("loaded_at"), F.to_date("posted_at"))).alias("max_delay_days"),
        F.sum("amount").alias("amount_total"),
    )


# Split payments are rounded per line, so their sum may miss the entry by a cent.
SPLIT_TOLERANCE = Decimal("0.01")


def split_payment_check(spark: SparkSession, data_dir: str, tolerance: Decimal = SPLIT_TOLERANCE) -> DataFrame:
    """Entries paid over two or more bank lines: the summed line totals
    against the ledger amount, and whether they agree within ``tolerance``.

    Line by line such entries show as amount mismatches; summed they do not.
    Lines are reduced to one row per ref (partial aggregation, so a ref on a
    third of the lines costs one row per task) and entries to their distinct
    (entry_id, amount) before the join. The sum is NULL, and so is the verdict,
    when a line's total is missing or the lines are in several currencies.
    """
    ledger, bank = sides(spark, data_dir)
    currency = F.upper(strip(F.col("currency")))
    summable = (F.count("total") == F.count(F.lit(1))) & F.min(currency).eqNullSafe(F.max(currency))
    per_ref = bank.where(F.col(BANK_KEY).isNotNull()).groupBy(F.col(BANK_KEY).alias(LEDGER_KEY)).agg(
        F.count(F.lit(1)).alias("lines"),
        F.when(summable, F.sum("total")).alias("lines_total"),
    ).where(F.col("lines") >= 2)
    entries = ledger.select(LEDGER_KEY, "amount").distinct()
    joined = entries.join(per_ref, LEDGER_KEY)
    return joined.select(
        LEDGER_KEY,
        "lines",
        "amount",
        "lines_total",
        F.try_subtract(F.col("amount"), F.col("lines_total")).alias("difference"),
        math_tolerance(F.col("amount"), F.col("lines_total"), tolerance).alias("within_tolerance"),
    )


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger account: entries delivered more than once and the surplus
    copies they add, to clean re-deliveries before reconciling.

    Copies are counted per entry with partial aggregation, then per account,
    so a hot account or entry is one row after the map side.
    """
    ledger = read_table(spark, data_dir, LEDGER)
    per_entry = ledger.groupBy("account_code", LEDGER_KEY).agg(F.count(F.lit(1)).alias("copies"))
    repeated = per_entry.filter(F.col("copies") > 1)
    return repeated.groupBy("account_code").agg(
        F.count(F.lit(1)).alias("repeated_entries"),
        F.sum(F.col("copies") - 1).alias("surplus_copies"),
    )
