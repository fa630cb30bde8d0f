"""Jobs without a plain-SQL form, checked against straightforward Python."""

from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

from tablerecon.plans import ledger

from .compare import norm
from .conftest import scale_dir
from .test_methods import brute_jaro_winkler, brute_levenshtein


def strip(s):
    return None if s is None else s.strip()


def normalized(a, b):
    la = None if a is None else strip(a).lower()
    lb = None if b is None else strip(b).lower()
    return la == lb


def lev(a, b):
    if a is None or b is None:
        return None
    longest = max(len(a), len(b))
    return 1.0 if longest == 0 else 1 - brute_levenshtein(a, b) / longest


def none_if_nan(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


@pytest.fixture(scope="module")
def frames():
    d = scale_dir("0.001")
    a = pd.read_parquet(f"{d}/ledger_entries.parquet")[["entry_id", "amount", "currency", "counterparty"]]
    b = pd.read_parquet(f"{d}/bank_lines.parquet")[["entry_ref", "line_id", "total", "currency", "payee"]]
    return a, b


def expected_reconciliation(a, b):
    rows = []
    b_by_key = {}
    for r in b.itertuples(index=False):
        if pd.notna(r.entry_ref):
            b_by_key.setdefault(int(r.entry_ref), []).append(r)
    matched_keys = set()
    for r in a.itertuples(index=False):
        partners = b_by_key.get(int(r.entry_id), []) if pd.notna(r.entry_id) else []
        if not partners:
            rows.append((int(r.entry_id), "only_a", none_if_nan(r.amount), None, None,
                         none_if_nan(r.currency), None, None, none_if_nan(r.counterparty), None, None))
        for p in partners:
            matched_keys.add(int(r.entry_id))
            amount, total = none_if_nan(r.amount), none_if_nan(p.total)
            diff = None if amount is None or total is None else Decimal(amount) - Decimal(total)
            rows.append((int(r.entry_id), "both", amount, total, diff,
                         none_if_nan(r.currency), none_if_nan(p.currency), normalized(none_if_nan(r.currency), none_if_nan(p.currency)),
                         none_if_nan(r.counterparty), none_if_nan(p.payee), lev(none_if_nan(r.counterparty), none_if_nan(p.payee))))
    a_keys = {int(k) for k in a["entry_id"].dropna()}
    for p in b.itertuples(index=False):
        key = None if pd.isna(p.entry_ref) else int(p.entry_ref)
        if key is None or key not in a_keys:
            rows.append((key, "only_b", None, none_if_nan(p.total), None, None, none_if_nan(p.currency), None,
                         None, none_if_nan(p.payee), None))
    return Counter(tuple(norm(v) for v in row) for row in rows)


def test_bank_reconciliation_matches_brute_force(spark, frames):
    a, b = frames
    got = Counter(tuple(norm(v) for v in row) for row in ledger.bank_reconciliation(spark, scale_dir("0.001")).collect())
    assert got == expected_reconciliation(a, b)


def test_jaro_winkler_job_matches_brute_force(spark, frames):
    a, b = frames
    merged = a.merge(b, left_on="entry_id", right_on="entry_ref")
    expected = Counter(
        (int(r.entry_id), int(r.line_id), norm(none_if_nan(r.counterparty)), norm(none_if_nan(r.payee)),
         norm(None if pd.isna(r.counterparty) or pd.isna(r.payee) else brute_jaro_winkler(r.counterparty, r.payee)))
        for r in merged.itertuples(index=False)
    )
    got = Counter(tuple(norm(v) for v in row) for row in ledger.method_fuzzy_jaro_winkler(spark, scale_dir("0.001")).collect())
    assert got == expected


def test_levenshtein_job_matches_brute_force(spark, frames):
    a, b = frames
    merged = a.merge(b, left_on="entry_id", right_on="entry_ref")
    expected = Counter(
        (int(r.entry_id), int(r.line_id), norm(none_if_nan(r.counterparty)), norm(none_if_nan(r.payee)),
         norm(lev(none_if_nan(r.counterparty), none_if_nan(r.payee))))
        for r in merged.itertuples(index=False)
    )
    got = Counter(tuple(norm(v) for v in row) for row in ledger.method_fuzzy_levenshtein(spark, scale_dir("0.001")).collect())
    assert got == expected
