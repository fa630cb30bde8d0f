"""Combined payments, and what loads change on stock items, against plain Python."""

import random
from decimal import Decimal
from itertools import combinations

import pytest

from tablerecon.operators.covered import covered_entries
from tablerecon.plans import stock

from .conftest import scale_dir

ENTRY = "entry_id long, name string, amount decimal(18,2)"
PAYMENT = "payment_id long, name string, total decimal(28,2)"


def covered(payment, entries):
    _, name, total = payment
    mine = [(i, amount) for i, n, amount in entries if n == name and None not in (n, amount)]
    sets = [s for n in (2, 3) for s in combinations(sorted(mine), n) if sum(a for _, a in s) == total]
    return len(sets) > 1, [i for i, _ in sets[0]] if len(sets) == 1 else None


@pytest.mark.parametrize("size", [3, 8, 1000])
def test_covered_entries_equal_a_search_of_all_sets(spark, size):
    draw = random.Random(size)
    amount = lambda: draw.choice([None, Decimal(0), Decimal("-7.31"), Decimal(25), *(Decimal(draw.randrange(-90000, 400000)) / 100 for _ in range(12))])
    entries = [(i, draw.choice(["acme", "acme", "beta", None]), amount()) for i in range(70)]
    # An amount that many entries share, and one that three share.
    entries += [(100 + i, "acme", Decimal("9.99")) for i in range(30)] + [(200 + i, "gamma", Decimal("1.10")) for i in range(3)]
    priced = [e for e in entries if None not in e]
    payments = []
    for i in range(60):
        name = draw.choice(["acme", "beta", "gamma"])
        paid = draw.sample([e for e in priced if e[1] == name], draw.choice([2, 3]))
        payments.append((i, name, sum(e[2] for e in paid)))
    payments += [(90, "acme", None), (91, None, Decimal(1)), (92, "nobody", Decimal(1)), (93, "beta", Decimal("1e24")), (94, "acme", Decimal("19.98"))]
    found = covered_entries(spark.createDataFrame(payments, PAYMENT), spark.createDataFrame(entries, ENTRY), ["name"], size).collect()
    assert {r.payment_id: (r.ambiguous, r.entry_ids) for r in found} == {p[0]: covered(p, entries) for p in payments}
    assert len(found) == len(payments)


def test_no_payments_and_no_entries(spark):
    one = spark.createDataFrame([(1, "acme", Decimal(3))], PAYMENT)
    assert covered_entries(one, spark.createDataFrame([], ENTRY), ["name"]).collect()[0].asDict() == {"payment_id": 1, "total": Decimal(3), "ambiguous": False, "entry_ids": None}
    assert covered_entries(one.limit(0), spark.createDataFrame([], ENTRY), ["name"]).count() == 0


def as_text(value):
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, list):
        return "[" + ", ".join("null" if v is None else v for v in value) + "]"
    return value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_of_stock_items_equal_comparing_row_by_row(spark, folder):
    data = scale_dir("0.001").replace("sf0.001", folder)
    loaded = {r.load_seq: r.loaded_at for r in spark.read.parquet(f"{data}/raw_inventory.parquet").select("load_seq", "loaded_at").collect()}
    rows = [r.asDict() for r in stock.refine_table(spark, data, stock.INVENTORY).where("is_valid").collect()]
    expected, last = {}, {}
    for row in sorted(rows, key=lambda r: (loaded[r["load_seq"]], r["load_seq"])):
        before = last.get(row["human_key"])
        for name in stock.STOCK_ATTRIBUTES:
            if before and name in row and before[name] != row[name]:
                expected[row["load_seq"], name] = (row["human_key"], before["load_seq"], before[name], row[name])
        last[row["human_key"]] = row
    found = stock.stock_change_log(spark, data).collect()
    read = lambda text, value: float(text) if isinstance(value, float) and text is not None else text
    got = {(r.load_seq, r.attribute): r for r in found}
    assert len(found) == len(got) and got.keys() == expected.keys() and expected
    for key, (human_key, previous, old, new) in expected.items():
        row = got[key]
        assert (row.human_key, row.previous_load_seq) == (human_key, previous)
        assert (read(row.old_value, old), read(row.new_value, new)) == (as_text(old), as_text(new))
