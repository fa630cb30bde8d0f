"""A stored reconciliation after several deliveries, against one of all rows at once."""

import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablerecon.operators.refresh import stored_reconciliation, take_delivery

ENTRY, LINE = "entry_id long, amount decimal(18,2)", "line_id long, entry_ref long, total decimal(18,2)"


def expected(deliveries):
    entries, lines, changed = {}, {}, {}
    for run, (new_entries, new_lines) in enumerate(deliveries, 1):
        for key, amount in new_entries:
            if key is not None and key not in entries:
                entries[key], changed[key] = amount, run
        for line, key, total in new_lines:
            if key is not None and line not in lines:
                lines[line], changed[key] = (key, total), run
    rows = {}
    for key, run in changed.items():
        totals = [total for k, total in lines.values() if k == key]
        status = "only_a" if not totals else "both" if key in entries else "only_b"
        known = [t for t in totals if t is not None]
        rows[key] = (status, entries.get(key), len(totals), sum(known) if known else None, run)
    return rows


def rows_of(table):
    rows = table.collect()
    found = {r.join_key: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_deliveries_repeats_and_a_failed_run(spark, scratch_dir):
    draw = random.Random(8)
    money = lambda: draw.choice([None, Decimal(draw.randrange(-500, 900)) / 4])
    key = lambda: draw.choice([None, 7, 7, *range(30)])
    deliveries = []
    for run in range(3):
        entries = [(i, money()) for i in draw.sample(range(run * 10, run * 10 + 10), 8)]
        deliveries.append((entries + entries[:2] + [(None, Decimal(1))], [(100 * run + i, key(), money()) for i in range(12)]))
    tables = lambda d: (spark.createDataFrame(d[0], ENTRY), spark.createDataFrame(d[1], LINE))
    for run, delivery in enumerate(deliveries, 1):
        assert rows_of(take_delivery(*tables(delivery), run, scratch_dir, 5)) == expected(deliveries[:run])

    before = files(scratch_dir)
    assert rows_of(take_delivery(*tables(deliveries[1]), 4, scratch_dir, 5)) == expected(deliveries)
    assert files(scratch_dir) == before

    entries, lines = tables(([(900, Decimal(1))], [(901, 900, Decimal(1))]))
    with pytest.raises(Exception, match="stopped"):
        take_delivery(entries, lines.withColumn("total", F.raise_error(F.lit("stopped")).cast("decimal(18,2)")), 5, scratch_dir, 5)
    assert rows_of(stored_reconciliation(spark, scratch_dir)) == expected(deliveries)
    assert rows_of(take_delivery(entries, lines, 5, scratch_dir, 5))[900] == ("both", Decimal(1), 1, Decimal(1), 5)
