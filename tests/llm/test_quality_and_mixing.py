import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablerecon.llm import mixing, quality
from tests.llm.tables import clashing, documents, prose


def test_pair_sum_equals_all_pairs():
    random = np.random.default_rng(1)
    machine = quality.FactorisationMachine(random.normal(size=50), random.normal(size=(50, 3)))
    places, values = np.array([3, 7, 20, 41]), random.normal(size=4)
    pairs = sum(machine.factors[places[i]] @ machine.factors[places[j]] * values[i] * values[j] for i in range(4) for j in range(i))
    assert machine.score(places, values) == pytest.approx(1 / (1 + np.exp(-(machine.linear[places] @ values + pairs))))


def test_held_out_rows_are_classified_and_never_learnt_from(spark):
    good = [(i, prose(i, 80)) for i in range(150)]
    bad = [(i, prose(i, 80).upper().replace(" ", "!! ")) for i in range(150, 300)]
    odd = [(900, None), (901, ""), (902, " "), (None, prose(1, 30)), (0, good[0][1])]
    docs = clashing(documents(spark, good + bad + odd))
    held = lambda i: zlib.crc32(str(i).encode()) % 3 == 1
    # Labels of held-out rows are turned round: learning from them would show.
    labels = spark.createDataFrame([(i, int((i < 150) != held(i))) for i in range(300)] + [(5, None), (None, 1), (7777, 1)], "doc_id long, quality int")
    machine = quality.train(docs, labels)
    rows = quality.score(docs, machine).collect()
    assert len(rows) == 305 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    tested = [r for r in rows if r.held_out and r.doc_id < 300]
    assert all(r.held_out == held(r.doc_id) for r in rows if r.doc_id is not None) and len(tested) > 60
    assert sum(r.predicted == int(r.doc_id < 150) for r in tested) >= 0.97 * len(tested)
    kept = quality.keep_good(docs, machine)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted(r.doc_id or -1 for r in rows if r.predicted)


def test_nothing_to_learn_from(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    machine = quality.train(documents(spark, [(1, "a b")]), labels)
    assert [r.predicted for r in quality.score(documents(spark, [(1, "a b")]), machine).collect()] == [1]
    assert quality.score(documents(spark, []), machine).count() == 0


def plain_targets(sizes):
    """Share by weight; fix sources above their cap and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    fixed = {}
    while True:
        free = [s for s in order if s not in fixed]
        rest = 1.5 * sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: 2 * sizes[s] for s in over}


def test_targets_and_balanced_totals(spark):
    random = np.random.default_rng(3)
    rows, sizes = [], {}
    for source, count in {"b": 4000, "a": 40, "é": 300, "": 25, None: 60, "Z": 1}.items():
        for size in np.exp(random.normal(5, 1.2, count)).astype(int).tolist():
            rows.append((len(rows), source, size))
            sizes[source] = sizes.get(source, 0) + size
    df = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(4)
    mixed = mixing.mix(clashing(df))
    found = mixed.collect()
    assert sorted(r.doc_id for r in found) == list(range(len(rows)))
    assert all(0 <= r.copies <= 2 for r in found)
    targets = plain_targets(sizes)
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert all(r.target == pytest.approx(target) and r.source_size == sizes[source] for r in own)
        if len(own) > 20:
            assert abs(sum(r.size * r.copies for r in own) - target) <= max(3, 0.002 * target, max(r.size for r in own) / 2)
            ratio = target / sizes[source]
            assert abs(sum(r.copies for r in own) - ratio * len(own)) <= 10
    again = mixing.mix(df.repartition(7)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in found}


def test_odd_rows_are_mixed_and_taken(spark):
    docs = clashing(documents(spark, [(1, "a b c", "x"), (1, "a b c", "x"), (2, None, None), (None, "d e", "y"), (4, "", "y"), (5, "f g h i", "x")]))
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    mixed = mixing.mix(docs.select("doc_id", "source", size.alias("size")))
    copies = {r.doc_id: r.copies for r in mixed.collect()}
    assert len(copies) == 5
    taken = mixing.take(docs, mixed, size)
    assert taken.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in taken.groupBy("doc_id").count().collect()}
    assert counts == {i: c * (2 if i == 1 else 1) for i, c in copies.items() if c}
    assert mixing.mix(documents(spark, []).select("doc_id", "source", F.lit(1).alias("size"))).count() == 0
