import random

import numpy as np

from tablerecon.llm import near_text, near_vectors
from tablerecon.llm.components import connected_components
from tablerecon.llm.words import word_hashes
from tests.llm.tables import clashing, documents, prose


def classes(pairs, nodes):
    """Smallest reachable node of each, by plain search."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loose_ends(spark):
    draw = random.Random(4)
    pairs = [(i, i + 1) for i in range(100, 112)] + [(7, i) for i in range(200, 260)] + [(5, 5), (1, 3), (3, 1)]
    pairs += [(draw.randrange(1000, 1200), draw.randrange(1000, 1200)) for _ in range(90)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    ends = {n for a, b in pairs if a != b for n in (a, b)}
    assert found == classes([p for p in pairs if p[0] != p[1]], ends)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def runs(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def edited(text, seed, edits):
    words, draw = text.split(), random.Random(seed)
    for i in range(edits):
        words[draw.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def test_near_copies_are_grouped_and_others_are_not(spark):
    texts = {i: prose(i, 300, 5000) for i in range(60)}
    texts |= {100 + i: edited(texts[i], i, 2) for i in range(30)}
    texts |= {200 + i: edited(texts[i], i, 30) for i in range(30, 60)}
    texts |= {300 + i: edited(texts[0], 50 + i, 3) for i in range(150)}
    texts |= {500 + i: texts[1] for i in range(200)}
    found = {r.doc_id: r for r in near_text.near_texts(clashing(documents(spark, list(texts.items())))).collect()}
    ids = sorted(texts)
    distinct = {texts[i]: i for i in reversed(ids)}
    reps = sorted(distinct.values())
    sets = {i: runs(texts[i]) for i in reps}
    pairs = [(a, b) for a in reps for b in reps if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    expected = classes(pairs + [(distinct[t], i) for i, t in texts.items()], ids)
    assert {i: r.group_id for i, r in found.items()} == expected
    assert all(r.kept == (i == r.group_id) for i, r in found.items())


def test_groups_of_texts_from_one_template_equal_all_pairs(spark):
    template = prose(1, 400, 5000)
    texts = {i: edited(template, i, 6) for i in range(100)}
    texts |= {100 + i * 7 % 100: edited(texts[i], 100 + i, 7) for i in range(100)}
    docs = documents(spark, list(texts.items()))
    rarity = near_text.word_rarity(docs)
    hashed = docs.select("doc_id", word_hashes(docs["text"]).alias("words")).collect()
    weighted = {r.doc_id: near_text.weighted_runs(np.array(r.words, np.int32), rarity) for r in hashed}
    pairs = [(a, b) for a in texts for b in texts if a < b and near_text.similarity(weighted[a], weighted[b]) >= 0.8]
    found = {r.doc_id: r.group_id for r in near_text.near_texts(docs).collect()}
    assert found == classes(pairs, texts)


def test_odd_texts(spark):
    rows = [(1, None), (2, None), (3, ""), (4, ""), (5, " \n"), (6, "one two"), (7, "One  two"), (8, "one three"), (9, "same"), (9, "same"), (None, "same")]
    found = near_text.near_texts(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.group_id or 0, r.kept) for r in found) == [
        (0, 0, True), (1, 1, True), (2, 2, True), (3, 3, True), (4, 3, False), (5, 5, True),
        (6, 6, True), (7, 6, False), (8, 8, True), (9, 9, True), (9, 9, True),
    ]
    assert near_text.near_texts(documents(spark, [])).count() == 0


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 40)
    draw = np.random.default_rng(5)
    base = draw.normal(size=(900, 12))
    near = base[draw.integers(0, 60, 300)] + draw.normal(size=(300, 12)) * 0.17
    vectors = np.concatenate([base, near, np.repeat(base[:1], 50, axis=0)]).astype(np.float32)
    labels = draw.integers(0, 2, len(vectors)).tolist()
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(9000, None, 1), (9001, [0.0] * 12, 1), (9002, rows[0][1], None), (9003, [float("nan"), *[1.0] * 11], 1), (9004, [None, *[1.0] * 11], 1), (9005, [], 1), (9006, [float("inf"), *[1.0] * 11], 1), (9007, [1.0, 2.0], 1), (None, rows[0][1], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(3)
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(clashing(table)).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(close, False)
    root = classes(np.argwhere(close).tolist(), range(len(vectors)))
    expected = {i: (int(close[i].sum()), root[i]) for i in range(len(vectors))} | {r[0]: (0, r[0]) for r in odd}
    assert close.sum() > 500
    assert found == expected


def test_no_pair_is_lost_between_cells():
    draw = np.random.default_rng(6)
    one = draw.normal(size=(4000, 8))
    other = one + draw.normal(size=one.shape) * 0.06 * np.linalg.norm(one, axis=1, keepdims=True)
    one, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (one, other))
    centres = near_vectors.fit_centres(one, 50)
    a, b = (near_vectors.cells_of(x, centres, 0.2) for x in (one, other))
    close = (one * other).sum(1) >= 0.98
    assert close.sum() > 1000
    assert all(x[0] in y or y[0] in x for x, y, near in zip(a, b, close, strict=True) if near)
    assert np.mean([len(x) for x in a]) < 25


def test_no_vectors(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_one_document_of_each_group_stays(spark):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, a), (1, a), (2, f"{a} end"), (3, b), (4, b), (4, c), (5, None), (5, None), (None, a)]
    docs = clashing(documents(spark, rows))
    kept = near_text.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, a), (3, b), (4, c), (5, None), (5, None), (None, a)], key=str)


def test_an_id_with_two_texts_loses_neither_in_any_row_order(spark):
    text, other = prose(1, 80), prose(2, 80)
    near = text + " more"
    rows = [(1, near), (2, other), (2, text)]
    for order in ([0, 1, 2], [2, 1, 0], [1, 0, 2]):
        left = near_text.keep_one_of_each(documents(spark, [rows[i] for i in order])).collect()
        assert sorted((r["doc_id"], r["text"]) for r in left) == sorted([(1, near), (2, other)])
    both = near_text.keep_one_of_each(documents(spark, [(3, text), (3, near), (3, text), (4, None)])).collect()
    assert sorted(r["doc_id"] for r in both) == [3, 4]
