"""The Merkle manifest, the binary token files and the bit-plane clustering."""

import hashlib
import math
import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablerecon.llm import bit_planes, manifest, token_files
from tests.llm.tables import DOCUMENTS, clashing, documents, prose


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def path(found, at):
    steps = []
    for level in found[:-1]:
        run = at // 8 * 8
        steps.append(("".join(level[run:at]), "".join(level[at + 1 : run + 8])))
        at //= 8
    return steps


def proofs_by_hand(rows):
    """(leaf, subroot, root, siblings) of each row, with the whole trees in memory."""
    leaf = lambda r: digest(*(field(r[i]) for i in (0, 3, 2, 4, 1)))
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    order = lambda r: (r[0] is None, r[0] or 0, leaf(r))
    trees = {lang: sorted((r for r in rows if r[2] == lang), key=order) for lang in langs}
    built = {lang: levels([leaf(r) for r in trees[lang]]) for lang in langs}
    top = levels([built[lang][-1][0] for lang in langs])
    return sorted((leaf(r), built[lang][-1][0], top[-1][0], path(built[lang], i) + path(top, n)) for n, lang in enumerate(langs) for i, r in enumerate(trees[lang]))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1, "": 8}, {"en": 1100, "ñ": 65, "de": 64} | {f"x{i}": 1 for i in range(9)}])
def test_manifest_equals_trees_in_memory(spark, sizes):
    rows = [(i * 3 % 2003, f"T{i} ñ", lang, None if i % 7 else "s", i) for lang, n in sizes.items() for i in range(n)]
    rows += [(5, None, "en", "s", None), (None, "A", "en", None, 1), (5, "twice", "en", "s", 1), (5, "twice", "en", "s", 1)]
    table = clashing(spark.createDataFrame(rows, DOCUMENTS)).withColumn("leaf", manifest.row_hash())
    proved = manifest.prove(table)
    found = [(r["leaf"], r["subroot"], r["root"], [(s["before"], s["after"]) for s in r["siblings"]]) for r in proved.collect()]
    assert sorted(found) == proofs_by_hand(rows)
    folded = proved.select(manifest.folded(F.col("leaf"), F.col("siblings")) == F.col("root"), manifest.folded(F.lit("0" * 64), F.col("siblings")) == F.col("root"))
    assert {tuple(r) for r in folded.collect()} == {(True, False)}


def test_manifest_of_an_empty_table(spark):
    assert manifest.prove(documents(spark, []).withColumn("leaf", manifest.row_hash())).collect() == []


def stored(spark, table, wanted=None, **options):
    path = tempfile.mkdtemp(prefix="tablerecon-ids-") + "/new"
    token_files.write_token_files(table, token_files.tokenizer_file(), path, **options)
    return path, token_files.read_token_files(spark, path, table if wanted is None else wanted)


def test_token_files_hold_what_the_tokenizer_gives(spark):
    gaps = ["a  b   c", " a\n b", "\n\n x \n  y", "x \n", "  ", "", None, "it's 's <|endoftext|> !", "ñandú　  x\xa0 y", "word" * 30_000]
    rows = [(1000 - i, text) for i, text in enumerate(gaps + [prose(i, 400) for i in range(60)])]
    _, found = stored(spark, clashing(documents(spark, rows)), shard_bytes=5000)
    tokenizer = Tokenizer.from_file(token_files.tokenizer_file())
    tokenizer.encode_special_tokens = True
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted((r[0], r[1], r[2], bytes(r[3])) for r in found.collect()) == expected


def test_words_in_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN", 20)
    encoder, given = token_files.Encoder(token_files.tokenizer_file()), []
    tokenizer = encoder.tokenizer

    class Watched:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    for i in range(40):
        text = f"each of the same words, beside\nnew{i} ones{i}"
        assert np.frombuffer(encoder.encode(pa.array([text]))[0].as_py(), encoder.type).tolist() == tokenizer.encode(text).ids
    assert "".join(given).count(" same") == 1


def test_token_files_with_missing_repeated_and_null_ids(spark):
    table = documents(spark, [(1, "a"), (2, "b"), (2, "b c"), (2, "b"), (None, "x"), (None, "y z")])
    path, found = stored(spark, table)
    assert sorted(r["n_tokens"] for r in found.collect() if r["doc_id"] == 2) == [2, 2, 3]
    assert sorted(r["n_tokens"] for r in found.collect() if r["doc_id"] is None) == [2, 3]
    some = spark.createDataFrame([(2,), (77,), (1,)], "doc_id long")
    assert sorted(r["doc_id"] for r in token_files.read_token_files(spark, path, some).collect()) == [1, 2]
    assert stored(spark, documents(spark, []))[1].collect() == []


def test_perfect_hash_gives_each_key_a_slot():
    keys = np.zeros(5000, [("id", np.int64), ("nth", np.int64)])
    keys["id"], keys["nth"] = np.arange(5000) // 2 * 977, np.arange(5000) % 2
    table = token_files.build_hash(keys)
    assert sorted(token_files.slots(table, keys)) == list(range(5000))


def clusters_by_hand(rows, clusters, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: digest(f"1:{r[0]}"))
    centres = [list(v) for _, v in kept[:clusters]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min(range(len(centres)), key=lambda k: (apart(v, centres[k]), k))
    for _ in range(rounds):
        own = [nearest(v) for _, v in kept]
        for k in set(own):
            members = [v for (_, v), o in zip(kept, own, strict=True) if o == k]
            centres[k] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return sorted((i, k := nearest(v), apart(v, centres[k]), digest(",".join(map(str, centres[k])))) for i, v in kept)


@pytest.mark.parametrize("spread", [1, 5000])
def test_bit_planes_equal_plain_distances(spark, spread):
    draw = random.Random(5)
    vector = lambda: [draw.uniform(-spread, spread) for _ in range(64)]
    rows = [(i, vector()) for i in range(150)]
    rows += [(200, rows[0][1]), (201, None), (202, [0.5] * 63), (203, [math.nan] + [0.0] * 63), (204, [None] + [0.0] * 63), (205, [math.inf] * 64), (206, [0.0] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3).withColumn("cluster", F.lit("x"))
    found = bit_planes.cluster(table, clusters=6, rounds=2).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"], r["centroid_sha256"]) for r in found) == clusters_by_hand(rows, 6, 2)
    assert {r["inertia"] for r in found} == {sum(r["distance"] for r in found)}
    for r in found:
        assert r["cluster_inertia"] == sum(o["distance"] for o in found if o["cluster"] == r["cluster"])


def test_bit_planes_with_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.1] * 64), (2, [-0.9] * 64)], "vec_id long, embedding array<float>")
    assert sorted((r["distance"], r["inertia"]) for r in bit_planes.cluster(two).collect()) == [(0, 0), (0, 0)]
    assert bit_planes.cluster(two.limit(0)).collect() == []
