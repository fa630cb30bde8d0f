import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablerecon.llm import masked_lm, warc
from tests.llm.tables import clashing, documents, prose


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"https://site.example/{i}", f"<p>{'é text ' * (i % 90)}{i}</p>\r\n\r\n") for i in range(5000)] + [(None, None, None), (7, None, "")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)


def faults(spark, mine, theirs):
    found = warc.audit(spark, warc.fixity_tree(mine), warc.fixity_tree(theirs)).collect()
    return sorted((r.fault, r.record_id) for r in found if r.fault != "moved"), [r for r in found if r.fault == "moved"]


def test_files_are_read_back_as_written(spark, pages, scratch_dir):
    warc.write_warc(warc.page_records(clashing(pages)), f"{scratch_dir}/warc")
    read = warc.read_warc(spark, f"{scratch_dir}/warc")
    written = warc.page_records(pages)
    rows = lambda df: sorted((r.warc_file, r.record_id, r.record) for r in df.collect())
    assert rows(read) == rows(written)
    assert faults(spark, read, warc.read_warc(spark, f"{scratch_dir}/warc")) == ([], [])


def test_audit_finds_each_kind_of_damage(spark, pages):
    records = warc.page_records(pages)
    number = F.col("position")
    other = records.withColumn("record", F.when(number.isin(1, 4321), F.translate("record", "p", "q")).otherwise(F.col("record")))
    other = other.where("position is null or position != 2990")
    found, moved = faults(spark, records, other)
    assert found == [("altered", "<urn:page:1>"), ("altered", "<urn:page:4321>"), ("missing", "<urn:page:2990>")]
    assert {r.record_id for r in moved} == {f"<urn:page:{i}>" for i in range(2991, 4000)}


def test_offsets_are_places_in_the_files(spark, pages, scratch_dir):
    records = warc.page_records(pages.where("page_id < 2500"))
    other = records.withColumn("record", F.when(F.col("position") % 400 == 399, F.translate("record", "p", "q")).otherwise(F.col("record")))
    for name, replica in (("mine", records), ("theirs", other.where("position != 2490"))):
        warc.write_warc(replica, f"{scratch_dir}/{name}")
    trees = [warc.fixity_tree(warc.read_warc(spark, f"{scratch_dir}/{name}")) for name in ("mine", "theirs")]
    found = warc.audit(spark, *trees).collect()
    assert len(found) == 6 + 1 + 9
    for r in found:
        for name, offset in (("mine", r.byte_offset), ("theirs", r.replica_offset)):
            if offset is not None:
                (file,) = Path(scratch_dir, name, f"warc_file={r.warc_file}").glob("part-*")
                assert file.read_bytes()[offset:].startswith(b"WARC/1.1\r\n")


def test_any_version_is_read(spark, scratch_dir):
    record = "WARC/{}\r\nWARC-Record-ID: <urn:page:{}>\r\nContent-Length: 4\r\n\r\nbody"
    made = [record.format(version, i) for i, version in enumerate(["1.0", "1.1", "1.0"])]
    Path(scratch_dir, "old.warc").write_bytes("".join(f"{r}\r\n\r\n" for r in made).encode())
    read = warc.read_warc(spark, scratch_dir).orderBy("position").collect()
    assert [(r.warc_file, r.record_id, r.record) for r in read] == [("old.warc", f"<urn:page:{i}>", r) for i, r in enumerate(made)]


def test_empty_replicas(spark, pages):
    records = warc.page_records(pages.limit(0))
    assert faults(spark, records, records) == ([], [])


def test_training_prefers_words_in_their_places(spark):
    draw = random.Random(9)
    parts = [["the", "a", "one"], ["red", "old", "tall"], ["dog", "tree", "house"], ["sees", "likes", "meets"]]
    made = [" ".join(draw.choice(parts[i % 4]) for i in range(80)) for _ in range(800)]
    mixed = [" ".join(draw.sample(t.split(), 80)) for t in made[:100]]
    train = documents(spark, list(enumerate(made)))
    known = masked_lm.count_words(train)
    network = masked_lm.train(train, known)
    score = lambda texts: {r.doc_id: r for r in masked_lm.score(clashing(documents(spark, list(enumerate(texts)))), known, network).collect()}
    right, wrong = score(made[:100]), score(mixed)
    assert all(right[i].per_word > wrong[i].per_word for i in range(100))
    odd = score([None, "", " ", "dog"])
    assert [odd[i].n_words for i in range(4)] == [0, 0, 0, 1]
    assert odd[0].log_likelihood == 0 and odd[0].per_word is None and odd[3].per_word < 0


def test_neighbours_choose_between_equally_rare_words(spark):
    draw = random.Random(4)
    stored = lambda texts: spark.createDataFrame([(i, len(t), np.array(t, "<u2").tobytes()) for i, t in enumerate(texts)], "doc_id long, n_words long, tokens binary")
    # Tokens below 50 are common, 50 and 51 too; even ones from 100 on follow 50, odd ones 51.
    phrases = [[draw.randrange(50), draw.randrange(50), 50 + rare % 2, rare] for rare in range(100, 200)] * 400
    draw.shuffle(phrases)
    train = stored([sum(phrases[at : at + 50], []) for at in range(0, len(phrases), 50)])
    known = masked_lm.count_words(train)
    network = masked_lm.train(train.crossJoin(spark.range(20)).select(train.columns), known)
    texts = [[1, first, rare, 2] for rare in range(100, 200) for first in (50, 51)]
    found = {r.doc_id: r.log_likelihood for r in masked_lm.score(stored(texts), known, network).collect()}
    for even in range(0, 100, 2):
        odd = even + 1
        assert found[2 * even] + found[2 * odd + 1] > found[2 * even + 1] + found[2 * odd] + 1


def test_score_is_the_sum_over_hidden_tokens(spark):
    made = documents(spark, [(i, prose(i, 40, 90)) for i in range(60)])
    stored = masked_lm.tokenize(made)
    known = masked_lm.count_words(stored)
    network = masked_lm.train(stored, known)
    ids = {r.doc_id: np.frombuffer(r.tokens, "<u2") for r in stored.collect()}
    for r in masked_lm.score(made, known, network).where("doc_id < 5").collect():
        outside, total = [masked_lm.OUTSIDE] * 2, 0.0
        near = [*outside, *known.classes[ids[r.doc_id]], *outside]
        for at, token in enumerate(ids[r.doc_id]):
            around = np.array([[near[at + 2 + offset]] for offset in masked_lm.AROUND])
            chosen = (known.beside[0, near[at + 1], token] + known.beside[1, near[at + 3], token]) / 2
            total += network.log_probabilities(network.hidden(around))[0, known.classes[token]] + np.log(chosen)
        assert r.log_likelihood == pytest.approx(total, rel=1e-4) and r.n_words == 40
    for side, near in ((0, 3), (1, masked_lm.OUTSIDE)):
        assert np.bincount(known.classes, known.beside[side, near], masked_lm.CLASSES) == pytest.approx(np.ones(masked_lm.CLASSES), abs=1e-3)


def test_probabilities_sum_to_one_and_steps_see_both_sides():
    known = masked_lm.vocabulary(np.arange(masked_lm.BUCKETS) % 97)
    network = masked_lm.Network()
    words = np.arange(1000, 1010, dtype=np.int32)
    (around, target, _), = masked_lm._steps(words, np.array([0, 4, 4, 10]), known)
    classes = known.classes[words]
    assert target.tolist() == classes.tolist()
    out = masked_lm.OUTSIDE
    assert around[:, 0].tolist() == [out, out, classes[1], classes[2]]
    assert around[:, 3].tolist() == [classes[1], classes[2], out, out]
    assert around[:, 6].tolist() == [classes[4], classes[5], classes[7], classes[8]]
    assert np.exp(network.log_probabilities(network.hidden(around))).sum(1) == pytest.approx(np.ones(10), abs=1e-5)
    shares = np.bincount(known.classes, np.exp(known.log_share.astype(float)), masked_lm.CLASSES)
    assert shares == pytest.approx(np.ones(masked_lm.CLASSES), abs=1e-3)


def test_gradient_step_lowers_the_loss():
    draw = np.random.default_rng(2)
    around, target = draw.integers(0, masked_lm.CLASSES, (4, 256)).astype(np.int16), draw.integers(0, 9, 256)
    network = masked_lm.Network()
    loss = lambda: -network.log_probabilities(network.hidden(around))[np.arange(256), target].mean()
    before = loss()
    for _ in range(20):
        network.learn(around, target, 0.5)
    assert loss() < before - 0.5


def test_no_documents(spark):
    none = documents(spark, [])
    known = masked_lm.count_words(none)
    assert masked_lm.score(none, known, masked_lm.train(none, known)).count() == 0
