"""All credentials in here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from tablerecon.llm import notices, secrets
from tests.llm.tables import clashing, documents, prose

NOTICE = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
ACCESS = "AKIA" + "EXAMPLE0TEST0001"
KEY = "abcdEFGH0123" * 3 + "wXy9"


def notice(text):
    found = notices.scan(text)
    return found["base_labels"], found["labels"], found["n_base"], found["first_word"], found["last_word"]


def test_phrases_are_consecutive_words():
    assert notice("The MIT-License and the mit\nlicense.") == ("mit", "mit", 2, 1, 5)
    assert notice("submit license, mit licenses, mit the license") == ("", "", 0, None, None)
    assert notice("GNU General Public License; Apache License") == ("apache,gpl", "apache,gpl", 2, 1, 4)
    assert notice(None) == notice("") == notice("...") == ("", "", 0, None, None)


def test_altered_notices_are_found_with_their_words_and_errors():
    text = f"one two {NOTICE.replace('hereby', 'herby').replace('charge', 'charges')} three"
    found = notices.scan(text)
    assert found["labels"] == "mit" and found["base_labels"] == ""
    assert found["notices"] == [{"label": "mit", "first_word": 2, "last_word": 17, "errors": 2}]
    assert 0 < found["score"] < 1
    assert notices.scan(prose(1, 5000))["notices"] == []


def test_notices_equal_a_search_without_seeds():
    words = " ".join(re.findall("[a-z]+", NOTICE.lower()))
    for cut in range(0, len(words), 7):
        text = f"{prose(cut, 20)} {words[:cut]}{words[cut + 2:]} {prose(cut + 1, 20)}"
        pattern = notices._search()[1][words][2]
        expected = [(m.start(), m.end()) for m in pattern.finditer(text)]
        assert [(a, b) for label, a, b, _ in notices.altered_notices(text) if label == "mit"] == expected


def test_notices_side_by_side_are_all_found():
    words = " ".join(re.findall("[a-z]+", NOTICE.lower()))
    altered = words.replace("hereby", "herby").replace("charge", "charges")
    for texts in ([altered, words], [words, altered], [altered, altered, words, words, altered]):
        found = notices.altered_notices(" ".join(texts))
        expected, at = [], 0
        for text in texts:
            expected.append(("mit", at, at + len(text), 2 if text == altered else 0))
            at += len(text) + 1
        assert found == expected


def test_every_copy_of_a_notice_in_a_long_text_is_found():
    words = " ".join(re.findall("[a-z]+", NOTICE.lower()))
    assert len(notices.altered_notices(" ".join([words] * 2000))) == 2000


def test_phrase_places_equal_a_plain_search():
    draw = random.Random(4)
    pieces = ["MIT", "license", "Apache", "general", "public", "License;", "é", "mit-license", "\n"]
    for _ in range(200):
        text = " ".join(draw.choice(pieces) for _ in range(draw.randrange(40)))
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for phrase, label in notices.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = sorted(i for i, _ in places)
        expected = (",".join(sorted({label for _, label in places})), len(places), starts[0] if starts else None, starts[-1] if starts else None)
        found = notices.scan(text)
        assert (found["base_labels"], found["n_base"], found["first_word"], found["last_word"]) == expected
        assert found["n_words"] == len(words)


def test_notices_of_a_table(spark):
    rows = [(1, "mit license"), (1, "mit license"), (2, None), (None, ""), (3, "é " * 5)]
    found = notices.find_notices(clashing(documents(spark, rows))).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_base) for r in found) == [(0, 0, 0), (1, 2, 1), (1, 2, 1), (2, 0, 0), (3, 5, 0)]
    assert notices.find_notices(documents(spark, [])).count() == 0


def plain_spans(text):
    found = []
    for kind, pattern in secrets.STRONG.items():
        for m in re.finditer(pattern, text or "", re.A):
            if kind != "assign" or len(m[1]) >= secrets.MIN_VALUE:
                found.append((m.start(), list(secrets.STRONG).index(kind), f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def test_strong_spans_equal_plain_matching(spark):
    texts = [
        None,
        "",
        "password = hunter2hunter2",
        'é👍 API_KEY": "0123456789abcdef0123456789abcdef" and token:short',
        f"{ACCESS} {'0' * 31} {'f' * 40}g",
        "token=secret: abcdefgh12 secret==xyzxyzxyz",
        " ".join(f"passwd:{i:09d}" for i in range(3000)),
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, texts[2])]
    found = secrets.find_secrets(clashing(documents(spark, rows))).select("doc_id", secrets.written_spans(F.col("spans"), secrets.STRONG).alias("spans")).collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(((r.doc_id, r.spans) for r in found), key=key) == sorted(((i, plain_spans(t)) for i, t in rows), key=key)


def test_weak_parts_are_reported_only_beside_their_complement(spark):
    host = "https://store.example:9000"
    far = prose(2, 400)
    texts = [f"id {ACCESS} key {KEY} at {host}", f"key {KEY} at {host}", f"id {ACCESS} {far} {KEY}", f"id {ACCESS} at {host}"]
    found = secrets.find_secrets(documents(spark, list(enumerate(texts)))).collect()
    kinds = {r.doc_id: [secrets.KINDS[s.kind] for s in r.spans] for r in found}
    assert kinds == {0: ["access", "key_part", "endpoint_part"], 1: [], 2: ["access"], 3: ["access"]}


def test_keys_right_after_an_equals_sign_are_found_and_masked(spark):
    # Made up for the test, like all credentials in here.
    lines = f"AWS_ACCESS_KEY_ID={ACCESS}\nAWS_SECRET_ACCESS_KEY={KEY}\nENDPOINT=https://store.example:9000\n"
    docs = documents(spark, [(1, lines), (2, f"AWS_SECRET_ACCESS_KEY={KEY}")])
    found = secrets.find_secrets(docs)
    kinds = {r.doc_id: [secrets.KINDS[s.kind] for s in r.spans] for r in found.collect()}
    assert kinds == {1: ["access", "key_part", "endpoint_part"], 2: []}
    masked = {r.doc_id: r.text for r in secrets.redact(docs, found).collect()}
    assert masked[1] == "AWS_ACCESS_KEY_ID=[secret]\nAWS_SECRET_ACCESS_KEY=[secret]\nENDPOINT=[secret]\n"


def test_redaction_masks_spans_and_keeps_rows_and_columns(spark):
    texts = ["é password=hunter2hunter2, fine", f"a {'0123abcd' * 5} b {ACCESS} c", "clean", None, "token=" + "ab12" * 10 + " end"]
    docs = clashing(documents(spark, [*enumerate(texts), (2, "clean")]))
    out = secrets.redact(docs, secrets.find_secrets(docs))
    assert out.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in out.collect()) == [(0, "é [secret], fine"), (1, "a [secret] b [secret] c"), (2, "clean"), (2, "clean"), (3, ""), (4, "[secret] end")]
    assert secrets.find_secrets(documents(spark, [])).count() == 0
