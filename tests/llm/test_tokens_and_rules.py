import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from tablerecon.llm import rules, tokens
from tests.llm.tables import clashing, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n", "a", "  lead and  trail \n", "é" * 40, "don't 12345 ***", "x y z", "<|endoftext|>", "👩‍👩‍👧 ok"]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    texts = [*ODD, prose(1, 3000), prose(2, 60_000)]
    found = tokens.encode_texts(clashing(documents(spark, list(enumerate(texts)))), tokens.rank_file()).collect()
    encoding = tokens.load_encoding(tokens.rank_file())
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        ids = encoding.encode_ordinary(text)
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("gap", [" " * 6000, " \n" * 4000, "\t" * 5000 + " "])
@pytest.mark.parametrize("end", ["", "word", ".", " "])
def test_long_white_space_is_one_match_but_for_its_last_character(gap, end):
    encoding = tokens.load_encoding(tokens.rank_file())
    text = "start" + gap + end
    assert tokens.encode(encoding, text).tolist() == encoding.encode_ordinary(text)


def test_white_space_too_long_for_the_pattern_still_round_trips():
    encoding = tokens.load_encoding(tokens.rank_file())
    text = "a" + " " * 2_000_000 + "b"
    assert encoding.decode(tokens.encode(encoding, text).tolist()) == text


def measured(text):
    text = text or ""
    words, lines, seen, repeated = WORD.findall(text), 0, set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += 1
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), lines, repeated, len(covered)


def test_measurements_equal_a_plain_count(spark):
    line = prose(3, 12)
    texts = [*ODD, line, f"{line}\n{line}\nother", " ".join(["same"] * 30), f"{prose(4, 50)} {line} {prose(5, 9)} {line}", "# a | b\n\n \n# a | b", prose(6, 20_000, 9)]
    found = rules.rule_ledger(clashing(documents(spark, list(enumerate(texts))))).collect()
    assert len(found) == len(texts)
    for row in found:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_lines, row.n_dup_lines, row.n_repeat_words) == measured(texts[row.doc_id]), texts[row.doc_id]


def test_policies_and_ablations_read_only_the_bits(spark):
    texts = [prose(7, 100), "short", "ab# " * 5, " ".join(f"{w}###" for w in prose(8, 40).split())]
    ledger = rules.rule_ledger(documents(spark, list(enumerate(texts))))
    rejected = {v: {r.doc_id for r in ledger.where(rules.breaks_policy(v)).collect()} for v in rules.POLICIES}
    assert rejected == {1: {1, 2}, 2: {1, 2, 3}}
    effect = {r.rule: (r.n_failed, r.n_saved_without) for r in rules.ablations(ledger, 2).collect()}
    assert effect["too_few_words"] == (2, 1)
    assert effect["many_symbols"] == (2, 1)
    assert effect["repeated_lines"] == (0, 0)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert tokens.encode_texts(none, tokens.rank_file()).count() == 0
    assert rules.rule_ledger(none).count() == 0
    assert {r.n_failed for r in rules.ablations(rules.rule_ledger(none), 2).collect()} == {0}
