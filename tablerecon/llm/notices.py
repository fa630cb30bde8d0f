"""License notices in texts, also slightly altered ones.

Short phrases that name a license are found as consecutive words. Longer
notices may hold a few errors: a notice split into one part more than it may
have errors keeps at least one part whole, so exact parts locate candidates
and the regex library's bounded-error matching then verifies the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening sentences of common license notices, in lower case without marks.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under the creative commons attribution": "cc",
    "all rights reserved unauthorized copying of this file": "proprietary",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "in no event will the authors be held liable for any damages arising from the use of this software": "zlib",
    "you should have received a copy of the gnu lesser general public license along with this library": "lgpl",
    "you should have received a copy of the gnu affero general public license along with this program": "agpl",
}
#: A notice may differ by one character in this many.
LETTERS_PER_ERROR = 12

#: Bytes of words: digits, letters and all of non-ASCII text. A-Z become a-z, the rest spaces.
_WORD_BYTES = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i >= 128 else 32 for i in range(256))


def _parts(notice: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` parts of a notice and where each starts."""
    cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=1)
def _search() -> tuple[ahocorasick.Automaton, dict, dict]:
    seeds, patterns = {}, {}
    for notice, label in NOTICES.items():
        errors = len(notice) // LETTERS_PER_ERROR
        patterns[notice] = (label, errors, regex.compile(rf"(?b)(?<!\S)(?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}}(?!\S)"))
        for start, part in _parts(notice, errors):
            seeds.setdefault(part, []).append((notice, start))
    machine = ahocorasick.Automaton()
    for part, owners in seeds.items():
        machine.add_word(part, (len(part), owners))
    machine.make_automaton()
    triples = {notice: [notice[i : i + 3] for i in range(len(notice) - 2)] for notice in NOTICES}
    return machine, patterns, triples


def altered_notices(words: str) -> list[tuple[str, int, int, int]]:
    """Notices in a text of lower-case words with single spaces between them.

    Returns label, start, end and number of errors of each, in order. Every
    part found whole says where its notice would start, and only there is it
    searched, once per place. An error breaks three runs of three characters at
    most, so a place that lacks more of them can't hold the notice and is
    passed over. Where spans of one notice overlap, the one with fewest errors
    stays.
    """
    machine, patterns, triples = _search()
    spans: dict[str, list[tuple[str, int, int, int]]] = {notice: [] for notice in patterns}
    tried: dict[str, int] = {}
    for last, (length, owners) in machine.iter(words):
        for notice, offset in owners:
            label, errors, pattern = patterns[notice]
            found, start = spans[notice], last + 1 - length - offset
            if start == tried.get(notice) or (found and abs(start - found[-1][1]) <= errors):
                continue
            tried[notice] = start
            slack = 2 * errors + 1
            low, high = max(0, start - slack), start + len(notice) + slack
            here = words[low:high]
            if sum(t in here for t in triples[notice]) < len(triples[notice]) - 3 * errors:
                continue
            match = pattern.search(words, low, high)
            if match is None:
                continue
            span = (label, match.start(), match.end(), sum(match.fuzzy_counts))
            if not found or span[1] >= found[-1][2]:
                found.append(span)
            elif span[3] < found[-1][3]:
                found[-1] = span
    return sorted((s for found in spans.values() for s in found), key=lambda s: (s[1], s[2], s[0]))


def scan(text: str | None) -> dict:
    """Phrases and notices of one whole text; null counts as empty."""
    words = b" ".join((text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split())
    joined = b" " + words + b" "
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        sought, at = f" {phrase} ".encode(), -1
        while (at := joined.find(sought, at + 1)) >= 0:
            places.append(at)
            labels.add(label)
    places.sort()
    plain = words.decode("utf-8", "replace")
    notices, word, at = [], 0, 0
    for label, start, end, errors in altered_notices(plain):
        word, at = word + plain.count(" ", at, start), start
        notices.append({"label": label, "first_word": word, "last_word": word + plain.count(" ", start, end), "errors": errors})
    closest = max((1 - n["errors"] / 20 for n in notices), default=0.0)
    return {
        "n_words": joined.count(b" ") - 1 if words else 0,
        "n_base": len(places),
        "first_word": joined.count(b" ", 0, places[0]) if places else None,
        "last_word": joined.count(b" ", 0, places[-1]) if places else None,
        "base_labels": ",".join(sorted(labels)),
        "labels": ",".join(sorted(labels | {n["label"] for n in notices})),
        "score": 1.0 if places else closest,
        "notices": notices,
    }


SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
        ("notices", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int64())]))),
    ]
)


def find_notices(documents: DataFrame) -> DataFrame:
    """License phrases and altered notices in every whole ``text``.

    Words are runs of digits, letters and non-ASCII characters. Per row:
    ``n_words``; ``n_base``, the places of phrases; ``first_word`` and
    ``last_word``, the words where the first and last of them start (from 0,
    null without one); ``base_labels`` of phrases and ``labels`` of both,
    sorted; ``score``, 1 with a phrase, else how close the best notice is;
    and the ``notices`` with their first and last word and errors. Null and
    empty texts have no words. Repeated rows stay, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"doc_id": i.as_py()} | scan(text.as_py()) for i, text in zip(batch.column("doc_id"), batch.column("text"), strict=True)]
            yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    kinds = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, notices array<struct<label:string,first_word:long,last_word:long,errors:long>>"
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, kinds)
