"""Byte-level BPE: texts to token ids and back.

The tiktoken library encodes each text by the ranks of a local file. Its
split pattern runs on pieces of a long text, cut where the pattern always
starts a new match, so the ids are those of the whole text and memory stays
small.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tablerecon.llm.words import parts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Characters with the Unicode property White_Space, which the pattern's \s matches.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_CUT = re.compile(f"(?<=[^{_WHITE}]) (?=[^{_WHITE}])")
_LONG_GAP = re.compile(f"[{_WHITE}]{{5000,}}")
#: Texts longer than this many characters are encoded in pieces of about this size.
PIECE = 100_000


def rank_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, read once per Python process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _pieces(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of a text that the split pattern treats apart, and whether a part is one match.

    A space between two other characters always starts a match. A long run of
    white space is one match but for its last character, which belongs to what
    follows; the pattern can't run over it, since its stack would overflow.
    """
    at = 0
    for gap in _LONG_GAP.finditer(text):
        yield from ((p, False) for p in _spans(text, at, gap.start()))
        at = gap.end() if gap.end() == len(text) else gap.end() - 1
        yield text[gap.start() : at], True
    yield from ((p, False) for p in _spans(text, at, len(text)))


def _spans(text: str, start: int, end: int) -> Iterator[str]:
    while end - start > PIECE and (cut := _CUT.search(text, start + PIECE, end)):
        yield text[start : cut.start()]
        start = cut.start()
    if start < end:
        yield text[start:end]


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The token ids of one text, as ``encode_ordinary`` gives them."""
    if len(text) <= PIECE and not _LONG_GAP.search(text):
        return np.array(encoding.encode_ordinary(text), dtype="<u4")
    parts = [encoding._encode_single_piece(p) if whole else encoding.encode_ordinary(p) for p, whole in _pieces(text)]
    return np.concatenate([np.array(p, dtype="<u4") for p in parts])


def encode_texts(documents: DataFrame, ranks: str, keep_ids: bool = True) -> DataFrame:
    """Encode every whole ``text`` of ``documents`` and decode the ids again.

    Returns one row per row with ``doc_id``, ``n_tokens``, ``ids_sha256`` (of
    the ids as little-endian unsigned 32-bit integers), ``decoded_sha256`` (of
    the decoded bytes) and, with ``keep_ids``, the ``token_ids``. A null text
    counts as empty and has no tokens. ``ranks`` is a rank file that every
    executor can open. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in parts(batches):
            ids, counts, sums, decoded = [], [], [], []
            for text in batch.column("text"):
                found = encode(encoding, text.as_py() or "")
                counts.append(len(found))
                sums.append(hashlib.sha256(found.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(encoding.decode_bytes(found.tolist())).hexdigest())
                if keep_ids:
                    ids.append(found.astype(np.int32))
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(sums, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())}
            if keep_ids:
                columns["token_ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * keep_ids
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)
