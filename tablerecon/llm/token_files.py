"""Token ids of a corpus in plain binary files, with access by document key.

``write_token_files`` makes a folder of three parts:

* ``files/kind=ids/shard=N``: nothing but ids, two bytes each (four where the
  vocabulary needs them), little-endian, documents in ascending order of their
  id and each closed by id 0. A trainer can map such a file into memory.
* ``files/kind=documents/shard=N``: id and length of each of these documents.
* ``index``: minimal perfect hash functions. They give each key a slot of its
  own, with a fingerprint of the key and the shard, offset and length of its ids.

``read_token_files`` looks keys up in the index and cuts their ids out of the shards.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablerecon.operators.worktable import range_of

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARD_BYTES = 8 << 20
#: Keys in one part of the index.
PART_KEYS = 100_000
#: Characters encoded at once, and distinct words whose ids a worker keeps.
CHUNK, KNOWN = 2_000_000, 600_000
#: Words handed to the tokenizer as one text.
JOINED = 20_000

_WHITE = "\\t-\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
#: A space within a run of white space, where the tokenizer may join it to either side.
_INNER_SPACE = f"[{_WHITE}] (?:[{_WHITE}]|$)"


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Whole texts to ids, as the tokenizers library gives them.

    A byte-level tokenizer never joins a space to the word before it, so texts
    are cut at spaces and each distinct piece is encoded once. Strings that
    look like special tokens are ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(len(vocabulary), bool)
        # The vocabulary writes a space as this letter.
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode words that each start with their only space, many as one text: such a token opens the next word."""
        for start in range(0, len(words), JOINED):
            part = words[start : start + JOINED]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, self.type)
            cuts = [*np.flatnonzero(self.spaced[ids]).tolist(), len(ids)]
            size, stored = self.type.itemsize, ids.tobytes()
            self.known.update((word, stored[at * size : end * size]) for word, (at, end) in zip(part, pairwise(cuts), strict=True))

    def _ids(self, pieces: list[str]) -> list[bytes]:
        # Words in use move on to the new half; the others are forgotten with the old one.
        if len(self.known) > KNOWN // 2:
            self.earlier, self.known = self.known, {}
        words, others = [], []
        for piece in pieces:
            if piece not in self.known:
                if piece in self.earlier:
                    self.known[piece] = self.earlier[piece]
                elif piece.startswith(" ") and piece[1:2].strip():
                    words.append(piece)
                else:
                    others.append(piece)
        self._learn(words)
        for piece, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[piece] = array(self.type.char, found.ids).tobytes()
        return list(map(self.known.__getitem__, pieces))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as bytes."""
        pieces = pc.split_pattern(texts, " ")
        starts = pieces.offsets.to_numpy()
        starts = starts - starts[0]
        words = pieces.flatten().dictionary_encode()
        codes = words.indices.to_numpy().copy()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        # The first piece of a text has no space before it.
        firsts = [distinct[c] for c in codes[starts[:-1]]]
        codes[starts[:-1]] = len(distinct) + np.arange(len(firsts))
        found = pa.array(self._ids([f" {w}" for w in distinct] + firsts), pa.binary()).take(pa.array(codes))
        out = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), found), b"")
        unsure = pc.match_substring_regex(texts, _INNER_SPACE)
        if pc.any(unsure).as_py():
            whole = self.tokenizer.encode_batch_fast(texts.filter(unsure).to_pylist(), add_special_tokens=False)
            out = pc.replace_with_mask(out, unsure, pa.array([array(self.type.char, w.ids).tobytes() for w in whole], pa.binary()))
        return out


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """The encoder of a tokenizer's file, made once per Python process."""
    return Encoder(path)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``CHUNK`` characters."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + CHUNK)))
        yield start, end
        start = end


def _stored_documents(type_: np.dtype) -> np.dtype:
    """How a document is described in a file, with the bytes of id 0 that end each line."""
    return np.dtype([("doc_id", "<i8"), ("length", "<u4"), ("named", "<u4"), ("end", type_)])


def write_token_files(documents: DataFrame, tokenizer: str, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Encode every whole ``text`` of ``documents`` and write the files to a new folder.

    A null text counts as empty and has id 0 alone. Rows with a null ``doc_id``
    come last; rows that share an id are all kept, in an order that depends
    only on their texts. Other columns are ignored. ``tokenizer`` is a file
    that every executor can open.
    """
    spark = documents.sparkSession
    type_ = load_encoder(tokenizer).type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            texts = batch.column("text")
            for start, end in _chunks(texts):
                ids = encoder.encode(texts[start:end])
                rows = batch.slice(start, end - start)
                about = np.zeros(end - start, _stored_documents(type_))
                about["doc_id"] = rows.column("doc_id").fill_null(0)
                about["length"] = pc.binary_length(ids).to_numpy() // type_.itemsize + 1
                about["named"] = rows.column("doc_id").is_valid()
                cut = about.dtype.itemsize - type_.itemsize
                described = [r.tobytes()[:cut] for r in about]
                yield pa.RecordBatch.from_pydict({"shard": rows.column("shard"), "doc_id": rows.column("doc_id"), "tie": rows.column("tie"), "ids": ids, "documents": pa.array(described, pa.binary())})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A token has about three bytes of text.
    shards = 1 + size * type_.itemsize // (3 * shard_bytes)
    dealt = rows.withColumn("shard", range_of(rows.drop("text"), [("doc_id", "ASC"), ("tie", "ASC")], shards))
    encoded = dealt.mapInArrow(run, "shard int, doc_id long, tie long, ids binary, documents binary")
    both = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).cast("string").alias("value")) for kind in ("ids", "documents"))))
    placed = encoded.repartition("shard").select("shard", "doc_id", "tie", both.alias("line")).select("line.*", "shard", "doc_id", "tie")
    placed = placed.sortWithinPartitions("kind", "shard", F.col("doc_id").asc_nulls_last(), "tie")
    # The separator after each line is the id that ends a document.
    placed.select("kind", "shard", "value").write.partitionBy("kind", "shard").option("lineSep", "\0" * type_.itemsize).text(f"{path}/files")
    _write_index(spark, path, type_)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of keys, other ones for each seed. A key is a document id and its place among equal ids."""
    value = keys["id"].astype(np.uint64) ^ np.uint64((seed * 0x9E3779B97F4A7C15) & (2**64 - 1))
    for more in (keys["nth"].astype(np.uint64), np.uint64(seed)):
        value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        value = (value ^ (value >> np.uint64(31))) + more
    return value


def build_hash(keys: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash function of distinct keys: one bit table per level.

    A key that has a place to itself in a level's table sets its bit; the
    others go on to the next level. A key's slot is the number of bits before its own.
    """
    levels = []
    while len(keys):
        places = (_mixed(keys, len(levels) + 1) % np.uint64(2 * len(keys) + 1)).astype(np.int64)
        alone = np.bincount(places, minlength=2 * len(keys) + 1) == 1
        levels.append(alone)
        keys = keys[~alone[places]]
    return levels


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key, in a few steps whatever the table's size; -1 for some keys not in it."""
    found, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, bits in enumerate(levels, 1):
        ranks = np.cumsum(bits)
        places = (_mixed(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
        hit = bits[places]
        found[left[hit]] = before + ranks[places[hit]] - 1
        left, before = left[~hit], before + int(ranks[-1])
    return found


def _keys(table: pa.Table) -> np.ndarray:
    """Key columns as one array; rows without an id have keys of their own."""
    keys = np.zeros(len(table), [("id", np.int64), ("nth", np.int64)])
    named = table.column("doc_id").is_valid().to_numpy()
    keys["id"] = table.column("doc_id").fill_null(0).to_numpy()
    keys["nth"] = table.column("nth").to_numpy() + np.where(named, 0, 1 << 62)
    return keys


_ENTRY = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<i8"), ("length", "<i8"), ("start", "<i8")])


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "nth"), F.lit(parts)).cast("int")


def _contents(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Shard number and bytes of each file of a kind; no rows where no document was written."""
    files = spark.read.format("binaryFile").load(f"{path}/files")
    if "shard" not in files.columns:
        return spark.createDataFrame([], "shard long, content binary")
    return files.where(F.col("kind") == kind).select(F.col("shard").cast("long").alias("shard"), "content")


def _write_index(spark: SparkSession, path: str, type_: np.dtype) -> None:
    stored = _stored_documents(type_)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                rows = np.frombuffer(content.as_buffer(), stored)
                lengths = rows["length"].astype(np.int64)
                ids = pa.array(rows["doc_id"], pa.int64(), mask=rows["named"] == 0)
                yield pa.RecordBatch.from_pydict({"shard": pa.array(np.full(len(rows), shard), pa.int64()), "row": np.arange(len(rows)), "doc_id": ids, "offset": np.cumsum(lengths) - lengths, "length": lengths})

    def build(table: pa.Table) -> pa.Table:
        keys = _keys(table)
        levels = build_hash(keys)
        entries = np.zeros(len(keys), _ENTRY)
        slot = slots(levels, keys)
        entries["fingerprint"][slot] = _mixed(keys, 0)
        for name in ("shard", "offset", "length", "start"):
            entries[name][slot] = table.column(name).to_numpy()
        return pa.table({"part": table.column("part")[:1], "parts": table.column("parts")[:1], "id_bytes": pa.array([type_.itemsize], pa.int32()), "sizes": [[len(bits) for bits in levels]], "bits": [np.packbits(np.concatenate(levels)).tobytes()], "entries": [entries.tobytes()]})

    found = _contents(spark, path, "documents").mapInArrow(places, "shard long, row long, doc_id long, offset long, length long")
    totals = found.groupBy("shard").agg(F.sum("length").alias("ids"), F.count("*").alias("rows"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("shard", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("ids", "rows")))
    found = found.join(F.broadcast(before), "shard").select("shard", "doc_id", "offset", "length", (F.col("ids_before") + F.col("offset")).alias("start"), (F.col("rows_before") + F.col("row")).alias("position"))
    repeated = found.groupBy(F.col("doc_id").alias("same")).agg(F.min("position").alias("first"), F.count("*").alias("times")).where("times > 1")
    keyed = found.join(repeated, F.col("doc_id").eqNullSafe(F.col("same")), "left").withColumn("nth", F.coalesce(F.col("position") - F.col("first"), F.lit(0)))
    parts = 1 + (totals.agg(F.sum("rows")).first()[0] or 0) // PART_KEYS
    keyed = keyed.select("doc_id", "nth", "shard", "offset", "length", "start", _part(parts).alias("part"), F.lit(parts).alias("parts"))
    keyed.groupBy("part").applyInArrow(build, "part int, parts int, id_bytes int, sizes array<long>, bits binary, entries binary").write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """The ids of the documents whose ``doc_id`` is in ``wanted``.

    An id that occurs several times there gives as many of the documents
    stored under it; ids that aren't stored give none. Returns ``doc_id``,
    ``start`` (how many ids all documents before it have), ``n_tokens`` with
    the closing id 0, and ``ids``, little-endian and four bytes each.

    Index parts and shards each go to one task, with the keys that fall into them.
    """

    def look_up(keys: pa.Table, index: pa.Table) -> pa.Table:
        wanted, row = _keys(keys), index.to_pylist()[:1]
        sizes = row[0]["sizes"] if row else []
        bits = np.unpackbits(np.frombuffer(row[0]["bits"] if row else b"", np.uint8), count=sum(sizes)).astype(bool)
        slot = slots(np.split(bits, np.cumsum(sizes)[:-1]) if sizes else [], wanted)
        entries = np.frombuffer(row[0]["entries"] if row else b"", _ENTRY)
        held = np.flatnonzero(slot >= 0)
        held = held[entries["fingerprint"][slot[held]] == _mixed(wanted[held], 0).astype(np.uint32)]
        found = entries[slot[held]]
        columns = {"doc_id": keys.column("doc_id").take(pa.array(held)), "id_bytes": np.full(len(held), row[0]["id_bytes"] if row else 0, np.int32)}
        return pa.table(columns | {name: found[name].astype(np.int64) for name in ("shard", "offset", "length", "start")})

    def cut_out(places: pa.Table, files: pa.Table) -> pa.Table:
        ids = []
        if len(places):
            size = places.column("id_bytes")[0].as_py()
            content = np.frombuffer(files.column("content")[0].as_buffer(), f"<u{size}")
            ends = zip(places.column("offset").to_pylist(), places.column("length").to_pylist(), strict=True)
            ids = [content[at : at + length].astype("<u4").tobytes() for at, length in ends]
        return pa.table({"doc_id": places.column("doc_id"), "start": places.column("start"), "n_tokens": places.column("length"), "ids": pa.array(ids, pa.binary())})

    index = spark.read.parquet(f"{path}/index")
    first = index.select("parts").first()
    times = wanted.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.count("*").alias("times"))
    keys = times.select("doc_id", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("nth")).withColumn("part", _part(first[0] if first else 1))
    places = keys.groupBy("part").cogroup(index.groupBy("part")).applyInArrow(look_up, "doc_id long, id_bytes int, shard long, offset long, length long, start long")
    return places.groupBy("shard").cogroup(_contents(spark, path, "ids").groupBy("shard")).applyInArrow(cut_out, "doc_id long, start long, n_tokens long, ids binary")
