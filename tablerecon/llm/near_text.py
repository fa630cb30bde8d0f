"""Near-duplicate texts: consistent weighted sampling of their five-word runs.

Each run of five words has a weight: how often it occurs in the text times how
rare its words are. Improved consistent weighted sampling picks runs so that
two texts pick the same one with a probability equal to their weighted Jaccard
similarity. Texts that agree on a band of picks become candidates, and only
those whose similarity is then computed from all their runs are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablerecon.llm.components import connected_components
from tablerecon.llm.words import flat_lists, parts, word_hashes
from tablerecon.scratch import discard, written

RUN = 5
SIMILARITY = 0.8
#: Texts with similarity 0.8 share a band of 4 picks with probability 0.9998 in 16 tries.
BANDS, PICKS = 16, 4
#: Words are counted by hash, so that the counts have a fixed size.
BUCKETS = 1 << 18
#: Rows of the table of random numbers, which runs read by their hash.
DRAWS = 1 << 12


def word_rarity(documents: DataFrame) -> np.ndarray:
    """A weight of 1 to 2 for each bucket of words, higher for words in fewer texts.

    It is 1 plus the smoothed inverse document frequency as a share of its
    largest value, counted over all texts. Each task adds up its own texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in parts(batches):
            words, starts = flat_lists(batch.column("words"))
            rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            counts += np.bincount(np.unique(rows * BUCKETS + (words & (BUCKETS - 1))) % BUCKETS, minlength=BUCKETS + 1)
            texts += len(starts) - 1
        counts[BUCKETS] = texts
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(seen, pa.int32()), "n": pa.array(counts[seen], pa.int64())})

    hashed = documents.select(word_hashes(F.col("text")).alias("words"))
    summed = hashed.mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS + 1)
    counts[summed.column("bucket").to_numpy()] = summed.column("n").to_numpy()
    most = np.log(1 + max(1.0, counts[BUCKETS]))
    return (1 + np.log((1 + counts[BUCKETS]) / (1 + counts[:BUCKETS])) / most).astype(np.float32)


def weighted_runs(words: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of a text, as sorted 64-bit hashes, and their weights.

    A text with fewer than five words is one run.
    """
    run = min(RUN, len(words))
    if not run:
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    count = len(words) - run + 1
    hashes, rare = np.zeros(count, np.uint64), np.zeros(count, np.float32)
    own = rarity[words & (BUCKETS - 1)]
    words = words.astype(np.uint32).astype(np.uint64)
    for i in range(run):
        hashes = (hashes ^ words[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        rare += own[i : i + count]
    hashes, first, times = np.unique(hashes, return_index=True, return_counts=True)
    return hashes, times.astype(np.float32) * (rare[first] / run)


def draws() -> list[np.ndarray]:
    """Random numbers for each row and pick: 1/r, beta, ln c + r (beta - 1) and r.

    r and c follow a Gamma(2, 1) and beta a uniform distribution, as the
    sampling asks for. Runs of one row share them, which keeps the picks
    consistent between texts.
    """
    random = np.random.default_rng(20)
    shape = (DRAWS, BANDS * PICKS)
    r, c, beta = random.gamma(2, 1, shape) + 1e-6, random.gamma(2, 1, shape), random.random(shape)
    return [x.astype(np.float32) for x in (1 / r, beta, np.log(c) + r * (beta - 1), r)]


def bands(hashes: np.ndarray, weights: np.ndarray, table: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key per band from the picks of a text with at least one run."""
    scale, shift, start_value, r = table
    picks = np.arange(BANDS * PICKS)
    least = np.full(len(picks), np.inf, np.float32)
    picked = np.zeros(len(picks), np.uint64)
    log_weights = np.log(weights)[:, None]
    rows = ((hashes >> np.uint64(20)) & np.uint64(DRAWS - 1)).astype(np.int64)
    for at in range(0, len(hashes), 1024):
        here = slice(at, at + 1024)
        level = scale[rows[here]]
        level *= log_weights[here]
        level += shift[rows[here]]
        np.floor(level, out=level)
        value = r[rows[here]]
        value *= level
        np.subtract(start_value[rows[here]], value, out=value)
        best = value.argmin(0)
        better = value[best, picks] < least
        least = np.where(better, value[best, picks], least)
        levels = level[best, picks].astype(np.int64).astype(np.uint64)
        picked = np.where(better, hashes[here][best] ^ (levels * np.uint64(0xD6E8FEB86659FD93)), picked)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for pick in picked.reshape(BANDS, PICKS).T:
        keys = (keys ^ pick) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: the sum of smaller weights over that of larger ones."""
    _, i, j = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(one[1][i], other[1][j]).sum())
    return shared / max(1e-9, float(one[1].sum()) + float(other[1].sum()) - shared)


def _similar(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar enough, from all of their runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [flat_lists(batch.column(c)) for c in ("words_a", "words_b")]
            close, last, runs = [], None, None
            for i, b in enumerate(batch.column("b").to_numpy()):
                one, other = (words[starts[i] : starts[i + 1]] for words, starts in sides)
                if b != last:
                    last, runs = b, weighted_runs(other, rarity)
                close.append(similarity(weighted_runs(one, rarity), runs) >= SIMILARITY)
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    words = lambda side: texts.select(F.col("doc").alias(side), F.col("words").alias(f"words_{side}"))
    return written(pairs.join(words("a"), "a").join(words("b"), "b").select("a", "b", "words_a", "words_b").mapInArrow(run, "a long, b long"))


def _between(placed: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Pairs ``a``, ``b`` of texts of different components that may be similar.

    ``placed`` has the ``component`` of each ``doc`` in a bucket ``key``. Only
    texts in a bucket with several components are read. Their runs are ordered
    from the rarest on. What two texts share starts at some run, and neither
    has more to share than its runs from there on weigh; so a pair is left out
    only where that is too little for the similarity asked for.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts = flat_lists(batch.column("words"))
            for doc, component, a, b in zip(batch.column("doc").to_pylist(), batch.column("component").to_pylist(), starts, starts[1:], strict=False):
                hashes, weights = weighted_runs(words[a:b], rarity)
                same = lambda value, size=len(hashes): np.full(size, value)
                yield pa.RecordBatch.from_pydict({"doc": same(doc), "component": same(component), "run": hashes.view(np.int64), "weight": weights.astype(np.float64), "total": same(float(weights.sum(dtype=np.float64)))})

    several = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    unsettled = placed.join(several, "key", "left_semi").select("doc", "component").distinct()
    runs = written(texts.join(unsettled, "doc").select("doc", "component", "words").mapInArrow(run, "doc long, component long, run long, weight double, total double"))
    # A run within one component can't be shared with another.
    common = runs.groupBy("run").agg(F.count("*").alias("times"), F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    # From the commonest run back, which sums up in one pass.
    onward = Window.partitionBy("doc").orderBy(F.desc("times"), F.desc("run")).rowsBetween(Window.unboundedPreceding, 0)
    # Sums in another order differ in their last digits.
    left = (F.sum("weight").over(onward) * 1.00001).alias("left")
    ordered = runs.join(common.select("run", "times"), "run").select("doc", "component", "run", "total", left)
    ordered = written(ordered.where(F.col("left") >= SIMILARITY * F.col("total")))
    side = lambda name: ordered.select("run", *(F.col(c).alias(f"{c}_{name}") for c in ("doc", "component", "total", "left")))
    enough = F.least("left_a", "left_b") >= SIMILARITY / (1 + SIMILARITY) * (F.col("total_a") + F.col("total_b"))
    pairs = side("a").join(side("b"), "run").where((F.col("component_a") < F.col("component_b")) & enough)
    return pairs.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).distinct()


def near_texts(documents: DataFrame) -> DataFrame:
    """Group texts with a weighted similarity of at least 0.8, directly or in a chain.

    Returns one row per row of ``documents``: ``doc_id``, ``digest`` (MD5 of
    the text), ``group_id`` (the smallest id of its group) and ``kept``
    (true for one text of the group, which has that id). Equal
    texts are always in one group, empty ones too; words are compared without
    regard to case. A row with a null text or id is a group by itself. Rows
    that repeat an id and its text are one document. Other columns are ignored.

    Equal texts are compared once. In a bucket of texts with a common band,
    each is compared with the most central one, which shares the most bands
    with others, and then, unless the two are already connected, with its
    neighbour in the bucket. That joins most groups with few pairs. Where a
    bucket still holds several components, all pairs between them that can be
    similar enough are compared too.
    """
    rarity, table = word_rarity(documents), draws()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts = flat_lists(batch.column("words"))
            keys = [bands(*runs, table) if len((runs := weighted_runs(words[a:b], rarity))[0]) else [] for a, b in zip(starts, starts[1:], strict=False)]
            yield batch.select(["doc_id", "digest"]).append_column("keys", pa.array(keys, pa.list_(pa.int64())))

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    hashed = rows.select("doc_id", F.unhex(F.md5("text")).alias("digest"), word_hashes(F.col("text")).alias("words"))
    sketches = written(hashed.mapInArrow(sketch, "doc_id long, digest binary, keys array<long>"))
    # Equal texts have equal keys, so any of them will do. Each distinct text gets a
    # number of its own, since one id may stand for several texts.
    distinct = sketches.groupBy("digest").agg(F.min("doc_id").alias("least"), F.first("keys").alias("keys"))
    distinct = written(distinct.withColumn("doc", F.monotonically_increasing_id()))

    buckets = distinct.select("doc", F.explode("keys").alias("key"))
    sizes = buckets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(buckets.join(sizes, "key"))
    central = shared.groupBy("doc").agg(F.sum("size").alias("rank"))
    ranked = written(shared.join(central, "doc"))
    hubs = ranked.groupBy("key").agg(F.max_by("doc", F.struct("rank", -F.col("doc"))).alias("b"))
    to_hub = ranked.join(hubs, "key").select(F.col("doc").alias("a"), "b").where("a != b").distinct()

    wanted = distinct.join(central, "doc", "left_semi").select("doc", F.col("least").alias("doc_id"), "digest")
    # As many texts may be wanted as not, so the list of them isn't broadcast.
    texts = written(hashed.join(wanted.hint("merge"), ["doc_id", "digest"]).groupBy("doc").agg(F.first("words").alias("words")))
    links = _similar(to_hub, texts, rarity)

    def placed(links: DataFrame) -> DataFrame:
        joined = connected_components(links)
        return shared.join(joined, F.col("doc") == F.col("node"), "left").select("key", "doc", F.coalesce("component", "doc").alias("component"))

    # One text for each component in a bucket, then each beside the next one.
    fewer = placed(links).groupBy("key", "component").agg(F.min("doc").alias("a"))
    following = fewer.select("a", F.lead("a").over(Window.partitionBy("key").orderBy("a")).alias("b"))
    beside = following.where("b is not null").distinct()
    beside = beside.join(to_hub, ["a", "b"], "left_anti")
    links = links.union(_similar(beside, texts, rarity))
    links = links.union(_similar(_between(written(placed(links)), texts, rarity), texts, rarity))
    discard(texts)
    groups = connected_components(links)

    named = distinct.join(groups, F.col("doc") == F.col("node"), "left").select("digest", "least", F.coalesce("component", "doc").alias("component"))
    named = written(named)
    first = named.groupBy("component").agg(F.min(F.struct("least", F.col("digest").alias("of"))).alias("first"))
    group = named.join(first, "component").select("digest", F.col("first.least").alias("group_id"), (F.col("digest") == F.col("first.of")).alias("leads"))
    found = sketches.select("doc_id", "digest").join(group, "digest").select("doc_id", "digest", "group_id", (F.col("leads") & (F.col("doc_id") == F.col("group_id"))).alias("kept"))
    own = F.col("doc_id").cast("long")
    apart = documents.where("doc_id is null or text is null").select(own.alias("doc_id"), F.unhex(F.md5("text")).alias("digest"), own.alias("group_id"), F.lit(True).alias("kept"))
    return found.union(apart)


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` without near copies: of each group the document with the
    smallest id stays, once, with all its columns.

    Rows with a null text or id all stay. Where one id has several texts, each
    is judged by itself. The few rows that repeat both id and text are reduced
    to one apart from the others, so whole texts aren't shuffled for them.
    """
    found = near_texts(documents).where("doc_id is not null and digest is not null")
    texts = found.groupBy(F.col("doc_id").alias("of_id"), F.col("digest").alias("of_digest")).agg(F.bool_or("kept").alias("stays"), F.count("*").alias("times"))
    texts = written(texts.where("times > 1 or not stays"))
    # Apart and mostly empty, so finding the rows that repeat needs no shuffle.
    repeated = written(texts.where("stays").select("of_id", "of_digest"))
    same = (documents["doc_id"] == F.col("of_id")) & (F.unhex(F.md5(documents["text"])) == F.col("of_digest"))
    once = documents.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    # What goes grows with the corpus, so it isn't broadcast.
    return documents.join(texts.hint("merge"), same, "left_anti").union(once)
