"""A quality classifier: a factorisation machine over words and structure.

Each text becomes hashed words, weighted by how often they occur, and a few
statistics of its structure. The machine adds a weight for each feature and a
low-rank weight for each pair of features; the pair sum takes linear time,
since it is half of (square of the sum - sum of the squares) per factor.
Labels, language, source and id are never inputs.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed words take the first features, structure statistics the rest.
WORD_FEATURES = 4096
STRUCTURE = 16
FACTORS = 8
#: At most this many labelled texts are fitted, those with the smallest hash of their id.
TRAINING_ROWS = 12_000


def _structure(text: str, words: list[str]) -> list[float]:
    """Statistics of a text's length, characters, repeats and lines, each about 0 to 1."""
    raw = text.encode("utf-8", "replace")
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, size = max(1, len(words)), max(1, len(raw) - int(seen[9:14].sum() + seen[32]))
    upper, lower, digits = int(seen[65:91].sum()), int(seen[97:123].sum()), int(seen[48:58].sum())
    marks = int(seen[33:48].sum() + seen[58:65].sum() + seen[91:97].sum() + seen[123:127].sum())
    lines = [x for x in text.split("\n") if x.strip()]
    return [
        1.0,
        min(1.0, np.log1p(len(words)) / 12),
        min(1.0, np.log1p(len(text)) / 15),
        upper / max(1, upper + lower),
        digits / size,
        marks / size,
        int(seen[33]) / n / 2,
        int(seen[124]) / n,
        sum(int(seen[ord(c)]) for c in "#$%&*") / n / 3,
        int(seen[44] + seen[46]) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n,
        min(1.0, size / n / 20),
        1 - len(set(lines)) / max(1, len(lines)),
        min(1.0, n / max(1, len(lines)) / 50),
        float(not words),
    ]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one whole text; null counts as empty."""
    text = text or ""
    words = text.split()
    counted = Counter(words)
    places = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in counted), np.int64, len(counted)) % WORD_FEATURES
    values = np.log1p(np.fromiter(counted.values(), np.float32, len(counted)))
    values /= max(1e-6, float(np.sqrt((values**2).sum())))
    return np.concatenate([places, np.arange(WORD_FEATURES, WORD_FEATURES + STRUCTURE)]), np.concatenate([values, np.array(_structure(text, words), np.float32)])


@dataclass
class FactorisationMachine:
    """Weights of a fitted machine: ``linear`` per feature, ``factors`` per feature and factor."""

    linear: np.ndarray
    factors: np.ndarray

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1 for one row of features."""
        weighted = self.factors[places] * values[:, None]
        pairs = (weighted.sum(0) ** 2 - (weighted**2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.linear[places] @ values + pairs, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.02, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit a machine by Adam on the logistic loss. The same rows give the same machine."""
    size = WORD_FEATURES + STRUCTURE
    random = np.random.default_rng(seed)
    weights = np.concatenate([np.zeros((size, 1)), random.normal(0, 0.05, (size, FACTORS))], axis=1).astype(np.float32)
    if not rows:
        weights[:] = 0
    mean, spread, step = np.zeros_like(weights), np.zeros_like(weights), 0
    for _ in range(epochs if rows else 0):
        order = random.permutation(len(rows))
        for chosen in np.split(order, range(batch, len(order), batch)):
            x = np.zeros((len(chosen), size), np.float32)
            for i, k in enumerate(chosen):
                np.add.at(x[i], *rows[k])
            linear, factors = weights[:, 0], weights[:, 1:]
            sums, squares = x @ factors, x**2
            z = x @ linear + (sums**2 - squares @ factors**2).sum(1) / 2
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[chosen]) / len(chosen)
            gradient = np.concatenate([(error @ x)[:, None], x.T @ (error[:, None] * sums) - factors * (error @ squares)[:, None]], axis=1) + decay * weights
            step += 1
            mean += 0.1 * (gradient - mean)
            spread += 0.01 * (gradient**2 - spread)
            weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return FactorisationMachine(weights[:, 0].copy(), weights[:, 1:].copy())


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit a machine to ``labels.quality`` of at most ``limit`` documents.

    Rows whose crc32(doc_id as text) mod 3 is 1 are held out and never read.
    Rows with a null label or id, or without a document, teach nothing. With
    nothing to learn from, every text scores 0.5.
    """
    wanted = labels.where(~_held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("label")).distinct()
    wanted = wanted.orderBy(F.xxhash64("id"), "id", "label").limit(limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "label": batch.column("label"), "places": pa.array([p.astype(np.int32) for p, _ in found], pa.list_(pa.int32())), "values": pa.array([v for _, v in found], pa.list_(pa.float32()))})

    # At most ``limit`` ids and labels, so the broadcast is small at any size.
    chosen = documents.select(F.col("doc_id").alias("doc"), "text").join(F.broadcast(wanted), F.col("doc") == F.col("id")).select("id", "label", "text")
    rows = chosen.mapInArrow(run, "id long, label double, places array<int>, values array<float>").toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    examples = [(np.asarray(p.values), np.asarray(v.values)) for p, v in zip(rows.column("places"), rows.column("values"), strict=True)]
    return fit(examples, rows.column("label").to_numpy())


def score(documents: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` (0 to 1,
    higher for label 1) and ``predicted`` (1 from 0.5 on).

    Empty and null texts are scored by their structure statistics. Repeated
    rows stay, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [machine.score(*features(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())})

    scored = documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def keep_good(documents: DataFrame, machine: FactorisationMachine, threshold: float = 0.5) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    schema = documents.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [machine.score(*features(text.as_py())) >= threshold for text in batch.column("text")]
            yield batch.filter(pa.array(good, pa.bool_()))

    return documents.mapInArrow(run, schema)
