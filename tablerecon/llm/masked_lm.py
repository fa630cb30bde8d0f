"""Scoring texts by masked pseudo-likelihood.

A text is a sequence of tokens. Each in turn is hidden and predicted from the
two tokens on either side. A text's score is the sum of the log-probabilities
of all its tokens, each given its neighbours.

A prediction has two steps. A small network gives the class of the hidden
token; classes hold tokens that stand beside the same common ones. Which token
of its class it is follows from how often each stands beside tokens of the
neighbours' classes, counted over all texts. Tokens spell every word, so none
is unknown and none shares its counts with another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.llm.tokens import encode, load_encoding, rank_file
from tablerecon.llm.words import parts

#: More than the number of tokens, so each has a place of its own.
BUCKETS = 1 << 16
#: The most frequent tokens have a class each, the others share the rest.
CLASSES, OWN = 64, 40
#: Places read around each token, and the class that stands outside a text.
AROUND, OUTSIDE = (-2, -1, 1, 2), CLASSES
#: Which of these places are next to the token.
BESIDE = (AROUND.index(-1), AROUND.index(1))
HIDDEN = 16
#: Tokens in one step of training or scoring.
STEP = 4096
#: A token's overall share of its class counts as much as this many places seen.
PRIOR = 50
#: Rounds of moving tokens to the class whose neighbours are most like their own.
ROUNDS = 8


@dataclass
class Vocabulary:
    """Per token: its class, the log of its share of the class, and that share
    beside each class, as ``beside[side, neighbour's class, token]``."""

    classes: np.ndarray
    log_share: np.ndarray
    beside: np.ndarray | None = None


def tokenize(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``tokens`` of every whole text, two bytes each.

    All functions here take documents in this form too. Store them so if
    several are called, since encoding takes longer than reading.
    """
    ranks = ranks or rank_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for rows in parts(batches):
            texts = [text.as_py() or "" for text in rows.column("text")]
            sizes = [len(text.encode().split()) for text in texts]
            ids = [encode(encoding, text).astype("<u2").tobytes() if size else b"" for text, size in zip(texts, sizes, strict=True)]
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "n_words": pa.array(sizes, pa.int64()), "tokens": pa.array(ids, pa.binary())})

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, n_words long, tokens binary")


def _tokenized(documents: DataFrame) -> DataFrame:
    return documents if documents.columns == ["doc_id", "n_words", "tokens"] else tokenize(documents)


def _laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some texts at a time: their rows, all their tokens, and where each text's start."""
    for rows in parts(batches):
        texts = [np.frombuffer(t.as_buffer(), "<u2") for t in rows.column("tokens")]
        yield rows, np.concatenate(texts), np.cumsum([0, *map(len, texts)])


def _sums(tokens: DataFrame, size: int, places: Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]]) -> np.ndarray:
    """How often each place below ``size`` occurs among those that ``places``
    gives for tokens and starts of texts. Each task adds up its own texts
    first; at most ``size`` sums reach Spark's driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int32)
        for _, words, starts in _laid_out(batches):
            for found in places(words, starts):
                np.add.at(counts, found, _ONE)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"place": pa.array(seen, pa.int32()), "n": pa.array(counts[seen], pa.int32())})

    summed = tokens.select("tokens").mapInArrow(run, "place int, n int").groupBy("place").agg(F.sum("n").cast("float").alias("n")).toArrow()
    sums = np.zeros(size, np.float32)
    sums[summed.column("place").to_numpy()] = summed.column("n").to_numpy()
    return sums


def _count_beside(tokens: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each token has a token of each class before it and after it."""
    known = Vocabulary(classes, np.zeros(0))

    def places(words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        for around, _, here in _steps(words, starts, known):
            for side, place in enumerate(BESIDE):
                yield (side * (CLASSES + 1) + around[place].astype(np.int64)) * BUCKETS + words[here]

    return _sums(tokens, 2 * (CLASSES + 1) * BUCKETS, places).reshape(2, CLASSES + 1, BUCKETS)


def count_words(documents: DataFrame) -> Vocabulary:
    """Count all tokens of all texts, learn classes from their neighbours, and
    count them again beside these classes."""
    tokens = _tokenized(documents)
    counts = _sums(tokens, BUCKETS, lambda words, starts: [words])
    common = np.full(BUCKETS, OWN, np.int16)
    common[np.argsort(-counts, kind="stable")[:OWN]] = np.arange(OWN)
    classes = learn_classes(counts, _count_beside(tokens, common))
    return vocabulary(counts, classes, _count_beside(tokens, classes))


def learn_classes(counts: np.ndarray, beside: np.ndarray | None = None) -> np.ndarray:
    """A class for each token. ``beside`` counts the common tokens before and after it.

    The most frequent tokens are alone in theirs. The next ones start a class
    each, which the others join by the likeness of their neighbours.
    """
    order = np.argsort(-counts, kind="stable")
    first, rest = order[OWN:CLASSES], order[CLASSES:]
    classes = np.empty(BUCKETS, np.int16)
    classes[order[:CLASSES]] = np.arange(CLASSES)
    near = np.zeros((BUCKETS, 1), np.float32) if beside is None else np.sqrt(beside.reshape(-1, BUCKETS).T)
    near /= np.maximum(1e-9, np.sqrt((near**2).sum(1, keepdims=True)))
    centres = near[first]
    for _ in range(ROUNDS):
        classes[rest] = OWN + (near[rest] @ centres.T).argmax(1)
        for i in range(len(centres)):
            of = np.flatnonzero(classes == OWN + i)
            centres[i] = counts[of] @ near[of]
        centres /= np.maximum(1e-9, np.sqrt((centres**2).sum(1, keepdims=True)))
    return classes


def vocabulary(counts: np.ndarray, classes: np.ndarray | None = None, beside: np.ndarray | None = None) -> Vocabulary:
    """Shares from the counts of all tokens, and from those beside each class;
    an unseen token counts half a place."""
    classes = learn_classes(counts) if classes is None else classes
    smoothed = counts + 0.5
    share = smoothed / np.bincount(classes, smoothed, CLASSES)[classes]
    shares = np.empty((2, CLASSES + 1, BUCKETS), np.float32)
    for at in np.ndindex(shares.shape[:2]):
        seen = np.zeros(BUCKETS) if beside is None else beside[at]
        shares[at] = (seen + PRIOR * share) / (np.bincount(classes, seen, CLASSES)[classes] + PRIOR)
    return Vocabulary(classes, np.log(share).astype(np.float32), shares)


def log_choice(known: Vocabulary, words: np.ndarray, around: np.ndarray) -> np.ndarray:
    """The log-probability of each token within its class, given the classes around it."""
    before, after = (known.beside[side, around[place], words] for side, place in enumerate(BESIDE))
    return np.log((before + after) / 2)


_ONE = np.int32(1)
_ONES = np.ones(CLASSES, np.float32)


class Network:
    """Class embeddings for each place around a word, summed, squashed and read out."""

    def __init__(self, weights: np.ndarray | None = None):
        rows = len(AROUND) * (CLASSES + 1)
        if weights is None:
            weights = np.random.default_rng(5).normal(0, 0.1, (rows + CLASSES, HIDDEN + 1))
        self.weights = np.array(weights, np.float32)
        self.inputs = self.weights[:rows, :HIDDEN].reshape(len(AROUND), CLASSES + 1, HIDDEN)
        self.outputs, self.bias = self.weights[rows:, :HIDDEN], self.weights[rows:, HIDDEN]

    def hidden(self, around: np.ndarray) -> np.ndarray:
        found = self.inputs[0].take(around[0], 0)
        for table, near in zip(self.inputs[1:], around[1:], strict=True):
            found += table.take(near, 0)
        return np.tanh(found, out=found)

    def _scores(self, hidden: np.ndarray) -> np.ndarray:
        scores = hidden @ self.outputs.T
        scores += self.bias
        scores -= scores.max()
        return scores

    def log_probabilities(self, hidden: np.ndarray) -> np.ndarray:
        scores = self._scores(hidden)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def log_probability(self, hidden: np.ndarray, target: np.ndarray) -> np.ndarray:
        """That of one class for each row."""
        scores = self._scores(hidden)
        chosen = scores[np.arange(len(target)), target]
        return chosen - np.log(np.exp(scores, out=scores) @ _ONES)

    def learn(self, around: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One step of gradient descent on the mean log-loss."""
        hidden = self.hidden(around)
        error = self._scores(hidden)
        np.exp(error, out=error)
        error *= (rate / len(target) / (error @ _ONES))[:, None]
        error[np.arange(len(target)), target] -= rate / len(target)
        back = (error @ self.outputs) * (1 - hidden**2)
        self.outputs -= error.T @ hidden
        self.bias -= _ONES[:1].repeat(len(target)) @ error
        for table, near in zip(self.inputs, around, strict=True):
            order = near.argsort(kind="stable")
            classes = near[order]
            starts = np.flatnonzero(np.diff(classes, prepend=-1))
            table[classes[starts]] -= np.add.reduceat(back[order], starts)


def _steps(words: np.ndarray, starts: np.ndarray, known: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
    """Neighbours' classes, own class and place of all tokens, some thousand at a time."""
    reach = max(AROUND)
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    places = np.arange(len(words)) + reach * (rows + 1)
    padded = np.full(len(words) + reach * len(starts), OUTSIDE, np.int16)
    padded[places] = known.classes[words]
    for start in range(0, len(words), STEP):
        here = places[start : start + STEP]
        yield np.stack([padded[here + offset] for offset in AROUND]), padded[here], slice(start, start + len(here))


def train(documents: DataFrame, known: Vocabulary, rate: float = 1.5) -> Network:
    """Train on all tokens of all texts.

    Every task trains the same starting network on its own texts; the results
    are averaged, weighted by their tokens. One small network per task is
    shuffled and one reaches Spark's driver.
    """

    known = Vocabulary(known.classes, known.log_share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network(), 0
        for _, words, starts in _laid_out(batches):
            for around, target, _ in _steps(words, starts, known):
                network.learn(around, target, rate * min(1.0, len(target) / STEP))
                seen += len(target)
        values = (network.weights.astype(np.float64) * seen).ravel()
        if seen:
            yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(values)), pa.int32()), "value": values, "words": pa.array(np.full(len(values), seen), pa.int64())})

    trained = _tokenized(documents).select("tokens").mapInArrow(run, "place int, value double, words long")
    mean = trained.groupBy("place").agg((F.sum("value") / F.sum("words")).alias("value")).toArrow().sort_by("place")
    start = Network()
    return Network(mean.column("value").to_numpy().reshape(start.weights.shape)) if len(mean) else start


def score(documents: DataFrame, known: Vocabulary, network: Network) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (the sum over all tokens) and
    ``per_word``, that sum by the number of words.

    Null, empty and blank texts have no words, a sum of 0 and a null mean.
    Repeated rows stay, other columns are ignored.
    """
    weights = network.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = Network(weights)
        for rows, words, starts in _laid_out(batches):
            found = np.zeros(len(words))
            for around, target, here in _steps(words, starts, known):
                found[here] = trained.log_probability(trained.hidden(around), target) + log_choice(known, words[here], around)
            sums = np.bincount(np.repeat(np.arange(len(rows)), np.diff(starts)), found, len(rows))
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "n_words": rows.column("n_words"), "log_likelihood": pa.array(sums, pa.float64())})

    scored = _tokenized(documents).mapInArrow(run, "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
