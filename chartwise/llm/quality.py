"""A quality score for documents from random-indexing word vectors and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.common import id_and_text, per_text, saved, span_hashes

#: Labelled documents that the network learns from, at most; taken in hash order of their ids.
TRAINING_DOCUMENTS = 20_000
#: Hashed words, dimensions of a vector, and non-zero entries of a word's random index vector.
BUCKETS, DIMENSIONS, NONZERO = 1 << 14, 32, 2
HIDDEN = 32
PREDICTED_FROM = 0.3

# Bytes by kind: 0 white space, 1 letters, digits and non-ASCII characters, 2 punctuation.
_KIND = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
_PAIRS = 1_000_000


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of each word's non-zero entries."""
    random = np.random.default_rng(7)
    return random.integers(0, DIMENSIONS, (BUCKETS, NONZERO)), random.choice([-1, 1], (BUCKETS, NONZERO))


def word_buckets(text: str) -> np.ndarray:
    """Hashed words of a text, runs of punctuation included; capitals count."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64)
    kind = _KIND[data]
    edges = np.concatenate(([0], np.flatnonzero(kind[1:] != kind[:-1]) + 1, [len(data)]))
    starts, ends = edges[:-1], edges[1:]
    word = kind[starts] > 0
    return (span_hashes(data, starts[word], ends[word]) >> np.uint64(50)).astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for each hashed word: the sum of its neighbours' index vectors over all documents, centred, of length one.

    Sums are whole numbers, so they don't depend on the order of tasks. The table has a fixed size.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, sign = index_vectors()
        sums, waiting, n = np.zeros(BUCKETS * DIMENSIONS), [], 0

        def add() -> None:
            words, neighbours = (np.concatenate(x) for x in zip(*waiting))
            for k in range(NONZERO):
                for a, b in ((words, neighbours), (neighbours, words)):
                    sums[:] += np.bincount(a * DIMENSIONS + place[b, k], sign[b, k], BUCKETS * DIMENSIONS)
            waiting.clear()

        for batch in batches:
            for text in batch["text"]:
                words = word_buckets(text)
                if len(words) > 1:
                    waiting.append((words[:-1], words[1:]))
                    n += len(words)
                if n > _PAIRS:
                    add()
                    n = 0
        if waiting:
            add()
        table = sums.reshape(BUCKETS, DIMENSIONS).astype(np.int64)
        used = np.flatnonzero(table.any(axis=1))
        if len(used):
            yield pd.DataFrame({"word": used, "sums": list(table[used])})

    counted = id_and_text(docs).select("text").mapInPandas(count, "word long, sums array<long>")
    total = counted.groupBy("word").agg(*(F.sum(F.col("sums")[i]).alias(f"d{i}") for i in range(DIMENSIONS))).toPandas()
    vectors = np.zeros((BUCKETS, DIMENSIONS))
    vectors[total["word"].to_numpy(int)] = total.drop(columns="word").to_numpy(float)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors / np.maximum(lengths, 1)
    vectors[lengths[:, 0] > 0] -= vectors.sum(axis=0) / max((lengths > 0).sum(), 1)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


class DocumentPool:
    """A document's features: the mean of its word vectors, its length, the mean index vector's length and log size.

    The lengths show repetition: different words cancel out, equal ones add up.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        place, sign = index_vectors()
        self.index = np.zeros((BUCKETS, DIMENSIONS), np.float32)
        for k in range(NONZERO):
            np.add.at(self.index, (np.arange(BUCKETS), place[:, k]), sign[:, k])

    def __call__(self, text: str) -> np.ndarray:
        words = word_buckets(text)
        if not len(words):
            return np.zeros(DIMENSIONS + 3)
        mean, index = (sum(table[words[k:k + 100_000]].sum(axis=0, dtype=float) for k in range(0, len(words), 100_000)) / len(words)
                       for table in (self.vectors, self.index))
        return np.concatenate((mean, [np.linalg.norm(mean), np.linalg.norm(index), np.log1p(len(words)) / 10]))


class Network:
    """Two layers, fitted by Adam on cross-entropy; a fifth of the rows sets the temperature of its probabilities."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, rounds: int = 1500, batch: int = 512):
        random = np.random.default_rng(11)
        self.shift, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        x, kept = (features - self.shift) / self.scale, np.arange(len(labels)) % 5 > 0
        self.weights = [random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        means, squares = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        own_x, own_y = x[kept], labels[kept]
        for t in range(1, rounds + 1 if len(own_y) else 1):
            rows = random.integers(0, len(own_y), batch)
            hidden = np.tanh(own_x[rows] @ self.weights[0] + self.weights[1])
            error = (1 / (1 + np.exp(-(hidden @ self.weights[2] + self.weights[3]))) - own_y[rows]) / batch
            back = np.outer(error, self.weights[2]) * (1 - hidden**2)
            slopes = [own_x[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            for w, g, m, s in zip(self.weights, slopes, means, squares):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                s += 0.001 * (g**2 - s)
                w -= 0.01 * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)
        if (~kept).any():
            z, y = self.logits(features[~kept]), labels[~kept]
            loss = lambda t: np.logaddexp(0, np.where(y > 0, -z, z) / t).mean()
            self.temperature = min(np.geomspace(0.5, 20, 60), key=loss)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return np.tanh((features - self.shift) / self.scale @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -50, 50)))


def labelled_features(docs: DataFrame, known: DataFrame, pool) -> DataFrame:
    """One row per labelled document: ``doc_id``, ``quality`` and its features ``f``. Of several texts with the same id the one
    with the lowest features teaches, so that there are never more rows than labels."""
    labelled = id_and_text(docs).join(F.broadcast(known), "doc_id")
    pooled = labelled.select("doc_id", "quality", per_text(pool, "f array<double>")("text")["f"].alias("f"))
    return pooled.groupBy("doc_id", "quality").agg(F.min("f").alias("f"))


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from=None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.3) of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``; ``learn_from`` is a condition on them that picks the rows to learn from.
    Word vectors come from all documents, the network from at most ``TRAINING_DOCUMENTS`` labelled ones. Null and empty
    texts share one score. Without any label every score is 0.5. Of several labels for a document the lowest counts.
    """
    known = labels.where("doc_id is not null and quality is not null")
    if learn_from is not None:
        known = known.where(learn_from)
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(F.col("quality").cast("int")).alias("quality"))
    known = saved(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS), "quality-labels")
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs))

    def pool():
        of_text = DocumentPool(vectors.value)
        return lambda text: (of_text(text),)

    rows = labelled_features(docs, known, pool).orderBy(F.xxhash64("doc_id"), "doc_id").toPandas()
    network = Network(np.stack(rows["f"]), rows["quality"].to_numpy(float)) if len(rows) else None

    def prepare():
        of_text = DocumentPool(vectors.value)
        return lambda text: (float(network(of_text(text)[None])[0]) if network else 0.5,)

    scored = id_and_text(docs).select("doc_id", per_text(prepare, "score double")("text").alias("made")).select("doc_id", "made.score")
    return scored.select("doc_id", "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))
