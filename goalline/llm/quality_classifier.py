"""A byte-level convolutional network that scores text quality.

Filters slide over the bytes of a text, two bytes a step.  Their answers are
max-pooled over overlapping chunks that cover the whole text, the chunks'
maxima are averaged, and a logistic unit turns them into one probability.
Training and scoring use numpy alone; the fitted network is a few hundred KB.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goalline.llm.batches import append_columns, prepare, read_table
from goalline.llm.samples import held_out, labelled_sample

WIDTH, STRIDE, FILTERS = 6, 2, 16
#: Filter positions in half a chunk; chunks overlap by half, and each position lies in two of them.
HALF = 128
#: Documents of either label in the training sample, at most.
TRAINING_DOCUMENTS = 2000


@dataclass
class Network:
    filters: np.ndarray  # WIDTH x 256 x FILTERS: what each byte at each place adds to each filter
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def answers(self, data: np.ndarray) -> np.ndarray:
        """Filter answers at every step over bytes that end with WIDTH padding bytes."""
        steps = (len(data) - WIDTH) // STRIDE + 1
        total = np.take(self.filters[0], data[0:STRIDE * steps:STRIDE], axis=0)
        for k in range(1, WIDTH):
            total += np.take(self.filters[k], data[k:k + STRIDE * steps:STRIDE], axis=0)
        return total

    def pooled(self, text: bytes) -> np.ndarray:
        """Mean over the overlapping chunks of each filter's largest answer, at least 0."""
        data = np.frombuffer(text + bytes(WIDTH), np.uint8)
        size = STRIDE * HALF * 512
        halves = [np.maximum.reduceat(a, np.arange(0, len(a), HALF), axis=0)
                  for i in range(0, max(len(text), 1), size)
                  for a in (self.answers(data[i:i + size + WIDTH - STRIDE]),)]
        halves = np.concatenate(halves)
        chunks = np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves
        return np.maximum(chunks + self.bias, 0).mean(0)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.pooled(text.encode()) @ self.weights + self.offset, -30, 30))))


def _halves(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes under each half chunk of a text, and how many filter positions it really has."""
    steps = len(text) // STRIDE + 1
    count = -(-steps // HALF)
    data = np.frombuffer(text.ljust(count * HALF * STRIDE + WIDTH, b"\0"), np.uint8)
    return (np.lib.stride_tricks.sliding_window_view(data, HALF * STRIDE + WIDTH - STRIDE)[::HALF * STRIDE][:count],
            np.minimum(steps - HALF * np.arange(count), HALF))


def _best(net: Network, x: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each filter answers most in each half chunk, and that answer."""
    places, tops = [], []
    for i in range(0, len(x), 2048):
        part, real = x[i:i + 2048], steps[i:i + 2048]
        answers = np.take(net.filters[0], part[:, 0:STRIDE * HALF:STRIDE], axis=0)
        for k in range(1, WIDTH):
            answers += np.take(net.filters[k], part[:, k:k + STRIDE * HALF:STRIDE], axis=0)
        for row in np.flatnonzero(real < HALF):
            answers[row, real[row]:] = -1e9
        place = answers.argmax(1)
        places.append(place)
        tops.append(np.take_along_axis(answers, place[:, None], 1)[:, 0])
    return np.concatenate(places), np.concatenate(tops)


def fit(texts: list[str], labels: np.ndarray, epochs: int = 8, batch: int = 50, seed: int = 7) -> Network:
    """Fit the network on whole texts, pooled as in scoring, by Adam; classes weigh the same.

    With no texts, or a single label, the network gives the share of label 1 (one half without texts).
    """
    random = np.random.default_rng(seed)
    net = Network(random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  random.normal(0, 0.3, FILTERS).astype(np.float32), 0.0)
    if len(set(labels.tolist())) < 2:
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.001, 0.999)
        net.weights[:] = 0
        net.offset = float(np.log(share / (1 - share)))
        return net
    data = [_halves(t.encode()) for t in texts]
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    state = [np.zeros_like(p, dtype=np.float64) for p in (net.filters, net.bias, net.weights, np.zeros(1)) for _ in (0, 1)]
    count = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(texts)), max(1, len(texts) // batch)):
            count += 1
            x, steps = (np.concatenate([data[r][i] for r in rows]) for i in (0, 1))
            best, top = _best(net, x, steps)
            # A chunk is two neighbouring halves of a text; a text of one half has just that.
            size = np.array([len(data[r][1]) for r in rows])
            chunks = np.maximum(size - 1, 1)
            owner = np.repeat(np.arange(len(rows)), chunks)
            first = np.arange(len(owner)) + np.repeat(np.cumsum(size - chunks) - (size - chunks), chunks)
            second = first + (size > 1)[owner]
            left = top[first] >= top[second]
            half = np.where(left, first[:, None], second[:, None])
            place = np.where(left, best[first], best[second]) * STRIDE
            answer = np.maximum(top[first], top[second]) + net.bias
            active = answer > 0
            pooled = np.add.reduceat(np.where(active, answer, 0), np.cumsum(chunks) - chunks) / chunks[:, None]
            p = 1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.offset, -30, 30)))
            error = (p - labels[rows]) * weight[rows] / len(rows)
            back = active * ((error / chunks)[:, None] * net.weights)[owner]
            slope = np.zeros(net.filters.size)
            which = np.nonzero(active)[1]
            half, place, amount = half[active], place[active], back[active]
            for k in range(WIDTH):
                index = (k * 256 + x[half, place + k].astype(np.int64)) * FILTERS + which
                slope += np.bincount(index, amount, minlength=slope.size)
            slopes = [slope.reshape(net.filters.shape) + 1e-5 * net.filters, back.sum(0),
                      pooled.T @ error + 1e-4 * net.weights, np.array([error.sum()])]
            moves = []
            for j, g in enumerate(slopes):
                state[2 * j] = 0.9 * state[2 * j] + 0.1 * g
                state[2 * j + 1] = 0.99 * state[2 * j + 1] + 0.01 * g * g
                moves.append(0.01 * (state[2 * j] / (1 - 0.9**count)) / (np.sqrt(state[2 * j + 1] / (1 - 0.99**count)) + 1e-8))
            net.filters -= moves[0].astype(np.float32)
            net.bias -= moves[1].astype(np.float32)
            net.weights -= moves[2].astype(np.float32)
            net.offset -= float(moves[3][0])
    return net


def train_on(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> Network:
    """Fit on the whole texts of at most ``per_class`` documents of either label that are not held out."""
    sample = labelled_sample(docs, labels, "quality", per_class, F.col("text"), ~held_out())
    return fit(sample["text"].tolist(), sample["label"].to_numpy())


def score_quality(docs: DataFrame, net: Network, text: str = "text", name: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that each whole text is good; a null text scores as an empty one.

    Other columns and repeated rows stay; a column that already has the score's name is replaced.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def make() -> Callable[[list[str]], list[pa.Array]]:
        return lambda texts: [pa.array([shared.value.score(t) for t in texts], pa.float64())]

    return append_columns(docs, text, [T.StructField(name, T.DoubleType())], make)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, by a network trained on the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    net = train_on(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, net, name="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
