"""Toxicity categories predicted by a chain of linear classifiers.

Each category has a logistic model over the words of a text and the
probabilities of the categories before it.  In training those probabilities
come from models that did not see the row (out-of-fold), so a later model
learns how far it can trust an earlier one.

Labels say only whether a text is toxic.  The narrower categories are the kinds
into which the toxic texts fall by the words that tell them from others.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goalline.llm.batches import append_columns, prepare, read_table
from goalline.llm.samples import held_out, labelled_rows

BUCKETS = 1 << 16
#: Letters of the beginnings of words that count beside the words themselves.
BEGINNINGS = (3, 5)
WORD = re.compile(r"[^\W\d_]+")
#: Documents of either label in the training sample, at most.
TRAINING_DOCUMENTS = 3000
#: Kinds of toxic texts to tell apart.
KINDS = 4


class WordBuckets:
    """The distinct hashed words of texts and beginnings of words, end to end with the edges between texts.

    Beginnings let forms and compounds of a word count that no training text has.
    """

    def __init__(self) -> None:
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > 500_000:
            self.known.clear()
        rows = []
        for text in texts:
            words = set(WORD.findall(text.lower()))
            for w in words.difference(self.known):
                parts = [w, *(w[:n] + "-" for n in BEGINNINGS if len(w) > n)]
                self.known[w] = tuple(zlib.crc32(p.encode()) % BUCKETS for p in parts)
            found = set(chain.from_iterable(map(self.known.__getitem__, words)))
            rows.append(np.fromiter(found, np.int64, len(found)))
        return np.concatenate([*rows, np.zeros(0, np.int64)]), np.cumsum([0, *map(len, rows)])


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[edges])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Linear:
    words: np.ndarray
    earlier: np.ndarray
    offset: float

    def predict(self, buckets: np.ndarray, edges: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(_sums(self.words[buckets], edges) + earlier @ self.earlier + self.offset)


def telling_words(buckets: np.ndarray, row: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how many standard errors each word is more, or if negative less, frequent with the label."""
    positive = target.mean()
    seen = np.bincount(buckets, minlength=BUCKETS)
    spread = np.sqrt(np.maximum(seen * positive * (1 - positive), 1e-9))
    return (np.bincount(buckets, target[row], minlength=BUCKETS) - seen * positive) / spread


def fit_linear(buckets: np.ndarray, edges: np.ndarray, earlier: np.ndarray, target: np.ndarray,
               steps: int = 150, shrink: float = 2e-3) -> Linear:
    """Logistic regression by Adam on all rows at once.

    Only words that are clearly more or less frequent with the label take part:
    the share of rows with the word must differ by over four standard errors.
    """
    n = len(target)
    row = np.repeat(np.arange(n), np.diff(edges))
    model = Linear(np.zeros(BUCKETS), np.zeros(earlier.shape[1]), 0.0)
    keep = np.abs(telling_words(buckets, row, target))[buckets] > 4
    bucket, row = buckets[keep], row[keep]
    mean, square = np.zeros(BUCKETS + len(model.earlier) + 1), np.zeros(BUCKETS + len(model.earlier) + 1)
    for i in range(1, steps + 1):
        z = np.bincount(row, model.words[bucket], minlength=n) + earlier @ model.earlier + model.offset
        error = (_sigmoid(z) - target) / n
        slope = np.concatenate([np.bincount(bucket, error[row], minlength=BUCKETS) + shrink / 100 * model.words,
                                earlier.T @ error + shrink / 100 * model.earlier, [error.sum()]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.15 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-7)
        model.words -= move[:BUCKETS]
        model.earlier -= move[BUCKETS:-1]
        model.offset -= move[-1]
    return model


def toxic_kinds(buckets: np.ndarray, edges: np.ndarray, toxic: np.ndarray, kinds: int = KINDS) -> np.ndarray:
    """A column of 0 and 1 for each kind of toxic text, the largest kind first.

    Toxic texts are grouped by cosine over the words that mark them (k-means,
    started from texts that are least like those before).  One without any such
    word is of no kind, and there can be fewer kinds than asked for: the other
    columns are then 0.
    """
    row = np.repeat(np.arange(len(toxic)), np.diff(edges))
    found = np.zeros((len(toxic), kinds), int)
    marks = (telling_words(buckets, row, toxic.astype(float))[buckets] > 4) & (toxic[row] == 1) if len(row) else np.zeros(0, bool)
    if not marks.any():
        return found
    texts, text = np.unique(row[marks], return_inverse=True)
    words, word = np.unique(buckets[marks], return_inverse=True)
    points = np.zeros((len(texts), len(words)), np.float32)
    points[text, word] = 1
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centres = points.mean(0, keepdims=True)
    centres = points[[np.argmax(points @ centres[0])]]
    while len(centres) < kinds and (like := (points @ centres.T).max(1)).min() < 0.999:
        centres = np.vstack([centres, points[np.argmin(like)]])
    kind = np.full(len(texts), -1)
    for _ in range(50):
        before, kind = kind, np.argmax(points @ centres.T, axis=1)
        if (kind == before).all():
            break
        sums = np.stack([points[kind == k].sum(0) if (kind == k).any() else c for k, c in enumerate(centres)])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    place = np.argsort(np.argsort(-np.bincount(kind, minlength=kinds), kind="stable"))
    found[texts, place[kind]] = 1
    return found


def fit_chain(texts: list[str], targets: np.ndarray, folds: int = 4) -> list[Linear]:
    """A model for each column of ``targets``, in their order.

    The fold of a row comes from its text, so copies never stand on both sides.
    """
    checksums = np.array([zlib.crc32(t.encode()) for t in texts], np.int64)
    return fit_chain_on_words(*WordBuckets()(texts), checksums % folds, targets, folds)


def fit_chain_on_words(buckets: np.ndarray, edges: np.ndarray, fold: np.ndarray, targets: np.ndarray, folds: int) -> list[Linear]:
    """The chain from hashed words; a category without both labels gets a constant model."""
    earlier, models = np.zeros((len(fold), 0)), []

    def part(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = np.repeat(rows, np.diff(edges))
        return buckets[inside], np.cumsum(np.concatenate([[0], np.diff(edges)[rows]]))

    for target in targets.T.astype(float):
        if not 0 < target.sum() < len(target):
            share = np.clip(target.mean() if len(target) else 0.0, 1e-4, 1 - 1e-4)
            models.append(Linear(np.zeros(BUCKETS), np.zeros(earlier.shape[1]), float(np.log(share / (1 - share)))))
            unseen = np.full(len(fold), share)
        else:
            unseen = np.zeros(len(fold))
            for k in range(folds):
                other, own = fold != k, fold == k
                if own.any():
                    rest = target[other]
                    model = fit_linear(*part(other), earlier[other], rest) if 0 < rest.sum() < len(rest) else None
                    unseen[own] = model.predict(*part(own), earlier[own]) if model else target.mean()
            models.append(fit_linear(buckets, edges, earlier, target))
        earlier = np.column_stack([earlier, unseen])
    return models


def score_toxicity(docs: DataFrame, models: list[Linear], names: list[str], text: str = "text") -> DataFrame:
    """``docs`` with a probability column for each category, by the models in their order.

    Null and empty texts have no words and get what the models say without any.
    Other columns and repeated rows stay; columns named like the added ones are replaced.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def make() -> Callable[[list[str]], list[pa.Array]]:
        words = WordBuckets()

        def compute(texts: list[str]) -> list[pa.Array]:
            buckets, edges = words(texts)
            earlier = np.zeros((len(texts), 0))
            for model in shared.value:
                earlier = np.column_stack([earlier, model.predict(buckets, edges, earlier)])
            return [pa.array(p, pa.float64()) for p in earlier.T]

        return compute

    return append_columns(docs, text, [T.StructField(n, T.DoubleType()) for n in names], make)


def train_on(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS, folds: int = 4) -> list[Linear]:
    """Fit the kinds of toxic texts and toxicity itself, the last in the chain.

    Learns from at most ``per_class`` documents of either label that are not held
    out.  Executors hash their words; no text reaches the driver.
    """
    prepare(docs.sparkSession)
    rows = labelled_rows(docs, labels, "toxic", per_class, F.col("text"), ~held_out()).withColumn(
        "fold", F.crc32(F.col("text").cast("binary")) % folds)

    def make() -> Callable[[list[str]], list[pa.Array]]:
        words = WordBuckets()

        def compute(texts: list[str]) -> list[pa.Array]:
            buckets, edges = words(texts)
            return [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(buckets, pa.int32()))]

        return compute

    hashed = append_columns(rows, "text", [T.StructField("words", T.ArrayType(T.IntegerType()))], make).drop("text")
    sample = hashed.toPandas().drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
    buckets = np.concatenate([*sample["words"], np.zeros(0, int)]).astype(np.int64)
    edges = np.cumsum([0, *map(len, sample["words"])])
    toxic = sample["label"].to_numpy(int)
    targets = np.column_stack([toxic_kinds(buckets, edges, toxic), toxic])
    return fit_chain_on_words(buckets, edges, sample["fold"].to_numpy(int), targets, folds)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities of every document, whether it counts as toxic, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    names = [*(f"toxic_kind_{k}" for k in range(1, KINDS + 1)), "toxic_probability"]
    models = train_on(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, models, names).select(
        "doc_id", *names, (F.col("toxic_probability") >= 0.5).alias("toxic"), held_out().alias("held_out"))
