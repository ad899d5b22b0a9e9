"""Groups of near-equal vectors, found with an inverted multi-index.

Each half of the vectors has a codebook of its own, and the two make a grid of
cells.  A vector is stored in the cell of its nearest codes.  As a query it
visits cells in the order of their distance, which is the sum over both halves,
until the target share of its neighbours would be found; what lies there is
verified by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm.batches import prepare, read_table, stored
from goalline.operators.graph import connected_components

#: Vectors that the codebooks are fitted on, at most; every vector is indexed.
SAMPLE = 20_000
#: Codes of a codebook, at most.
MOST_CODES = 256
#: Vectors a cell should hold on average.
PER_CELL = 128
#: Stored vectors of a cell that a task compares with the cell's queries.
BLOCK = 2048
QUERIES = 1024


@dataclass
class MultiIndex:
    first: np.ndarray
    second: np.ndarray
    cells: int = 1  # how many cells a query visits

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return tuple(((codes**2).sum(1)[None, :] - 2 * part @ codes.T)
                     for part, codes in ((x[:, :half], self.first), (x[:, half:], self.second)))

    def home(self, x: np.ndarray) -> np.ndarray:
        a, b = self.distances(x)
        return a.argmin(1) * len(self.second) + b.argmin(1)

    def traverse(self, x: np.ndarray, cells: int) -> np.ndarray:
        """The nearest ``cells`` cells of each row, in order.

        The cell at places i and j of the two sorted codebooks comes after all
        those at smaller places, so only (i + 1) * (j + 1) <= cells can take part.
        """
        a, b = self.distances(x)
        by_a, by_b = np.argsort(a, 1), np.argsort(b, 1)
        i, j = np.array([(i, j) for i in range(min(cells, a.shape[1])) for j in range(min(cells // (i + 1), b.shape[1]))]).T
        total = np.take_along_axis(a, by_a, 1)[:, i] + np.take_along_axis(b, by_b, 1)[:, j]
        best = np.argsort(total, 1, kind="stable")[:, :cells]
        return np.take_along_axis(by_a[:, i] * b.shape[1] + by_b[:, j], best, 1)


def _codebook(x: np.ndarray, k: int, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
    codes = x[random.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        near = ((codes**2).sum(1)[None, :] - 2 * x @ codes.T).argmin(1)
        count = np.bincount(near, minlength=k)
        sums = np.zeros_like(codes)
        np.add.at(sums, near, x)
        codes = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], codes)
    return codes


def fit_index(sample: np.ndarray, vectors: int, cosine: float, recall: float, seed: int = 5) -> MultiIndex:
    """Codebooks for unit vectors, and how many cells a query visits.

    The number of cells is what finds ``recall`` of made-up neighbours that lie
    exactly at the cosine, the hardest ones that still count.
    """
    random = np.random.default_rng(seed)
    half = max(1, sample.shape[1] // 2)
    k = int(np.clip(np.sqrt(vectors / PER_CELL), 1, min(MOST_CODES, len(sample))))
    index = MultiIndex(_codebook(sample[:, :half], k, random), _codebook(sample[:, half:], k, random))
    x = sample[random.permutation(len(sample))[:2000]]
    away = random.normal(size=x.shape)
    away -= (away * x).sum(1, keepdims=True) * x
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    homes = index.home(cosine * x + np.sqrt(1 - cosine**2) * away)
    a, b = index.distances(x)
    total = (a[:, :, None] + b[:, None, :]).reshape(len(x), -1) if k <= 64 else None
    if total is not None:
        place = (total < total[np.arange(len(x)), homes][:, None]).sum(1) + 1
    else:
        own = a[np.arange(len(x)), homes // k] + b[np.arange(len(x)), homes % k]
        b.sort(1)
        place = np.array([sum(np.searchsorted(row_b, own_i - d) for d in row_a) + 1 for row_a, row_b, own_i in zip(a, b, own, strict=True)])
    index.cells = int(np.quantile(place, recall, method="higher"))
    return index


def near_vector_groups(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.99,
                       vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row.

    Two vectors link if their cosine is at least ``cosine``, in double precision.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable, and a vector is kept if that is its own.  A vector that
    is null, zero, or holds a null or non-finite number links with nothing.  Vectors
    link only with others of their length; each length has an index of its own.
    Equal vectors are compared once.  A row without an id links with nothing, has no
    component and is kept.
    """
    spark = vectors.sparkSession
    prepare(spark)
    source = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"),
                            F.col(f"`{embedding}`").cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    sound = F.coalesce(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & sound, F.lit(False))
    counts = source.where(sound).groupBy(F.size("v").alias("n")).count().where("count > 1")
    lengths = sorted(r["n"] for r in counts.collect())
    alone = source.where(~(sound & F.size("v").isin(lengths))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    for n in lengths:
        alone = alone.unionByName(_groups_of_length(source.where(sound & (F.size("v") == n)), cosine, recall))
    return alone


def _groups_of_length(usable: DataFrame, cosine: float, recall: float) -> DataFrame:
    """The groups of sound vectors that all have one length."""
    spark = usable.sparkSession
    distinct = stored(usable.groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    sample = np.array([r["v"] for r in distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").collect()])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    shared = spark.sparkContext.broadcast(fit_index(sample, distinct.count(), cosine, recall))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in (b.slice(i, QUERIES) for b in batches for i in range(0, b.num_rows, QUERIES)):
            x = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
            unit = x / np.linalg.norm(x, axis=1, keepdims=True)
            visited = index.traverse(unit, index.cells)
            packed = pa.array([row.tobytes() for row in unit], pa.binary())
            row = np.repeat(np.arange(len(x)), visited.shape[1])
            for cell, at, query in ((index.home(unit), np.arange(len(x)), False), (visited.ravel(), row, True)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.astype(np.int64)), pa.array([query] * len(at)), batch.column("id").take(pa.array(at)),
                     batch.column("copies").take(pa.array(at)), packed.take(pa.array(at))], names=["cell", "query", "id", "copies", "unit"])

    placed = distinct.mapInArrow(place, "cell long, query boolean, id long, copies long, unit binary")
    # At most MOST_CODES squared cells, so this table has a fixed bound.
    sizes = placed.where("not query").groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = F.when(F.col("query"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), "blocks").cast("int")))
    dealt = placed.join(F.broadcast(sizes), "cell").withColumn("block", F.explode(blocks)).select(
        "cell", "block", "query", "id", "copies", "unit").repartition("cell", "block").sortWithinPartitions("cell", "block", "query")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, base, queries = None, [], []

        def links() -> pa.RecordBatch:
            ids, weights = np.array([r[3] for r in base]), np.array([r[4] for r in base])
            own = np.array([r[3] for r in queries])
            units = [np.frombuffer(b"".join(r[5] for r in rows)).reshape(len(rows), -1) for rows in (queries, base)]
            alike = (units[0] @ units[1].T >= cosine) & (own[:, None] != ids[None, :])
            count = alike @ weights
            q, b = np.flatnonzero(alike.any(1)), np.flatnonzero(alike.any(0))
            alike, none = alike[np.ix_(q, b)], np.iinfo(np.int64).max
            left, right = own[q], ids[b]
            while len(q):
                new_left = np.minimum(left, np.where(alike, right[None, :], none).min(1))
                new_right = np.minimum(right, np.where(alike, new_left[:, None], none).min(0))
                if (new_left == left).all() and (new_right == right).all():
                    break
                left, right = new_left, new_right
            a, b = np.concatenate([own[q], ids[b], own[q]]), np.concatenate([left, right, own[q]])
            return pa.RecordBatch.from_pydict({"a": a, "b": b, "n": np.concatenate([np.zeros(len(a) - len(q), np.int64), count[q]])})

        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if row[:2] != group or len(queries) == QUERIES:
                    if base and queries:
                        yield links()
                    queries = []
                    if row[:2] != group:
                        group, base = row[:2], []
                (queries if row[2] else base).append(row)
        if base and queries:
            yield links()

    found = stored(dealt.mapInArrow(verify, "a long, b long, n long"), "vector-links")
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    described = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return usable.join(described, "v").select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9, whatever their labels."""
    return near_vector_groups(read_table(spark, data_dir, "embeddings"))
