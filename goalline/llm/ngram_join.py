"""Similarity join of documents on the Jaccard index of their word n-grams.

N-grams are ordered by their hash, and that order is cut into fragments.

1. Documents with the same set of n-grams become one.
2. Two sets that are similar enough differ in few n-grams, and so in few
   fragments.  If each document keeps one fragment more than that, the rarest it
   has in the whole table, two similar ones keep at least one in common.  Documents are grouped by
   the fragments they keep: no similar pair is lost, and passages that many
   documents share seldom bring them together.
3. Groups that touch form families.  Families are compared in blocks: overlaps
   are counted fragment by fragment and summed for each pair, and a block
   returns the edges that keep its linked documents together, not all its pairs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from goalline.llm.batches import append_columns, prepare, read_table, stored
from goalline.operators.graph import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Documents in a block; two blocks are compared at a time.
BLOCK = 256
#: Parts of the n-gram order whose overlaps are counted one after the other.
FRAGMENTS = 8
#: Sizes of sets are handled in bands, each this much wider than the one before.
BAND = 1.5
#: Fragments of a set for each one that it must keep; the others, the most frequent ones, go.
SPARE = 1.4
#: Bands that can be told apart, a power of two; a set takes part in no more unless very different ones count as similar.
PHASES = 4
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums and products of them behave like random numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Grams:
    """Sorted distinct n-gram hashes of texts."""

    def __init__(self, n: int):
        self.n = n
        self.known: dict[str, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        words = WORD.findall(text.translate(CAPITALS) if not text.isascii() else text.lower())
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.known) > 500_000:
            self.known.clear()
        for w in set(words).difference(self.known):
            self.known[w] = xxhash.xxh64_intdigest(w.encode())
        h = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        n = min(self.n, len(h))
        gram = h[:len(h) - n + 1].copy()
        for k in range(1, n):
            gram = _mixed(gram + ODD) + h[k:len(h) - n + 1 + k]
        return np.unique(_mixed(gram + np.uint64(n)))


def bands(n: int, same: int, of: int) -> list[tuple[int, int, int]]:
    """For a set of ``n``: each band it takes part in, the band's number of fragments, and how many of them to keep.

    A pair belongs to the band of its smaller set, so a set takes part in its own
    band and in those where a similar smaller set may lie.  It keeps one fragment
    more than any partner there can differ in.
    """
    if not n:
        return []
    own, low = (int(np.log(m + 0.5) / np.log(BAND)) for m in (n, max(1, -(-n * same // of))))
    result = []
    for band in range(low, own + 1):
        top = int(BAND ** (band + 1))
        most = top * (of - same) // same
        differ = n * (of - same) // same if band == own else (n + top) * (of - same) // (of + same)
        if most:  # otherwise only equal sets are similar
            result.append((band, int((most + 1) * SPARE) + 1, differ + 1))
    return result


def fragment_keys(grams: np.ndarray, same: int, of: int) -> tuple[np.ndarray, list[int]]:
    """Hashes of all fragments of a set, band after band, and how many it can spare in each band.

    A set has a few neighbouring bands; the last bits of a hash tell which one it is of.
    """
    keys, spares = [np.zeros(0, np.uint64)], [0] * PHASES
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(grams + ODD))])
    for band, count, keep in bands(len(grams), same, of):
        cuts = np.array([(i << 64) // count for i in range(1, count)], np.uint64)
        edges = np.concatenate([[0], np.searchsorted(grams, cuts), [len(grams)]])
        place = np.arange(count, dtype=np.uint64) + np.uint64(band << 32)
        key = _mixed(sums[edges[1:]] - sums[edges[:-1]] + _mixed(place))
        keys.append(key & ~np.uint64(PHASES - 1) | np.uint64(band % PHASES))
        spares[band % PHASES] = max(count - keep, 0)
    return np.concatenate(keys), spares


def overlaps(grams: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many n-grams each two of ``n`` documents share, in the upper triangle or below it."""
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    length = np.diff(np.append(starts, len(grams)))
    total = np.zeros((n, n), np.float32)
    for wide in np.array_split(np.flatnonzero(length > 8), (length > 8).sum() // 4096 + 1):
        if len(wide):
            column = np.repeat(np.arange(len(wide)), length[wide])
            at = np.repeat(starts[wide] - np.cumsum(length[wide]) + length[wide], length[wide]) + np.arange(len(column))
            member = np.zeros((n, len(wide)), np.float32)
            member[owner[at], column] = 1
            total += np.triu(member @ member.T, 1)
    narrow = np.repeat(length <= 8, length)
    grams, owner = grams[narrow], owner[narrow]
    for k in range(1, 8):
        at = np.flatnonzero(grams[k:] == grams[:-k]) if len(grams) > k else []
        if not len(at):
            break
        total += np.bincount(owner[at] * n + owner[at + k], minlength=n * n).reshape(n, n)
    return total


def forest(linked: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each linked row to the smallest name that it is connected with."""
    some = np.flatnonzero(linked.any(1))
    linked, names = linked[np.ix_(some, some)], names[some]
    label = names.copy()
    while len(label):
        least = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(1))
        if (least == label).all():
            break
        label = least
    apart = label != names
    return names[apart], label[apart]


def ngram_components(docs: DataFrame, n: int = 5, same: int = 8, of: int = 10,
                     text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Documents link where shared n-grams are at least ``same / of`` of all their
    n-grams; a component is named after its smallest id.  A text with fewer than
    ``n`` words has them all as one n-gram.  Null and empty texts have none and
    link with nothing.  Rows that share an id count as one document in links; a
    row without an id links with nothing and has no component.
    """
    if of > same * BAND ** (PHASES - 2):
        raise ValueError(f"documents must share at least {BAND ** (2 - PHASES):.2f} of their n-grams to link")
    spark = docs.sparkSession
    prepare(spark)
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    def profile() -> Callable[[list[str]], list[pa.Array]]:
        grams_of = Grams(n)

        def compute(texts: list[str]) -> list[pa.Array]:
            sets = [grams_of(t) for t in texts]
            sums = [[int(f(s).sum().astype(np.int64)) for s in sets] for f in (_mixed, lambda s: _mixed(s + ODD))]
            keys, spares = zip(*(fragment_keys(s, same, of) for s in sets), strict=True)
            return [pa.array(list(map(len, sets)), pa.int64()), *[pa.array(s, pa.int64()) for s in sums],
                    pa.array([k.view(np.int64) for k in keys], pa.list_(pa.int64())), pa.array(spares, pa.list_(pa.int64()))]

        return compute

    fields = [T.StructField(c, T.LongType()) for c in ("n_shingles", "set_a", "set_b")]
    fields += [T.StructField(c, T.ArrayType(T.LongType())) for c in ("keys", "spares")]
    profiles = stored(append_columns(source, "text", fields, profile).drop("text").withColumn(
        "row", F.monotonically_increasing_id()), "ngram-profiles")
    content = ["n_shingles", "set_a", "set_b"]
    some = profiles.where("n_shingles > 0 and doc_id is not null")
    firsts = some.groupBy(*content).agg(F.min("doc_id").alias("first_id"))
    ties = stored(some.select("row", "doc_id", *content).join(firsts, content).select("row", "doc_id", "first_id"), "equal-sets")
    side = lambda c: ties.select(F.col("row").alias(c), F.col("first_id").alias(f"first_{c}"))
    met = stored(meetings(some), "meetings")
    candidates = met.join(side("a"), "a").join(side("b"), "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    links = connected_components(stored(_links(source, connected_components(candidates), n, same, of), "links"))
    # Equal sets, and rows that share an id, belong together whatever else they link with.
    named = ties.join(links, ties["first_id"] == links["node"], "left").select(
        "doc_id", F.coalesce("component", "first_id").alias("component_id"))
    named = named.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return profiles.select("doc_id", "n_shingles").join(named, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))


def meetings(profiles: DataFrame) -> DataFrame:
    """``a, b``: each row with the first row that keeps a fragment in common with it.

    ``profiles`` has ``row``, ``keys`` (its fragments) and ``spares``: how many of them
    it can give up in each band.  Those are its most frequent ones;
    fragments that no other row has need no company and fall away first.  All rows
    rank fragments alike, so two similar ones keep at least one in common.
    """
    frequency = F.count("row").over(Window.partitionBy("key"))
    shared = profiles.select("row", F.explode("keys").alias("key")).withColumn("n", frequency).where("n > 1")
    # Dealt by row alone, they need not move again to be ranked and joined.
    shared = shared.repartition("row")
    phase = F.col("key").bitwiseAND(PHASES - 1).cast("int")
    rank = F.row_number().over(Window.partitionBy("row", "phase").orderBy(F.desc("n"), "key"))
    kept = shared.withColumn("phase", phase).withColumn("rank", rank).join(profiles.select("row", "spares"), "row").where(
        F.col("rank") > F.get("spares", "phase"))
    leader = F.min("row").over(Window.partitionBy("key"))
    return kept.select(F.col("row").alias("a"), leader.alias("b")).where("a <> b").distinct()


def _links(source: DataFrame, families: DataFrame, n: int, same: int, of: int) -> DataFrame:
    """Edges ``a, b`` that connect the similar documents within each family."""
    sizes = families.groupBy("component").agg(F.count("node").alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    # Written first, so that Spark knows its size: where it is small, only the texts of families are moved.
    placed = stored(families.join(sizes, "component").select(
        F.col("node").alias("doc_id"), blocks.alias("blocks"),
        F.col("component").alias("family"),
        F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")), "families")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams_of = Grams(n)
        limits = np.array([(i << 64) // FRAGMENTS for i in range(1, FRAGMENTS)], np.uint64)
        for batch in batches:
            for row in batch.to_pylist():
                grams = grams_of(row["text"])
                parts = np.split(grams, np.searchsorted(grams, limits))
                pairs = [(min(row["block"], k), max(row["block"], k)) for k in range(row["blocks"])]
                for first, second in pairs:
                    yield pa.RecordBatch.from_pydict({
                        "family": [row["family"]] * FRAGMENTS, "first": pa.array([first] * FRAGMENTS, pa.int32()),
                        "second": pa.array([second] * FRAGMENTS, pa.int32()),
                        "fragment": pa.array(range(FRAGMENTS), pa.int32()), "doc_id": [row["doc_id"]] * FRAGMENTS,
                        "size": [len(grams)] * FRAGMENTS, "grams": pa.array([p.tobytes() for p in parts], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, fragment, ids, sizes, total, held = None, None, {}, [], None, []

        def count() -> None:
            nonlocal total
            m = len(ids)
            if total is None or len(total) < m:
                wider = np.zeros((m, m), np.float32)
                if total is not None:
                    wider[:len(total), :len(total)] = total
                total = wider
            if held:
                grams = np.frombuffer(b"".join(g for _, g in held), np.uint64)
                owner = np.repeat(np.array([d for d, _ in held]), [len(g) // 8 for _, g in held])
                total[:m, :m] += overlaps(grams, owner, m)
                held.clear()

        def linked() -> pa.RecordBatch:
            count()
            shared = (total + total.T).astype(np.int64)
            size = np.array(sizes)
            union = size[:, None] + size[None, :] - shared
            alike = (of * shared >= same * union) & (shared > 0)
            np.fill_diagonal(alike, False)
            a, b = forest(alike, np.array(list(ids), np.int64))
            return pa.RecordBatch.from_pydict({"a": a, "b": b})

        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for family, first, second, part, doc, size, grams in zip(*columns, strict=True):
                if (family, first, second) != group:
                    if group is not None:
                        yield linked()
                    group, fragment, ids, sizes, total = (family, first, second), part, {}, [], None
                elif part != fragment:
                    count()
                    fragment = part
                if doc not in ids:
                    ids[doc] = len(ids)
                    sizes.append(size)
                held.append((ids[doc], grams))
        if group is not None:
            yield linked()

    texts = source.where("text is not null").join(placed, "doc_id").dropDuplicates(["doc_id"])
    pieces = texts.select("doc_id", "text", "family", "block", "blocks").mapInArrow(
        cut, "family long, first int, second int, fragment int, doc_id long, size long, grams binary")
    order = ["family", "first", "second"]
    return pieces.repartition(*order).sortWithinPartitions(*order, "fragment", "doc_id").mapInArrow(compare, "a long, b long")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_components(read_table(spark, data_dir, "documents"), n=3, same=90, of=100)
