"""Remove text that occurs more than once, found with suffix arrays.

A passage is repeated if a string of ``length`` bytes starts at two places or more.

1. Each such string has an anchor: the short string inside it whose hash is
   smallest.  Equal strings have equal anchors, so only texts around anchors that
   occur twice can hold a repeated string.
2. The strings of one anchor lie next to each other and make a context.  Equal
   contexts become one with a count, and contexts are dealt to shards by anchor.
3. A shard sorts all suffixes of its contexts by doubling the compared length and
   refining only groups that are still tied (Larsson and Sadakane), then finds the
   common prefixes of neighbours in text order (Kasai).  Contexts of a very common
   anchor fill several shards; the strings of one are looked up in another by
   binary search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from goalline.llm.batches import append_columns, bound, prepare, read_table, slices, stored

#: Bytes of an anchor.
ANCHOR = 48
#: Contexts of one anchor in a shard; further ones go to shards of their own.
SHARD_CONTEXTS = 2000
#: Bytes of contexts that a shard gathers from many anchors.
SHARD_BYTES = 1 << 20
#: String starts that one pass over a text handles.
PASS = 1 << 21
STEP = np.uint64(0x9E3779B97F4A7C15)
PLACE = np.uint64((1 << 24) - 1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    if n > 1:
        out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


class Anchors:
    """Contexts of a text: start, length and hashes of the anchor and of the whole context."""

    def __init__(self, length: int):
        self.length = length
        self.up = np.zeros(0, np.uint64)

    def __call__(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        found = [self._pass(data[a:a + PASS + self.length - 1], a)
                 for a in range(0, max(0, len(data) - self.length + 1), PASS)]
        return np.concatenate(found) if found else np.zeros((0, 4), np.int64)

    def _pass(self, data: np.ndarray, offset: int) -> np.ndarray:
        n = len(data)
        if len(self.up) <= n:
            self.up = _powers(int(STEP), 2 * n)
            self.down = _powers(pow(int(STEP), -1, 1 << 64), 2 * n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:n], out=sums[1:])
        hashed = (sums[ANCHOR:] - sums[:-ANCHOR]) * self.down[:n - ANCHOR + 1]
        hashed ^= hashed >> np.uint64(32)
        hashed *= np.uint64(0xD6E8FEB86659FD93)
        # The place in the low bits makes the first of equal anchors the smallest.
        least = (hashed & ~PLACE) | np.arange(len(hashed), dtype=np.uint64)
        width, wide = self.length - ANCHOR + 1, 1
        while 2 * wide <= width:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        if wide < width:
            least = np.minimum(least[:wide - width], least[width - wide:])
        anchor = (least & PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        size = np.diff(np.append(first, len(anchor))) + self.length - 1
        whole = (sums[first + size] - sums[first]) * self.down[first]
        return np.column_stack([first + offset, size, hashed[anchor[first]].view(np.int64), whole.view(np.int64)])


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(text)].copy().view(">u8").ravel().astype(np.uint64)


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Places of all suffixes in their order."""
    n = len(words)
    order = np.argsort(words)
    ranked = words[order]
    start = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(start, np.arange(n), 0))
    rank[n] = -1
    tied = np.flatnonzero(~(start & np.append(start[1:], True)))
    known = 8
    while len(tied):
        suffixes = order[tied]
        # Ranks are below 2**31, so the rank of a group and that of what follows fit one number.
        pair = (rank[suffixes] << 32) + rank[np.minimum(suffixes + known, n)] + 1
        again = np.argsort(pair)
        suffixes, pair = suffixes[again], pair[again]
        order[tied] = suffixes
        new = np.concatenate([[True], pair[1:] != pair[:-1]])
        rank[suffixes] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        known *= 2
    return order


def common_prefixes(words: np.ndarray, order: np.ndarray, length: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each place in ``order``, the prefix shared with the one before it, up to ``length`` and a word more.

    Follows each context from left to right, all contexts side by side: moving on
    by one byte shortens a common prefix by one at most.
    """
    n = len(words)
    padded = np.concatenate([words, np.zeros(length + 8, np.uint64)])
    limits = np.array([1 << (8 * k) for k in range(8)], np.uint64)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    by_size = np.argsort(-sizes)
    starts, sizes = starts[by_size], sizes[by_size]
    held = np.zeros(len(starts), np.int64)
    for step in range(int(sizes[0]) if len(sizes) else 0):
        live = int(np.searchsorted(-sizes, -step))
        at = starts[:live] + step
        other = before[at]
        h = np.maximum(held[:live] - 1, 0)
        h[other < 0] = 0
        going = np.flatnonzero((other >= 0) & (h < length))
        while len(going):
            differ = padded[at[going] + h[going]] ^ padded[other[going] + h[going]]
            h[going] += 8 - np.searchsorted(limits, differ, "right")
            going = going[(differ == 0) & (h[going] < length)]
        h = np.minimum(h, n - np.maximum(at, other))
        shared[at] = h
        held[:live] = h
    return shared[order]


class Shard:
    """Suffix array of some contexts, with the groups of equal strings that start in them."""

    def __init__(self, contexts: list[bytes], counts: np.ndarray, length: int):
        self.sizes = np.fromiter(map(len, contexts), np.int64, len(contexts))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.text, self.length = np.frombuffer(b"".join(contexts), np.uint8), length
        words = words_at(self.text)
        order = suffix_array(words)
        prefix = common_prefixes(words, order, length, self.starts, self.sizes)
        # Strings belong to the context in which they start and end; the other suffixes only help to sort.
        own = np.zeros(len(self.text), np.int64)
        strings = self.sizes - length + 1
        self.place = np.repeat(self.starts - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
        own[self.place] = np.repeat(counts, strings)
        group = np.cumsum(prefix < length) - 1
        self.group = np.zeros(len(self.text), np.int64)
        self.group[order] = group
        self.repeated = np.bincount(group, own[order]) >= 2
        inside = order[own[order] > 0]
        first = np.concatenate([[True], self.group[inside[1:]] != self.group[inside[:-1]]]) if len(inside) else []
        self.sorted = inside[first]
        self.ranks = self.first = None

    def rank(self, ranks: np.ndarray) -> None:
        """Order the contexts, and note for each string the first one that holds it."""
        self.ranks = np.repeat(ranks, self.sizes - self.length + 1)
        self.first = np.full(len(self.repeated), np.iinfo(np.int64).max)
        np.minimum.at(self.first, self.group[self.place], self.ranks)

    def strings(self) -> np.ndarray:
        """The distinct strings in their order; no byte of a text is 255, so none becomes 0 here."""
        rows = np.lib.stride_tricks.sliding_window_view(self.text, self.length)[self.sorted] + np.uint8(1)
        return np.ascontiguousarray(rows).view(f"S{self.length}").ravel()

    def look_up(self, other: Shard) -> None:
        """Mark the strings that both shards hold, by binary search."""
        mine, theirs = self.strings(), other.strings()
        at = np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)
        hit = np.flatnonzero(mine[at] == theirs)
        here, there = self.group[self.sorted[at[hit]]], other.group[other.sorted[hit]]
        other.repeated[there] = True
        self.repeated[here] = True
        if self.first is not None:
            self.first[here] = other.first[there] = np.minimum(self.first[here], other.first[there])

    def spans(self, later: bool = False) -> list[list[int]]:
        """For each context the bytes that repeated strings cover: start, end, start, end and so on.

        With ``later``, only strings that a context before it holds too.
        """
        group = self.group[self.place]
        hits = self.place[self.ranks > self.first[group] if later else self.repeated[group]]
        which = np.searchsorted(self.starts, hits, "right") - 1
        opens = np.concatenate([[True], (np.diff(hits) > self.length) | (np.diff(which) > 0)])[:len(hits)]
        begin = np.flatnonzero(opens)
        end = np.append(begin[1:], len(hits)) - 1
        out: list[list[int]] = [[] for _ in self.sizes]
        for c, a, b in zip(which[begin].tolist(), (hits[begin] - self.starts[which[begin]]).tolist(),
                           (hits[end] + self.length - self.starts[which[begin]]).tolist(), strict=True) if len(hits) else ():
            out[c] += [a, b]
        return out


def _repeated_in_shards(length: int, keep_first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spans of contexts that come sorted by anchor and by pair of shards.

    With ``keep_first``, also the first place of each context and the spans that are repeats there.
    """

    def answer(rows: list[tuple], first: int, second: int) -> pa.RecordBatch:
        halves = [[r for r in rows if r[3] == s] for s in dict.fromkeys((first, second))]
        halves = [h for h in halves if h]
        shards = [Shard([r[5] for r in h], np.array([r[4] for r in h]), length) for h in halves]
        if keep_first:
            ranks = {place: k for k, place in enumerate(sorted(r[7:] for r in rows))}
            for shard, half in zip(shards, halves, strict=True):
                shard.rank(np.array([ranks[r[7:]] for r in half]))
        if len(shards) == 2:
            shards[0].look_up(shards[1])
        spans = [s for shard in shards for s in shard.spans()]
        rows = [r for h in halves for r in h]
        columns = {"anchor": pa.array([r[0] for r in rows], pa.int64()),
                   "whole": pa.array([r[6] for r in rows], pa.int64()),
                   "spans": pa.array(spans, pa.list_(pa.int64()))}
        if keep_first:
            columns |= {"first_id": pa.array([r[7] for r in rows], pa.int64()),
                        "first_start": pa.array([r[8] for r in rows], pa.int64()),
                        "later": pa.array([s for shard in shards for s in shard.spans(later=True)], pa.list_(pa.int64()))}
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                # Whole anchors share a shard until it is full; each pair of shards of a split anchor stands alone.
                if held and row[:3] != held[-1][:3] and (size > SHARD_BYTES or row[2] > 0 or held[-1][2] > 0):
                    yield answer(held, held[-1][1], held[-1][2])
                    held, size = [], 0
                held.append(row)
                size += len(row[5])
        if held:
            yield answer(held, held[-1][1], held[-1][2])

    return run


def whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The run of UTF-8 bytes without characters that lie in it in part."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text", keep_first: bool = False) -> DataFrame:
    """``docs`` with ``removed`` and ``kept``.

    ``removed`` lists the runs of bytes (start, end) covered by a string of
    ``length`` bytes that starts anywhere else too, in the same text or another;
    ``kept`` is the rest as binary.  Strings are judged on the texts as given, and
    all copies go.  A null text counts as empty; texts shorter than ``length`` stay
    whole.  Other columns stay; columns named like the added ones are replaced.

    With ``keep_first``, one copy of each string stays, so no text is lost: texts
    have an order by their hash, and a string goes only where an earlier text, or an
    earlier place of the same one, holds it too.  Rows with equal texts are then cut
    alike, and characters that a run covers in part stay whole.
    """
    spark = docs.sparkSession
    prepare(spark)
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    texts = docs.select(value.alias("text")).where(F.octet_length("text") >= length).withColumn("id", F.xxhash64("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = Anchors(length)
        for part in (s for b in batches for s in slices(b, "text")):
            found = [find(t.encode()) for t in part.column("text").to_pylist()]
            ids = np.repeat(part.column("id").to_numpy(), list(map(len, found)))
            yield pa.RecordBatch.from_arrays([pa.array(ids), *map(pa.array, np.concatenate(found).T)],
                                             names=["id", "start", "size", "anchor", "whole"])

    found = texts.mapInArrow(anchors, "id long, start long, size long, anchor long, whole long")
    near = Window.partitionBy("anchor").orderBy("whole")
    twice = F.lag("id").over(near).isNotNull() | F.lead("id").over(near).isNotNull()
    places = stored(found.withColumn("twice", twice).where("twice").groupBy("anchor", "whole", "id", "start", "size").agg(
        F.count("*").alias("copies")), "repeated-anchors")

    contexts = places.groupBy("anchor", "whole").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("id", "start", "size")).alias("one"))
    shards = F.ceil(F.count("*").over(Window.partitionBy("anchor")) / SHARD_CONTEXTS).cast("int")
    wanted = contexts.withColumn("shards", shards).groupBy(F.col("one.id").alias("id")).agg(F.collect_list(F.struct(
        "anchor", "whole", "copies", "shards", F.pmod(F.xxhash64("whole"), "shards").cast("int").alias("shard"),
        F.col("one.start").cast("int").alias("start"), F.col("one.size").cast("int").alias("size"))).alias("contexts"))
    cut = bound(F.col("text").cast("binary"), lambda b: F.transform("contexts", lambda c: F.struct(
        c.alias("c"), F.substring(b, c["start"] + 1, c["size"]).alias("bytes"))))
    pieces = texts.dropDuplicates(["id"]).join(wanted, "id").select("id", F.explode(cut).alias("x")).select(
        "id", "x.c.*", "x.bytes", F.explode(F.sequence(F.lit(0), F.col("x.c.shards") - 1)).alias("other"))
    pair = [F.least("shard", "other").alias("first"), F.greatest("shard", "other").alias("second")]
    first_place = ["id", "start"] if keep_first else []
    ordered = pieces.select("anchor", *pair, "shard", "copies", "bytes", "whole", *first_place).repartition(
        "anchor", "first", "second").sortWithinPartitions("anchor", "first", "second")
    covered = ordered.mapInArrow(_repeated_in_shards(length, keep_first), "anchor long, whole long, spans array<long>" + (
        ", first_id long, first_start long, later array<long>" if keep_first else ""))
    here = F.when((F.col("id") == F.col("first_id")) & (F.col("start") == F.col("first_start")), F.col("later")).otherwise(
        F.col("spans")) if keep_first else F.col("spans")

    spans = places.join(covered.where(F.size("spans") > 0), ["anchor", "whole"]).groupBy("id").agg(
        F.flatten(F.collect_list(F.transform(here, lambda s: s + F.col("start")))).alias("__spans"))
    marked = docs.withColumn("__id", F.xxhash64(value)).join(spans.withColumnRenamed("id", "__id"), "__id", "left").drop("__id")

    def cut_out() -> Callable[[list[str], list], list[pa.Array]]:
        def compute(rows: list[str], found: list) -> list[pa.Array]:
            removed, kept = [], []
            for row, flat in zip(rows, found, strict=True):
                data, runs, rest, done = row.encode(), [], [], 0
                for a, b in sorted(zip(flat[::2], flat[1::2], strict=True)) if flat else ():
                    if runs and a <= runs[-1][1]:
                        runs[-1][1] = max(b, runs[-1][1])
                    else:
                        runs.append([a, b])
                if keep_first:
                    runs = [whole_characters(data, a, b) for a, b in runs]
                for a, b in runs:
                    rest.append(data[done:a])
                    done = b
                removed.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join([*rest, data[done:]]))
            return [pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.binary())]

        return compute

    run = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    return append_columns(marked, text, [T.StructField("removed", T.ArrayType(run)), T.StructField("kept", T.BinaryType())],
                          cut_out, beside="__spans")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur twice or more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.octet_length("text").alias("n_bytes"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return remove_repeats(docs).select(
        "doc_id", F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"), size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
