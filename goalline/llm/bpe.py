"""Byte-pair encoding and decoding with a published vocabulary.

Text is cut at white space into chunks.  Each new chunk is normalised and split
into words, and the words are merged together, many at a time: a row of a
matrix holds the parts of one word, a second matrix the ranks of adjacent
parts.  Each step finds the smallest rank of every row, removes that boundary
and looks up the ranks on both sides again.  Chunks already met in a task come
from a cache of bounded size.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goalline.llm.batches import append_columns, prepare, read_table

#: Chunks a task keeps encoded before it starts afresh.
CACHE_CHUNKS = 1_000_000
#: Words with more parts are merged with a heap, whose cost does not grow with the square of the length.
SHORT_WORD = 64
NO_RANK = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def normalise(text: str) -> str:
    """Composed characters in lower case; each capital sigma on its own, whatever follows it."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def only_letters(text: str) -> bool:
    """Whether a text is letters and stays so when normalised; some letters then gain marks, which are words of their own."""
    return text.isalpha() and (text.isascii() or normalise(text).isalpha())


class Runs:
    """Lists of ids kept end to end in one array; much smaller than Python lists."""

    def __init__(self, flat: np.ndarray, length: np.ndarray):
        self.flat, self.length = flat, length
        self.start = np.cumsum(length) - length

    def take(self, at: np.ndarray) -> Runs:
        """The lists at these positions, in their order."""
        length = self.length[at]
        ends = np.cumsum(length)
        return Runs(self.flat[np.repeat(self.start[at] - ends + length, length)
                              + np.arange(ends[-1] if len(ends) else 0)], length)

    def joined(self, counts: list[int]) -> Runs:
        """Join the first counts[0] lists into one, the next counts[1] into the second, and so on."""
        edges = np.concatenate([[0], np.cumsum(self.length)])[np.cumsum([0, *counts])]
        return Runs(self.flat, np.diff(edges))

    def followed_by(self, other: Runs) -> Runs:
        return Runs(np.concatenate([self.flat, other.flat]), np.concatenate([self.length, other.length]))


class ChunkIds:
    """Token ids of texts, assembled from ids cached for each white-space separated chunk.

    ``encode_new`` gives the ids of a list of chunks as ``Runs``.
    """

    def __init__(self, encode_new: Callable[[list[str]], Runs]):
        self.encode_new = encode_new
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {"": 0}  # between two blanks; it has no ids
        self.ids = Runs(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def _add(self, chunks: list[str]) -> None:
        """Encode chunks that are not cached, sharing the work of equal stems.

        A full stop or comma after letters is always a word of its own, and
        ASCII letters are lower-cased, so such chunks reuse their stem's ids.
        """
        stems: dict[str, int] = {}
        plan: list[int] = []
        counts = []
        for chunk in chunks:
            stem = chunk.lower() if chunk.isascii() else chunk
            if stem[-1] in ".," and only_letters(stem[:-1]):
                plan += stems.setdefault(stem[:-1], len(stems)), stems.setdefault(stem[-1], len(stems))
                counts.append(2)
            else:
                plan.append(stems.setdefault(stem, len(stems)))
                counts.append(1)
        new = self.encode_new(list(stems)).take(np.array(plan)).joined(counts)
        self.index.update(zip(chunks, range(len(self.index), len(self.index) + len(chunks)), strict=True))
        self.ids = self.ids.followed_by(new)

    def __call__(self, texts: list[str]) -> Runs:
        """The ids of each text."""
        if len(self.index) > CACHE_CHUNKS:
            self.clear()
        blank = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ") for t in texts]
        chunks = pc.split_pattern(pa.array(blank, pa.large_string()), " ")
        coded = chunks.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := [c for c in distinct if c not in self.index]:
            self._add(new)
        at = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))
        return self.ids.take(at[coded.indices.to_numpy()]).joined(pc.list_value_length(chunks).to_pylist())


class Vocabulary:
    """Merges, ids and splitting rule of a byte-level BPE file with word ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text_of = {i: s for s, i in [*vocab.items(), *self.special.items()]}
        self.size = max(self.text_of) + 1
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int32)
        self.last = np.array([vocab[s + suffix] for s in symbols], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.word = regex.compile(splits[0].replace(r"\s", r"\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of adjacent parts; NO_RANK where they do not merge (a part below 0 is past the end)."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NO_RANK)

    def merge_equal(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of one length, a row each; returns the parts left in front and their number."""
        result, count = parts.copy(), np.full(len(parts), parts.shape[1])
        rows = np.arange(len(parts))
        ranks = self.rank(parts[:, :-1], parts[:, 1:]) if parts.shape[1] > 1 else np.zeros((len(parts), 0), np.int32)
        while parts.shape[1] > 1 and len(rows):
            best = ranks.argmin(1)
            going = ranks[np.arange(len(rows)), best] < NO_RANK
            stopped = ~going
            result[rows[stopped], :parts.shape[1]] = parts[stopped]
            count[rows[stopped]] = parts.shape[1]
            rows, parts, ranks, best = rows[going], parts[going], ranks[going], best[going]
            if not len(rows):
                return result, count
            each = np.arange(len(rows))
            merged = self.merged[ranks[each, best]]
            width = parts.shape[1] - 1
            columns = np.arange(width)
            parts = np.take_along_axis(parts, columns + (columns > best[:, None]), 1)
            parts[each, best] = merged
            between = np.arange(width - 1)
            ranks = np.take_along_axis(ranks, between + (between >= best[:, None]), 1)
            for near, has in ((best - 1, best > 0), (best, best < width - 1)):
                ranks[each[has], near[has]] = self.rank(parts[each[has], near[has]], parts[each[has], near[has] + 1])
        result[rows, :parts.shape[1]] = parts
        count[rows] = parts.shape[1]
        return result, count

    def merge_long(self, parts: list[int]) -> list[int]:
        """Merge one long word: a linked list of parts and a heap of ranks."""
        known = self.known = getattr(self, "known", None) or dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                if (r := known.get(a * self.size + b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(parts) and (r := known.get(parts[x] * self.size + parts[y])) is not None:
                    heapq.heappush(heap, (r, x, parts[x], parts[y]))
        return [p for p in parts if p >= 0]

    def encode_words(self, words: list[str]) -> Runs:
        """Token ids of normalised words, each without white space."""
        data = [w.encode() for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        flat, length, order = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for n in np.unique(sizes):
            same = np.flatnonzero(sizes == n)
            for rows in np.array_split(same, len(same) * n // 1_000_000 + 1):
                raw = np.frombuffer(b"".join([data[i] for i in rows]), np.uint8).reshape(len(rows), n)
                parts = self.inner[raw]
                parts[:, -1] = self.last[raw[:, -1]]
                if n > SHORT_WORD:
                    merged = [self.merge_long(p) for p in parts.tolist()]
                    flat += [np.array(m, np.int32) for m in merged]
                    count = np.array(list(map(len, merged)))
                else:
                    parts, count = self.merge_equal(parts)
                    flat.append(parts[np.arange(n) < count[:, None]])
                length.append(count)
                order.append(rows)
        place = np.argsort(np.concatenate(order))
        return Runs(np.concatenate(flat), np.concatenate(length)).take(place)

    def encode_chunks(self, chunks: list[str]) -> Runs:
        """Token ids of chunks of text; a special token's own text gives its id."""
        index: dict[str, int] = {s: i for i, s in enumerate(self.special)}
        plan: list[int] = []
        counts = []
        for chunk in chunks:
            if only_letters(chunk):
                plan.append(index.setdefault(normalise(chunk), len(index)))
                counts.append(1)
                continue
            before = len(plan)
            for piece in self.specials.split(chunk) if "<|" in chunk else (chunk,):
                if piece in self.special:
                    plan.append(index[piece])
                elif piece:
                    plan += [index.setdefault(w, len(index)) for w in self.word.findall(normalise(piece))]
            counts.append(len(plan) - before)
        special = Runs(np.array(list(self.special.values()), np.int32), np.ones(len(self.special), np.int64))
        words = self.encode_words(list(index)[len(self.special):])
        return special.followed_by(words).take(np.array(plan, np.int64)).joined(counts)

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's text of each id, a blank between them; ids outside the vocabulary are left out."""
        return " ".join([self.text_of[i] for i in ids if i in self.text_of])


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Text of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, definition: str, text: str = "text", decode: bool = True) -> DataFrame:
    """``docs`` with ``token_ids`` and, unless turned off, ``decoded``: the text that those ids decode to.

    ``token_ids`` is binary, four little-endian bytes an id.  ``definition`` is
    the text of the vocabulary file (a few MB, sent to each task).  A null or
    empty text has no ids and decodes to the empty string; other columns and
    repeated rows stay as they are, and input columns named like the added ones
    are replaced.
    """
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(definition)

    def make() -> Callable[[list[str]], list[pa.Array]]:
        vocabulary = Vocabulary(shared.value)
        chunk_ids = ChunkIds(vocabulary.encode_chunks)

        def compute(texts: list[str]) -> list[pa.Array]:
            ids = chunk_ids(texts)
            parts = np.split(ids.flat.astype("<u4"), ids.start[1:])[:len(texts)]
            packed = pa.array([p.tobytes() for p in parts], pa.binary())
            return [packed, pa.array([vocabulary.decode(p.tolist()) for p in parts], pa.string())] if decode else [packed]

        return compute

    added = [T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return append_columns(docs, text, added if decode else added[:1], make)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode_and_decode(docs, tokenizer_definition("word_bpe_49k.json"))
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
