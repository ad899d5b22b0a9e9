"""Fill-in-the-middle examples from texts kept in seekable compressed frames.

A text is stored as independent zstandard frames with the number of characters
up to the end of each.  Cutting it decompresses only the frames that hold a cut;
all others go into the example as they are, and are read one at a time.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goalline.llm.batches import append_columns, prepare, read_table, stored

#: Characters in a frame.
FRAME_CHARS = 1 << 16
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
FRAMES = T.ArrayType(T.StructType([T.StructField("until", T.LongType()), T.StructField("data", T.BinaryType())]))
_ARROW_FRAMES = pa.list_(pa.struct([("until", pa.int64()), ("data", pa.binary())]))


class FramedText:
    """A text in compressed frames: (characters up to its end, data) each."""

    def __init__(self, frames: list[dict]):
        self.until = [f["until"] for f in frames]
        self.data = [f["data"] for f in frames]

    def __len__(self) -> int:
        return self.until[-1] if self.until else 0

    def start(self, i: int) -> int:
        return self.until[i - 1] if i else 0

    def read(self, codec: Codec, start: int = 0, end: int | None = None) -> Iterator[str]:
        """The text between two places, a frame at a time."""
        end = len(self) if end is None else end
        i = bisect_right(self.until, start)
        while start < end:
            text = codec.text(self.data[i])
            base = self.start(i)
            yield text[start - base:end - base]
            start = self.until[i]
            i += 1

    def pieces(self, codec: Codec, start: int, end: int) -> Iterator[tuple[int, bytes]]:
        """(characters, data) of frames for the text between two places; whole ones are passed on unread."""
        i = bisect_right(self.until, start)
        while start < end:
            base, until = self.start(i), self.until[i]
            if start == base and until <= end:
                yield until - base, self.data[i]
            else:
                part = codec.text(self.data[i])[start - base:end - base]
                yield len(part), codec.data(part)
            start = until
            i += 1

    def find(self, codec: Codec, mark: str, start: int = 0) -> int:
        """Place of the first ``mark`` at or after ``start``, or -1; it may cross frames."""
        tail = ""
        for part in self.read(codec, start):
            seen = tail + part
            if (at := seen.find(mark)) >= 0:
                return start - len(tail) + at
            start += len(part)
            tail = seen[1 - len(mark):]
        return -1


class Codec:
    """Compresses and decompresses frames."""

    def __init__(self) -> None:
        self._pack, self._open = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()

    def data(self, text: str) -> bytes:
        return self._pack.compress(text.encode())

    def text(self, data: bytes) -> str:
        return self._open.decompress(data).decode()

    def frames(self, text: str) -> list[dict]:
        cuts = range(0, len(text), FRAME_CHARS)
        return [{"until": min(i + FRAME_CHARS, len(text)), "data": self.data(text[i:i + FRAME_CHARS])} for i in cuts]


def _joined(pieces: Iterator[tuple[int, bytes]]) -> list[dict]:
    frames, until = [], 0
    for chars, data in pieces:
        until += chars
        frames.append({"until": until, "data": data})
    return frames


def frame_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``frames`` in place of the text, and ``marked``: whether it holds one of the marks.

    A null or empty text has no frames.
    """
    prepare(docs.sparkSession)

    def make() -> Callable[[list[str]], list[pa.Array]]:
        codec = Codec()
        return lambda texts: [pa.array([codec.frames(t) for t in texts], _ARROW_FRAMES),
                              pa.array([any(m in t for m in MARKS) for t in texts], pa.bool_())]

    framed = append_columns(docs, text, [T.StructField("frames", FRAMES), T.StructField("marked", T.BooleanType())], make)
    return framed.drop(text)


def seeds(doc_id: Column, seed: int = 1) -> list[Column]:
    """Four numbers below 2^32 drawn for a document: two cuts, whether it is rearranged, and how."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(framed: DataFrame, percent: int = 90, spm_percent: int = 20, seed: int = 1,
                   doc_id: str = "doc_id") -> DataFrame:
    """Turn framed texts into examples that ask for a text's middle.

    Adds n (characters), form, prefix_chars, middle_chars (null for plain) and
    ``output``, the frames of the example, and drops the texts' own frames.  Two
    cuts are drawn from the document's id and ``seed``.  ``percent`` of the texts are
    rearranged, ``spm_percent`` of those with the suffix first.  Texts that are empty
    or hold a mark stay plain.  Rows with equal ids get equal draws in texts of
    equal length; a missing id draws like an empty one.
    """
    added = [T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
             T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
             T.StructField("output", FRAMES)]
    mine = {f.name for f in added} | {"frames", "marked"}
    kept = [c for c in framed.columns if c.lower() not in mine]
    n = F.coalesce(F.try_element_at("frames.until", F.lit(-1)), F.lit(0))
    h1, h2, h3, h4 = seeds(F.col(f"`{doc_id}`"), seed)
    plain = (n == 0) | F.col("marked") | (h3 % 100 >= percent)
    source = framed.select(*[F.col(f"`{c}`") for c in kept], n.cast("long").alias("n"),
                           F.when(plain, "plain").when(h4 % 100 < spm_percent, "spm").otherwise("psm").alias("form"),
                           F.least(h1 % (n + 1), h2 % (n + 1)).alias("cut"), F.greatest(h1 % (n + 1), h2 % (n + 1)).alias("end"),
                           F.coalesce("frames", F.array().cast(FRAMES)).alias("frames"))
    schema = T.StructType([*source.select(*[F.col(f"`{c}`") for c in kept]).schema.fields, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec()
        marks = {m: (len(m), codec.data(m)) for m in MARKS}
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                own = part.columns[:len(kept)]
                lengths, forms, cuts, ends, frames = (c.to_pylist() for c in part.columns[len(kept):])
                output = []
                for size, form, cut, end, own_frames in zip(lengths, forms, cuts, ends, frames, strict=True):
                    if form == "plain":
                        output.append(own_frames)
                        continue
                    text = FramedText(own_frames)
                    spans = [(PREFIX, 0, cut), (SUFFIX, end, size), (MIDDLE, cut, end)]
                    if form == "spm":
                        spans[:2] = spans[1::-1]
                    output.append(_joined(p for mark, a, b in spans for p in (marks[mark], *text.pieces(codec, a, b))))
                rearranged = [f != "plain" for f in forms]
                yield pa.RecordBatch.from_arrays(
                    [*own, part.columns[len(kept)], part.columns[len(kept) + 1],
                     pa.array([c if r else None for c, r in zip(cuts, rearranged, strict=True)], pa.int64()),
                     pa.array([e - c if r else None for c, e, r in zip(cuts, ends, rearranged, strict=True)], pa.int64()),
                     pa.array(output, _ARROW_FRAMES)], names=[*kept, *(f.name for f in added)])

    return source.mapInArrow(run, schema)


def restored(example: FramedText, form: str, codec: Codec) -> Iterator[str]:
    """The original text of an example, from its marks alone, a frame at a time."""
    if form == "plain":
        yield from example.read(codec)
        return
    second = example.find(codec, SUFFIX if form == "psm" else PREFIX, 3)
    third = example.find(codec, MIDDLE, second + 3)
    prefix, suffix = ((3, second), (second + 3, third)) if form == "psm" else ((second + 3, third), (3, second))
    for start, end in (prefix, (third + 3, len(example)), suffix):
        yield from example.read(codec, start, end)


def example_digests(examples: DataFrame) -> DataFrame:
    """``examples`` with the sha256 of each example and of the text restored from it, in place of the frames."""
    kept = [c for c in examples.columns if c not in ("output", "output_sha256", "restored_sha256")]
    source = examples.select(*[F.col(f"`{c}`") for c in kept], F.col("form").alias("__form"), "output")
    added = [T.StructField("output_sha256", T.StringType()), T.StructField("restored_sha256", T.StringType())]
    schema = T.StructType([*examples.select(*[F.col(f"`{c}`") for c in kept]).schema.fields, *added])

    def digest(parts: Iterator[str]) -> str:
        total = hashlib.sha256()
        for part in parts:
            total.update(part.encode())
        return total.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec()
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                forms, frames = part.columns[-2].to_pylist(), part.columns[-1].to_pylist()
                texts = [FramedText(f) for f in frames]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept)], pa.array([digest(t.read(codec)) for t in texts], pa.string()),
                     pa.array([digest(restored(t, f, codec)) for t, f in zip(texts, forms, strict=True)], pa.string())],
                    names=[*kept, *(f.name for f in added)])

    return source.mapInArrow(run, schema)


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text restored from it."""
    framed = stored(frame_texts(read_table(spark, data_dir, "documents").select("doc_id", "text")), "framed-texts")
    return example_digests(fill_in_middle(framed))
