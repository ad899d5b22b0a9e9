"""Token ids of a corpus in flat binary files with document offsets.

A data set is a folder of pairs of files, in ascending document order:

* ``part-N-*.ids``: token ids end to end, little-endian unsigned integers of 16 bits
  where the vocabulary allows it, else of 32;
* ``part-N-*.docs``: one record a document: its id, whether it has one, and the
  64-bit offset of its first token in the whole data set;
* ``manifest``: a Parquet table that names the parts with their document and
  token counts, the bytes of an id and the number of tokens before each.

Readers map a file into memory where the folder is on a file system that can be
mounted, and read it through its own file system elsewhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from goalline.llm.batches import prepare, read_table, slices
from goalline.llm.bpe import ChunkIds, Runs, tokenizer_definition
from goalline.session import work_dir

DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "<i8"), ("start", "<i8")])
#: Bytes of text a part is meant to hold.
PART_BYTES = 64 << 20


def library_ids(definition: str) -> Callable[[list[str]], Runs]:
    """Ids of chunks as the tokenizers library encodes them, without added special tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(chunks: list[str]) -> Runs:
        found = tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
        words = np.array(found.word_ids, np.int64)
        return Runs(np.array(found.ids, np.int32), np.bincount(words, minlength=len(chunks)))

    return encode


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder else folder.replace("file:/", "/", 1))


def write_tokens(docs: DataFrame, folder: str, definition: str, end_id: int,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the token ids of all texts to ``folder`` and return the manifest.

    Each document ends with ``end_id``; a null or empty text has that id alone.
    Rows without a document id come first; rows that share one stay apart, next
    to each other.  Each task writes a file of its own name and the manifest
    names the file of the task that succeeded, so a lost or repeated task does
    no harm.  Only the manifest, a row a part, gives the parts their first offset.
    """
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(definition)
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                         F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    largest = max([end_id, *Tokenizer.from_str(definition).get_vocab().values()])
    width = 2 if largest < 1 << 16 else 4
    parts = max(size // PART_BYTES + 1, spark.sparkContext.defaultParallelism)
    ordered = source.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_ids, tokens, documents, least = ChunkIds(library_ids(shared.value)), 0, 0, None
        store, root = _file_system(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{uuid.uuid4().hex}"
        with store.open_output_stream(f"{root}/{name}.ids") as ids_file, \
                store.open_output_stream(f"{root}/{name}.docs") as docs_file:
            for batch in (s for b in batches for s in slices(b, "text")):
                ids = chunk_ids(batch.column("text").to_pylist())
                ends = np.cumsum(ids.length)
                ids_file.write(np.insert(ids.flat, ends, end_id).astype(f"<u{width}").tobytes())
                rows = np.zeros(batch.num_rows, DOCUMENT)
                rows["has_id"] = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
                rows["doc_id"] = batch.column("doc_id").fill_null(0).to_numpy()
                rows["start"] = tokens + ids.start + np.arange(batch.num_rows)
                docs_file.write(rows.tobytes())
                if not documents:
                    least = batch.column("doc_id")[0].as_py()
                tokens += int(ids.length.sum()) + batch.num_rows
                documents += batch.num_rows
        if documents:
            yield pa.RecordBatch.from_pydict({"part": [name], "least": pa.array([least], pa.int64()),
                                              "documents": [documents], "tokens": [tokens], "width": pa.array([width], pa.int32())})

    written = ordered.mapInArrow(write, "part string, least long, documents long, tokens long, width int")
    written.write.parquet(f"{folder}/parts")
    before = Window.orderBy(F.col("least").asc_nulls_first(), "part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.parquet(f"{folder}/parts").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a data set: doc_id, start, n_tokens and token_ids.

    ``start`` counts the tokens of all documents before it.  ``token_ids`` is binary,
    four little-endian bytes an id whatever the files hold.
    """
    prepare(spark)
    manifest = spark.read.parquet(f"{folder}/manifest")
    tasks = max(spark.sparkContext.defaultParallelism, manifest.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        opened = store.open_input_file
        if isinstance(store, fs.LocalFileSystem):
            opened = pa.memory_map
        for part in (row for batch in batches for row in batch.to_pylist()):
            with opened(f"{root}/{part['part']}.docs") as docs_file, opened(f"{root}/{part['part']}.ids") as ids_file:
                docs = np.frombuffer(docs_file.read(), DOCUMENT)
                edges = np.append(docs["start"], part["tokens"])
                for rows in np.array_split(np.arange(len(docs)), part["tokens"] // (1 << 20) + 1):
                    if not len(rows):
                        continue
                    first, end = edges[rows[0]], edges[rows[-1] + 1]
                    ids_file.seek(int(first) * part["width"])
                    data = ids_file.read(int(end - first) * part["width"])
                    cuts = ((edges[rows[0]:rows[-1] + 2] - first) * 4).tolist()
                    data = memoryview(np.frombuffer(data, f"<u{part['width']}").astype("<u4").tobytes())
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(docs["doc_id"][rows], mask=docs["has_id"][rows] == 0),
                        "start": part["base"] + docs["start"][rows],
                        "n_tokens": np.diff(edges[rows[0]:rows[-1] + 2]),
                        "token_ids": pa.array([bytes(data[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())})

    return manifest.repartition(tasks, "part").mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_ids binary")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens of every document to files and read back each one's place, length and checksum."""
    folder = work_dir(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_tokens(docs, folder, tokenizer_definition("word_bpe_49k.json"), end_id=2)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
