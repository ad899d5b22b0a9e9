"""Helpers to run Arrow code over tables with texts of very uneven length."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goalline.session import checkpoint_root, ship_package, work_dir

#: Bytes of text handled at once inside a task; a longer single text makes a slice of its own.
SLICE_BYTES = 4 << 20
#: Spark setting that removes a query's shuffle files as soon as it ends, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs no recomputation of earlier steps,
    and the shuffle files behind the rows are removed once they are written.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def prepare(spark: SparkSession) -> None:
    """Check the shared folder and make this package importable in Python workers."""
    checkpoint_root(spark)
    ship_package(spark)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes together."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(group)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def append_columns(df: DataFrame, text: str, added: list[T.StructField],
                   make: Callable[[], Callable[..., list[pa.Array]]], beside: str | None = None) -> DataFrame:
    """``df`` with columns computed from the texts of one column, one row per row.

    ``make`` runs once in each task and gives the function from a list of texts
    (null reads as empty) to the added columns.  With ``beside``, it also gets that
    column's values, and the column itself is dropped.  An input column that has the
    name of an added one is replaced by it.
    """
    names = {f.name.lower() for f in added} | {beside}
    kept = [c for c in df.columns if c.lower() not in names]
    schema = T.StructType([*df.select(*[F.col(f"`{c}`") for c in kept]).schema.fields, *added])
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("__text"),
                       *([F.col(beside).alias("__beside")] if beside else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, "__text"):
                columns = compute(*[c.to_pylist() for c in part.columns[len(kept):]])
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *columns], names=[*kept, *(f.name for f in added)])

    return source.mapInArrow(run, schema)
