"""Bounded samples of labelled documents for models that are fitted in one process."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: one id in five, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                  text: Column, usable: Column | None = None) -> DataFrame:
    """At most ``per_class`` documents of either label, the same ones at each run: doc_id, text and label.

    ``text`` is what to take of a document.  Rows without an id or label are left
    out, and a document that is labelled several times has its largest label.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    order = F.xxhash64("doc_id")
    picked = known.where("label = 0").orderBy(order, "doc_id").limit(per_class).unionByName(
        known.where("label = 1").orderBy(order, "doc_id").limit(per_class))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "doc_id")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    text: Column, usable: Column | None = None) -> pd.DataFrame:
    """The texts and labels of ``labelled_rows``, each document once."""
    found = labelled_rows(docs, labels, label, per_class, text, usable)
    return found.toPandas().drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
