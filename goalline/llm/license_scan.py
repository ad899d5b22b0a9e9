"""License notices in texts, found by diagonal voting.

Every run of three words of every text is hashed and joined to the places where
the license templates have it.  A text that quotes a template has its matches on
one diagonal (place in the text less place in the template); a word added or left
out moves the rest to a neighbouring one.  Matches are counted by diagonal, close
diagonals are merged, and the span they cover is checked against the template.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goalline.llm.batches import append_columns, prepare, read_table

#: Words in a run.  No template may be shorter.
RUN = 3
#: Phrases that name a license by themselves; each place that has one counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening sentences of well-known license notices, which may be quoted with small changes.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
    "compliance with the License": "apache-2",
    "GNU General Public License, version 2": "gpl-2",
    "GNU General Public License, version 3": "gpl-3",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 3 of the License": "gpl-3",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC BY-SA": "cc-by-sa",
}
#: The runs of all templates are sent to every task, so there may be no more of them.
MOST_TEMPLATE_RUNS = 1_000_000
#: Words whose codes a task keeps before it starts afresh.
MOST_KEPT_WORDS = 1_000_000
#: Letters in lower case, digits and bytes beyond ASCII as they are, all others a blank.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: An odd factor that spreads the codes of successive words.
STEP = np.uint64(0x9E3779B97F4A7C15)


class WordCodes(dict):
    """A 64-bit code for each word, kept for words already met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MOST_KEPT_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


def license_words(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(WORD_BYTES).split()


def run_hashes(words: list[bytes], codes: WordCodes) -> np.ndarray:
    """A hash of each run of ``RUN`` words, rolled over the codes of the words."""
    code = np.array([codes[w] for w in words], np.uint64)
    n = max(len(code) - RUN + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for i in range(RUN):
        rolled = rolled * STEP + code[i:i + n]
    return rolled.view(np.int64)


def _template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row for each run of each template: its hash and place."""
    rows = []
    templates = [*((t, label, True) for t, label in phrases.items()), *((t, label, False) for t, label in notices.items())]
    for i, (text, label, exact) in enumerate(templates):
        words = license_words(text)
        if len(words) < RUN:
            raise ValueError(f"template of fewer than {RUN} words: {text}")
        rows += [(i, label, exact, len(words), at, h) for at, h in enumerate(run_hashes(words, WordCodes()).tolist())]
    if len(rows) > MOST_TEMPLATE_RUNS:
        raise ValueError("the license templates are too long to send to every task")
    return spark.createDataFrame(rows, "template int, label string, exact boolean, length int, at int, hash long")


def _per_text(docs: DataFrame, text: str, doc_id: str, name: str, kind: T.DataType, arrow: pa.DataType,
              value: Callable[[list[bytes], WordCodes], object]) -> DataFrame:
    """doc_id, text_hash and one column computed from the words of each text."""
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def make() -> Callable[[list[str]], list[pa.Array]]:
        codes = WordCodes()
        return lambda texts: [pa.array([value(license_words(t), codes) for t in texts], arrow)]

    return append_columns(source, "text", [T.StructField(name, kind)], make).select("doc_id", "text_hash", name)


def license_spans(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  drift: int = 3, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """A row per span of a text that shares words with a template.

    Columns: doc_id, text_hash, label, exact (of a phrase), first_word and
    n_words of the span, and ``share``, how much of the template's words it
    has.  Diagonals up to ``drift`` words apart make one span of a notice; phrases
    must match word for word.  Texts that are null, empty or of under three words
    have none.  Rows with equal id and text give their spans once each.
    """
    prepare(docs.sparkSession)
    templates = _template_runs(docs.sparkSession, PHRASES if phrases is None else phrases,
                               NOTICES if notices is None else notices)
    hashed = _per_text(docs, text, doc_id, "runs", T.ArrayType(T.LongType()), pa.list_(pa.int64()), run_hashes)
    met = hashed.select("doc_id", "text_hash", F.posexplode("runs").alias("place", "hash")).join(
        F.broadcast(templates), "hash")
    name = ["doc_id", "text_hash", "template", "label", "exact", "length"]
    votes = met.withColumn("diagonal", F.col("place") - F.col("at")).groupBy(*name, "diagonal").agg(
        F.collect_set("at").alias("at"))
    nearest = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(nearest)
    opens = F.when(step.isNull() | F.col("exact") | (step > drift), 1).otherwise(0)
    merged = votes.withColumn("opens", opens).withColumn("span", F.sum("opens").over(nearest)).groupBy(*name, "span").agg(
        F.min(F.col("diagonal") + F.array_min("at")).alias("first_word"),
        F.max(F.col("diagonal") + F.array_max("at") + RUN).alias("end"),
        F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("at", lambda a: F.sequence(a, a + RUN - 1)))))
    return merged.select("doc_id", "text_hash", "label", "exact", F.col("first_word").cast("long").alias("first_word"),
                         (F.col("end") - F.col("first_word")).cast("long").alias("n_words"),
                         (covered / F.greatest("length", F.col("end") - F.col("first_word"))).alias("share"))


def scan_licenses(docs: DataFrame, least_share: float = 0.9, text: str = "text", doc_id: str = "doc_id",
                  **options) -> DataFrame:
    """A row per document: its words, the places of license phrases, and the licenses it names.

    Columns: doc_id, n_words, n_base (places of phrases), first_word and last_word
    (the first and last of them, null without any), base_labels (from phrases),
    labels (also from notices that a span matches by ``least_share`` of its
    words) and score, the largest share of a template found.  Labels are
    sorted and joined by commas, empty if there are none.  Null texts count as
    empty, and repeated rows each get their row.  ``options`` go to
    :func:`license_spans`.
    """
    spans = license_spans(docs, text=text, doc_id=doc_id, **options)
    phrase = F.col("exact") & (F.col("share") == 1)
    named = phrase | (~F.col("exact") & (F.col("share") >= least_share))
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    found = spans.groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).alias("last_word"), joined(phrase).alias("base_labels"),
        joined(named).alias("labels"), F.max("share").alias("score"))
    counted = _per_text(docs, text, doc_id, "n_words", T.LongType(), pa.int64(), lambda words, codes: len(words))
    same = counted["doc_id"].eqNullSafe(found["__id"]) & (counted["text_hash"] == found["__hash"])
    return counted.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
