"""Prepare a text corpus for model training in five stages.

Each stage takes the documents that the one before it left and returns
documents again; the last adds token ids.  ``run`` writes every stage's result
to the shared checkpoint folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm import bpe, mixing, ngram_join, quality_classifier, suffix_arrays
from goalline.llm.batches import read_table, stored

#: Documents that score lower are rejected.
LEAST_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts; it learns from the folder's labels."""
    net = quality_classifier.train_on(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_classifier.score_quality(docs, net, name="__quality")
    return scored.where(F.col("__quality") >= LEAST_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares four fifths of its five-word shingles.

    Different texts under one id count as documents of their own; of rows with
    equal id and text, one stays.  Rows without an id all stay.
    """
    keyed = docs.where("doc_id is not null").withColumn("__key", F.xxhash64("doc_id", "text"))
    groups = ngram_join.ngram_components(keyed, n=5, same=8, of=10, doc_id="__key").select(
        F.col("doc_id").alias("__key"), "component_id").distinct()
    first = keyed.select("__key", "doc_id").join(groups, "__key").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "__key")).alias("first")).select("first.__key")
    kept = keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")
    return kept.unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with one copy of each passage of 200 bytes that occurs twice or more; those left empty go.

    What goes from one document stays in another, or elsewhere in the same one.
    Texts that were null or blank before stay.
    """
    cut = suffix_arrays.remove_repeats(docs, keep_first=True)
    text = F.when(F.size("removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    left = cut.withColumn("__rest", text).where((F.size("removed") == 0) | F.col("__rest").rlike(r"\S"))
    return left.withColumns({"text": F.col("__rest"), "n_chars": F.when(
        F.size("removed") > 0, F.length("__rest").cast("long")).otherwise(F.col("n_chars"))}).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mixed to the target weights; one that is read in two epochs comes twice."""
    return mixing.mix(docs, mixing.document_levels(), mixing.DOCUMENT_WEIGHTS).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, four little-endian bytes each."""
    return bpe.encode_and_decode(docs, bpe.tokenizer_definition("word_bpe_49k.json"), decode=False)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing to target weights", mix_sources),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
