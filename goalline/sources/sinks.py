"""Writing results: tables, keyed log folders and encoded totals."""

from __future__ import annotations

import re

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.functions.columns import bet_key, bytes_to_long, long_to_bytes
from goalline.sources.logs import InvalidRecordError

_BAD_RECORD = re.compile(r"invalid record at partition (-?\d+) offset (-?\d+) \((\w+)\)")


def raise_if_invalid_record(exc: Exception) -> None:
    """Re-raise a failure caused by a fail-fast decoder as InvalidRecordError."""
    m = _BAD_RECORD.search(str(exc))
    if m:
        raise InvalidRecordError(
            f"invalid record at partition {m.group(1)} offset {m.group(2)} "
            f"({m.group(3)})") from exc


def write_table(spark: SparkSession, df: DataFrame, path: str,
                fail_fast: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (replacing it) and read it back.

    Reading the written table back cuts the lineage, so later steps never
    recompute the job.  With ``fail_fast`` a fail-fast decoder's error is
    reported as :class:`InvalidRecordError`; the write commits nothing.
    """
    try:
        df.write.mode("overwrite").parquet(path)
    except PySparkException as exc:
        if fail_fast:
            raise_if_invalid_record(exc)
        raise
    return spark.read.parquet(path)


def write_log_folder(spark: SparkSession, records: DataFrame, topic: str,
                     path: str, in_place: bool = False) -> DataFrame:
    """Write records as a keyed log folder split by partition.

    ``records`` has key, value, partition, offset, and optionally timestamp
    (or log_time) and other columns kept beside the envelope.  Ranges of
    offsets are written by tasks of their own, so a large partition has several
    files, each sorted by offset.  With ``in_place``, records that lie in such
    ranges already are written where they are.
    """
    ts = "timestamp" if "timestamp" in records.columns else "log_time"
    extra = [c for c in records.columns
             if c not in ("key", "value", "partition", "offset", "timestamp", "log_time")]
    out = records.select("key", "value", F.lit(topic).alias("topic"), "partition", "offset",
                         F.col(ts).cast("timestamp").alias("timestamp"), *extra)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = out if in_place else out.repartitionByRange(tasks, "partition", "offset")
    (ranged.sortWithinPartitions("partition", "offset")
     .write.mode("overwrite").partitionBy("partition").parquet(path))
    return spark.read.parquet(path)


def _utf8(c):
    return F.encode(c, "UTF-8")


def bet_records(bets: DataFrame) -> DataFrame:
    """Bets as log records: key ``match:outcome``, JSON value with all six
    fields (none omitted), in the source partition at the source offset."""
    value = F.to_json(F.struct("bettor", "match", "outcome", "amount", "odds", "timestamp"),
                      {"ignoreNullFields": "false"})
    return bets.select(_utf8(bet_key()).alias("key"), _utf8(value).alias("value"),
                       "partition", "offset", "log_time",
                       F.col("partition").alias("source_partition"),
                       F.col("offset").alias("source_offset"))


def score_records(scores: DataFrame) -> DataFrame:
    """Scores as log records: key = match, value = nested JSON score."""
    value = F.to_json(F.struct(F.col("match").alias("event"),
                               F.struct("home", "away").alias("score"), "timestamp"),
                      {"ignoreNullFields": "false"})
    return scores.select(_utf8("match").alias("key"), _utf8(value).alias("value"),
                         "partition", "offset", "log_time",
                         F.col("partition").alias("source_partition"),
                         F.col("offset").alias("source_offset"))


def fraud_records(frauds: DataFrame, keyed_by: str = "bettor") -> DataFrame:
    """Suspicious bets as alerts: JSON value of the bet and lag, keyed by the
    bettor or (``keyed_by="bet"``) by match:outcome."""
    value = F.to_json(F.struct("bettor", "match", "outcome", "amount", "odds", "lag"),
                      {"ignoreNullFields": "false"})
    key = F.col("bettor") if keyed_by == "bettor" else bet_key()
    return frauds.select(_utf8(key).alias("key"), _utf8(value).alias("value"))


def total_records(totals: DataFrame, key: str, form: str = "binary") -> DataFrame:
    """Keyed totals as table-topic records; the value is 8 big-endian bytes
    (``binary``) or decimal text (``json``)."""
    if form == "binary":
        value = long_to_bytes("total")
    elif form == "json":
        value = _utf8(F.col("total").cast("string"))
    else:
        raise ValueError(f"unknown form {form!r}")
    return totals.select(_utf8(key).alias("key"), value.alias("value"))


def decode_totals(records: DataFrame, form: str) -> DataFrame:
    """Table-topic records back to (name, form, total)."""
    if form == "binary":
        total = bytes_to_long("value")
    elif form == "json":
        total = F.col("value").cast("string").cast("bigint")
    else:
        raise ValueError(f"unknown form {form!r}")
    return records.select(F.col("key").cast("string").alias("name"),
                          F.lit(form).alias("form"), total.alias("total"))
