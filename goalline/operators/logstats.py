"""Health of landed logs: copies, resends, delays and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalline.functions.columns import utc_date


def log_health(classified: DataFrame) -> DataFrame:
    """Per topic and partition: rows, records, copies, null values, invalid
    values, null keys, offset range and log-time range.

    ``classified`` has the envelope plus a ``reason`` per row (null when the
    value decodes; 'null_value' or 'delete' for a null value).  Rows are first
    reduced to one per record on narrow columns, then per partition.
    """
    per_record = classified.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first(F.col("value").isNull()).alias("_null_value"),
        F.first(F.col("value").isNotNull() & F.col("reason").isNotNull()).alias("_invalid"),
        F.first(F.col("key").isNull()).alias("_null_key"),
        F.min("log_time").alias("_t"))
    return per_record.groupBy("topic", "partition").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("copies"),
        F.count(F.when(F.col("_null_value"), 1)).alias("null_values"),
        F.count(F.when(F.col("_invalid"), 1)).alias("invalid"),
        F.count(F.when(F.col("_null_key"), 1)).alias("null_keys"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("_t").alias("first_time"), F.max("_t").alias("last_time"))


def producer_resends(records: DataFrame) -> DataFrame:
    """Later copies of a (key, value) sent more than once, each pointing at
    the first copy in (partition, offset) order.

    Only non-empty values count; null keys compare equal.  The first copy of
    each group is found by an aggregate, combined map-side, so even a value
    resent a huge number of times costs one partial row per task; only
    groups seen more than once are joined back to their records.  Dump
    copies of a record are removed last, on the record identity.
    """
    r = records.where(F.col("value").isNotNull() & (F.octet_length("value") > 0)) \
        .select("key", "value", "partition", "offset")
    groups = (r.groupBy("key", "value")
              .agg(F.min(F.struct("partition", "offset")).alias("f"),
                   F.max(F.struct("partition", "offset")).alias("l"))
              .where(F.col("f") != F.col("l"))
              .select(F.col("key").alias("g_key"), F.col("value").alias("g_value"), "f"))
    cond = r["key"].eqNullSafe(groups["g_key"]) & (r["value"] == groups["g_value"])
    later = (r.join(groups, cond, "inner")
             .where((F.col("partition") != F.col("f.partition"))
                    | (F.col("offset") != F.col("f.offset"))))
    return (later.select("partition", "offset",
                         F.col("f.partition").alias("first_partition"),
                         F.col("f.offset").alias("first_offset"))
            .dropDuplicates(["partition", "offset"]))


def delivery_delays(bets: DataFrame) -> DataFrame:
    """Per bet: payload event time, log time and the delay between them in ms."""
    return bets.select(
        "partition", "offset", F.timestamp_millis("timestamp").alias("event_time"),
        "log_time",
        (F.unix_millis("log_time") - F.col("timestamp")).alias("delay_ms"))


def late_report(delays: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per partition and UTC day of log time: bets, late bets, bets whose
    sender clock ran ahead, and the largest delay."""
    return delays.groupBy("partition", utc_date("log_time").alias("log_date")).agg(
        F.count(F.lit(1)).alias("bets"),
        F.count(F.when(F.col("delay_ms") > late_ms, 1)).alias("late_bets"),
        F.count(F.when(F.col("delay_ms") < 0, 1)).alias("ahead_bets"),
        F.max("delay_ms").alias("max_delay_ms"))
