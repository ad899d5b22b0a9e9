"""Event-time windows: tumbling, hopping, sessions, lateness and hourly ticks.

Window aggregates group by (key, window), which Spark combines map-side, so
a hot match costs one partial row per task and window.  Stream time needs an
order over the whole log; it uses the ordered scans of
:mod:`goalline.operators.ordered`, in minute blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalline.operators.ordered import blocked_scan, minute_block

HOUR_MS = 3_600_000


def event_time(ms: str = "timestamp"):
    return F.timestamp_millis(F.col(ms))


def clock(source: str) -> Column:
    """The time of a bet by its payload ('payload'), by the log ('log'), or the moment it is handled ('wall')."""
    return {"payload": event_time, "log": lambda: F.col("log_time"), "wall": F.current_timestamp}[source]()


def window_totals(bets: DataFrame, size: str, slide: str | None = None,
                  key: str = "match", time_source: str = "payload") -> DataFrame:
    """Bets and stake per key in fixed (``slide`` None) or hopping windows of
    a clock (see :func:`clock`); bounds are [start, end)."""
    t = clock(time_source)
    w = F.window(t, size, slide) if slide else F.window(t, size)
    return (bets.groupBy(key, w.alias("w"))
            .agg(F.count(F.lit(1)).alias("bets"), F.sum("amount").alias("stake"))
            .select(key, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "bets", "stake"))


def sessions(bets: DataFrame, gap_ms: int, key: str = "bettor") -> DataFrame:
    """Bursts of activity per key: consecutive bets at most ``gap_ms`` apart
    share a session.  Columns: key, session_start, session_end, bets, stake.

    One session-window aggregate.  With the session's local merging of
    windows turned on, a busy bettor's bets are merged before they are exchanged.
    """
    gap = F.expr(f"INTERVAL {gap_ms} MILLISECONDS")
    w = F.session_window(event_time(), f"{gap_ms} milliseconds")
    return (bets.groupBy(key, w.alias("w"))
            .agg(F.count(F.lit(1)).alias("bets"), F.sum("amount").alias("stake"))
            .select(key, F.col("w.start").alias("session_start"),
                    (F.col("w.end") - gap).alias("session_end"), "bets", "stake"))


def with_stream_time(bets: DataFrame) -> DataFrame:
    """Add ``stream_time``: the greatest payload time of all bets before this
    one in arrival order (log_time, partition, offset); null for the first.

    A global running maximum, over minute blocks of log time.
    """
    b = bets.withColumn("_minute", minute_block("log_time"))
    b = blocked_scan(b, [], ["_minute"], ["log_time", "partition", "offset"],
                     F.col("timestamp"), "max", "stream_time", inclusive=False)
    return b.drop("_minute")


def retained_window_totals(bets: DataFrame, size_ms: int, retention_ms: int,
                           key: str = "match") -> DataFrame:
    """Tumbling stake windows that accept a late bet while its window end plus
    ``retention_ms`` is after the stream time at that bet, and count the
    bets dropped."""
    b = with_stream_time(bets)
    start = F.floor(F.col("timestamp") / F.lit(size_ms)) * F.lit(size_ms)
    b = b.withColumn("_start", start)
    dropped = (F.col("stream_time").isNotNull()
               & (F.col("_start") + F.lit(size_ms) + F.lit(retention_ms)
                  <= F.col("stream_time")))
    agg = b.groupBy(key, "_start").agg(
        F.count(F.when(~dropped, F.lit(1))).alias("bets"),
        F.coalesce(F.sum(F.when(~dropped, F.col("amount"))), F.lit(0)).cast("bigint").alias("stake"),
        F.count(F.when(dropped, F.lit(1))).alias("dropped"))
    return agg.select(key, F.timestamp_millis("_start").alias("window_start"),
                      F.timestamp_millis(F.col("_start") + F.lit(size_ms)).alias("window_end"),
                      "bets", "stake", "dropped")


def hourly_ticks(bets: DataFrame, key: str = "match", tick_ms: int = HOUR_MS) -> DataFrame:
    """Stake so far per key at every whole tick of payload time, as an
    event-time timer re-armed after each firing would report it.

    Ticks run from the first tick after a key's first bet to the first tick
    after its last; a bet counts at every tick strictly after it.  Bets are
    reduced to one row per key and tick before the dense tick range is
    generated, so the work per key is its number of ticks, not its bets.
    """
    b = bets.where(F.col("timestamp") > 0)
    nxt = (F.floor(F.col("timestamp") / F.lit(tick_ms)) + 1) * F.lit(tick_ms)
    per_tick = b.groupBy(key, nxt.alias("tick_ms")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    span = per_tick.groupBy(key).agg(F.min("tick_ms").alias("lo"), F.max("tick_ms").alias("hi"))
    ticks = span.select(key, F.explode(F.sequence("lo", "hi", F.lit(tick_ms).cast("bigint")))
                        .alias("tick_ms"))
    dense = ticks.join(per_tick, on=[key, "tick_ms"], how="left")
    w = Window.partitionBy(key).orderBy("tick_ms").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select(
        key, F.timestamp_millis("tick_ms").alias("tick"),
        F.sum(F.coalesce("n", F.lit(0))).over(w).cast("bigint").alias("bets_so_far"),
        F.sum(F.coalesce("s", F.lit(0))).over(w).cast("bigint").alias("stake_so_far"))
