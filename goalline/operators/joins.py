"""Joins of the betting model: interval, as-of, lookup and table joins.

The small side of each join (goals, score events, fixtures) is a written table,
so Spark knows its size in bytes and broadcasts it below
``spark.sql.autoBroadcastJoinThreshold``.  Beyond that the join shuffles on keys
that spread a hot match over many tasks (time buckets for interval joins) or
relies on adaptive skew splitting (as-of, lookup).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalline.session import landed


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  left_time: str, right_time: str, lower: int, upper: int) -> DataFrame:
    """Inner join on ``keys`` where ``lower <= right_time - left_time <= upper``.

    Both sides carry a time bucket of width ``upper - lower``; each right row
    is copied into the (at most two) buckets its partners can fall in, so the
    join is an equi-join on (keys, bucket).  Shuffled, a hot key spreads over
    its buckets instead of landing on one task.  ``right`` is the smaller
    side.  Key columns appear once in the result.
    """
    width = max(int(upper) - int(lower), 1)
    lt, rt = F.col(left_time), F.col(right_time)
    l = left.withColumn("_bucket", F.floor(lt / F.lit(width)))
    lo = F.floor((rt - F.lit(upper)) / F.lit(width))
    hi = F.floor((rt - F.lit(lower)) / F.lit(width))
    r = right.withColumn("_bucket", F.explode(F.sequence(lo, hi)))
    r = landed(r, "interval-join")
    delta = F.col(right_time) - F.col(left_time)
    joined = l.join(r, on=[*keys, "_bucket"], how="inner")
    return joined.where((delta >= F.lit(lower)) & (delta <= F.lit(upper))).drop("_bucket")


def asof_join(left: DataFrame, events: DataFrame, key: str, left_time: str,
              event_time: str, tiebreak: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Left join each left row to the event of its key current at its time.

    The current event has the greatest time at or before ``left_time``; on
    equal times the greater ``tiebreak`` wins.  Each event is turned into the
    interval until the next one of its key, so the join is an equi-join on
    the key plus a range test and later events never touch earlier rows.
    Left rows with no current event keep nulls in ``value_cols``.
    """
    w = Window.partitionBy(key).orderBy(event_time, *tiebreak)
    ev = events.select(
        F.col(key).alias("_ev_key"), F.col(event_time).alias("_ev_from"),
        F.lead(event_time).over(w).alias("_ev_until"),
        *[F.col(c).alias(f"_ev_{c}") for c in value_cols])
    ev = ev.where(F.col("_ev_until").isNull() | (F.col("_ev_until") > F.col("_ev_from")))
    ev = landed(ev, "asof-events")
    t = F.col(left_time)
    cond = ((left[key] == ev["_ev_key"]) & (ev["_ev_from"] <= t)
            & (ev["_ev_until"].isNull() | (t < ev["_ev_until"])))
    joined = left.join(ev, on=cond, how="left")
    return joined.select(*left.columns, *[F.col(f"_ev_{c}").alias(c) for c in value_cols])


def lookup_join(left: DataFrame, table: DataFrame, key: str | list[str], how: str = "left") -> DataFrame:
    """Enrich ``left`` from a table with one row per ``key``, a column or several.

    A small table is broadcast, so the large side is never shuffled; a larger
    one is shuffle-joined with adaptive skew splitting.
    """
    return left.join(landed(table, "lookup"), on=key, how=how)
