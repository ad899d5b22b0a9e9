"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All are mergeable sketches that Spark builds per task and merges after the
shuffle (HyperLogLog++ and Greenwald-Khanna), so a hot key costs one small
sketch per task instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.  1% keeps a
# result within 5% (five deviations) for every key; small counts are
# near-exact by linear counting.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, key: str, col: str, out: str,
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact row count and approximate distinct ``col`` values per ``key``."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("bets"),
        F.approx_count_distinct(col, rsd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, key: str, col: str, qs: dict[str, float],
                     count_name: str = "bets",
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quantiles of ``col`` per ``key``; each
    result is a value of the group."""
    probs = list(qs.values())
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(col, probs, accuracy).alias("_q"))
    return agg.select(key, count_name,
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(qs)])


def heavy_hitters(df: DataFrame, key: str, share: float, slack: float = 0.1,
                  out: str = "approx_bets") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Counts come from a map-side combined group-by, so they are exact and
    only one partial row per key and task is shuffled.  The cut-off sits
    ``slack`` (relative) below ``share``, so every key at ``share`` or above
    is reported and none far below it.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    total = df.count()
    return counts.where(F.col(out) >= F.lit(total * share * (1.0 - slack))).select(key, out)
