"""Ordered scans (running sums, running maxima, positions) that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task; when one key holds a third of all rows that task does a third of
the work.  These scans split each key's rows into *blocks*, ranges of the
order that are cheap to compute per row (an offset range, a minute of log
time), and run in three distributed steps:

1. aggregate each block (map-side combined, so a hot key costs little);
2. prefix-aggregate the small per-block table per key;
3. scan rows within their block, after the prefix of earlier blocks.

The input is written once and read by steps 1 and 3.  Blocks must be monotone
in the order: a row in an earlier block must come earlier in the order.
Results are exact whatever the block size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalline.session import landed


def blocked_scan(df: DataFrame, keys: Sequence[str], blocks: Sequence[str],
                 order: Sequence[str], value: Column, how: str, out: str,
                 inclusive: bool = True) -> DataFrame:
    """Add ``out``: the ``how`` ('sum' or 'max') of ``value`` over the rows of
    the same ``keys`` up to this row in ``order`` (this row included when
    ``inclusive``).  A sum over no rows is 0; a max over no rows is null.
    """
    return _scan(landed(df.withColumn("_v", value), "ordered-scan"), df.columns, keys, blocks,
                 order, how, out, inclusive)


def _scan(src: DataFrame, columns: Sequence[str], keys: Sequence[str], blocks: Sequence[str],
          order: Sequence[str], how: str, out: str, inclusive: bool = True) -> DataFrame:
    agg = {"sum": F.sum, "max": F.max}[how]
    keys, blocks, order = list(keys), list(blocks), list(order)
    per_block = src.groupBy(*keys, *blocks).agg(agg("_v").alias("_blk"))
    before = Window.partitionBy(*keys).orderBy(*blocks).rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = per_block.select(*keys, *blocks, agg("_blk").over(before).alias("_v")).where("_v is not null")
    # What earlier blocks hold comes first in each block as a row of its own, so the
    # rows are exchanged once and never joined.
    rows = src.withColumn("_row", F.lit(True)).unionByName(
        earlier.withColumn("_row", F.lit(False)), allowMissingColumns=True)
    within = Window.partitionBy(*keys, *blocks).orderBy("_row", *order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    result = agg("_v").over(within)
    if how == "sum":
        result = F.coalesce(result, F.lit(0))
    return rows.withColumn(out, result).where("_row").select(*columns, out)


def offset_block_width(df: DataFrame, offset: str = "offset",
                       rows_per_block: int = 1_000_000) -> int:
    """Offset-range width giving about ``rows_per_block`` rows per block.

    One small aggregate (min, max, count) sized from the data; the scan stays
    exact for any width.
    """
    lo, hi, n = df.agg(F.min(offset), F.max(offset), F.count(F.lit(1))).first()
    if n == 0 or lo is None:
        return 1
    span = int(hi) - int(lo) + 1
    return max(1, span * rows_per_block // max(int(n), 1))


def running_sum(df: DataFrame, keys: Sequence[str], value: Column, out: str,
                order: Sequence[str] = ("partition", "offset"),
                rows_per_block: int = 1_000_000) -> DataFrame:
    """Running total per key in (partition, offset) order, scanned in offset
    blocks of about ``rows_per_block`` rows; any size gives the same result."""
    src = landed(df, "running-sum")
    width = offset_block_width(src, order[-1], rows_per_block)
    blocked = src.withColumn("_blk_no", F.floor(F.col(order[-1]) / F.lit(width)))
    return _scan(blocked.withColumn("_v", value), df.columns, keys, [*order[:-1], "_blk_no"],
                 order, "sum", out)


def minute_block(ts: str) -> Column:
    """Minute of a timestamp, a block that is monotone in time."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(60_000_000))


def time_span(df: DataFrame, ts: str, spans: int, name: str) -> Column:
    """Number of the span of time that timestamp ``name`` lies in, of about ``spans`` spans of equal length.

    They cover all but the outermost hundredths of ``df``'s times ``ts``, which
    join the first and last span, so stray times do not empty the others.
    """
    edges = df.select(F.unix_micros(ts).alias("_t")).approxQuantile("_t", [0.01, 0.99], 0.001) or [0, 0]
    return F.width_bucket(F.unix_micros(name).cast("double"), F.lit(float(edges[0])),
                          F.lit(float(max(edges[1], edges[0] + 1))), F.lit(spans))


def numbered(df: DataFrame, key: str, block: str, order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the place from 0 of each row among those of its ``key`` in ``order``.

    ``block`` is monotone in the order.  Rows that already lie together by key and
    block are not exchanged; there should be few blocks.
    """
    within = Window.partitionBy(key, block).orderBy(*order)
    src = landed(df.withColumn("_place", F.row_number().over(within).cast("bigint")), "numbered")
    before = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    sizes = src.groupBy(key, block).agg(F.count(F.lit(1)).alias("_n")).select(
        key, block, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return src.join(F.broadcast(sizes), [key, block]).select(
        *df.columns, (F.col("_before") + F.col("_place") - 1).alias(out))
