"""Ordered scans in small blocks, on real rows, equal plain windows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from goalline.operators import betting, ordered
from goalline.plans import inputs
from tests.helpers import rows


def test_blocked_running_sum_equals_window(spark, data_dir):
    g = betting.gains(inputs.bets(spark, data_dir))
    w = Window.partitionBy("key").orderBy("partition", "offset").rowsBetween(Window.unboundedPreceding, 0)
    plain = g.withColumn("t", F.sum("gain").over(w))
    for rows_per_block in (50, 1_000_000):
        blocked = ordered.running_sum(g, ["key"], F.col("gain"), "t", rows_per_block=rows_per_block)
        assert rows(blocked) == rows(plain)


def test_blocked_global_max_equals_window(spark, data_dir):
    b = inputs.bets(spark, data_dir).select(
        "partition", "offset", "log_time", "timestamp",
        ordered.minute_block("log_time").alias("_m"))
    order = ["log_time", "partition", "offset"]
    plain = b.withColumn("st", F.max("timestamp").over(
        Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)))
    blocked = ordered.blocked_scan(b, [], ["_m"], order, F.col("timestamp"), "max", "st", inclusive=False)
    assert rows(blocked) == rows(plain)
