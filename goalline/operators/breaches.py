"""The first bet at which a match's possible loss on an outcome passes a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalline.operators.betting import with_gain
from goalline.schemas import OUTCOMES
from goalline.session import landed


def liability_breaches(bets: DataFrame, limit: int, block_ms: int = 60_000) -> DataFrame:
    """The first bet of each match and outcome after which the book would lose over ``limit``.

    Bets count in order of (log_time, partition, offset).  They are first summed in
    blocks of ``block_ms`` of log time.  In a block the net result cannot fall below
    the sum of its losses alone, so only the bets of blocks where that passes the limit
    are put in order; blocks after one that ends beyond the limit are left out too.  A
    match with very many bets is thus spread over its blocks.
    """
    net = lambda o: F.col("amount") - F.when(F.col("outcome") == o, F.col("gain")).otherwise(0)
    moves = landed(with_gain(bets).select(
        "match", "partition", "offset", "log_time", "amount", F.floor(F.unix_millis("log_time") / block_ms).alias("block"),
        F.array(*[net(o) for o in OUTCOMES]).alias("moves")), "book-moves")
    sums = moves.groupBy("match", "block").agg(
        F.count("amount").alias("n"), F.sum("amount").alias("stake"),
        *[F.sum(F.col("moves")[i]).alias(f"sum_{o}") for i, o in enumerate(OUTCOMES)],
        *[F.sum(F.least(F.col("moves")[i], F.lit(0))).alias(f"losses_{o}") for i, o in enumerate(OUTCOMES)])
    by_outcome = F.explode(F.array(*[F.struct(
        F.lit(i).alias("i"), F.lit(o).alias("outcome"), F.col(f"sum_{o}").alias("sum"), F.col(f"losses_{o}").alias("losses"))
        for i, o in enumerate(OUTCOMES)]))
    before = Window.partitionBy("match", "i").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before")
    started = sums.select("match", "block", "n", "stake", by_outcome.alias("o")).select("match", "block", "n", "stake", "o.*").select(
        "match", "block", "i", "outcome", "sum", "losses", so_far("n"), so_far("stake"), so_far("sum"))
    ends_beyond = F.max(F.col("sum_before") + F.col("sum") < -limit).over(before)
    suspects = started.withColumn("over", F.coalesce(ends_beyond, F.lit(False))).where(
        ~F.col("over") & (F.col("sum_before") + F.col("losses") < -limit)).drop("over", "sum", "losses")
    running = Window.partitionBy("match", "i", "block").orderBy("log_time", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, 0)
    scanned = moves.join(suspects, ["match", "block"]).select(
        "match", "outcome", "partition", "offset", "log_time",
        (F.col("n_before") + F.count("amount").over(running)).alias("bets_so_far"),
        (F.col("stake_before") + F.sum("amount").over(running)).alias("stake_so_far"),
        (F.col("sum_before") + F.sum(F.get("moves", "i")).over(running)).alias("net"))
    at = ["log_time", "partition", "offset", "bets_so_far", "stake_so_far", "net"]
    first = scanned.where(F.col("net") < -limit).groupBy("match", "outcome").agg(F.min(F.struct(*at)).alias("f"))
    return first.select("match", "outcome", "f.partition", "f.offset", "f.log_time", "f.bets_so_far", "f.stake_so_far", "f.net")
