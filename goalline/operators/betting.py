"""Per-bet maps and per-key totals of the betting model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalline.functions.columns import backed_team, bet_gain, bet_key, score_result


def with_gain(bets: DataFrame) -> DataFrame:
    """Bets plus their key (match:outcome) and potential payout ``gain``."""
    return bets.withColumn("key", bet_key()).withColumn("gain", bet_gain())


def gains(bets: DataFrame) -> DataFrame:
    """One row per bet: partition, offset, key and gain."""
    return with_gain(bets).select("partition", "offset", "key", "gain")


def drop_draws(bets: DataFrame) -> DataFrame:
    """Only bets placed on a team (outcome H or A)."""
    return bets.where(F.col("outcome").isin("H", "A"))


def with_backed_team(bets: DataFrame) -> DataFrame:
    """Non-draw bets with the team they back (null when the match name has
    no clear two-team split)."""
    return drop_draws(bets).withColumn("team", backed_team())


def bettor_amounts(bets: DataFrame) -> DataFrame:
    """Total stake per bettor, draws included."""
    return bets.groupBy("bettor").agg(F.sum("amount").alias("total"))


def team_amounts(bets: DataFrame) -> DataFrame:
    """Total stake backing each team; draws and unsplittable names left out."""
    return (with_backed_team(bets).where(F.col("team").isNotNull())
            .groupBy("team").agg(F.sum("amount").alias("total")))


def gain_totals(bets: DataFrame) -> DataFrame:
    """Bets and total potential payout per (match, outcome)."""
    return (with_gain(bets).groupBy("match", "outcome")
            .agg(F.count(F.lit(1)).alias("bets"), F.sum("gain").alias("total_gain")))


def count_by_key(records: DataFrame) -> DataFrame:
    """Messages per non-null record key of a log of distinct records."""
    return (records.where(F.col("key").isNotNull())
            .groupBy(F.col("key").cast("string").alias("key"))
            .agg(F.count(F.lit(1)).alias("messages")))


def top_by_total(totals: DataFrame, n: int = 100, name: str = "bettor") -> DataFrame:
    """The ``n`` largest totals, ranked 1..n; ties broken by name (code points).

    ``orderBy().limit()`` plans as a per-partition top-n merged on one task,
    so only n rows per partition move.
    """
    top = totals.orderBy(F.desc("total"), F.asc(name)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("total"), F.asc(name)))
    return top.select(rank.cast("int").alias("rank"), name, "total")


def bettor_activity(bets: DataFrame) -> DataFrame:
    """Per bettor: bets, distinct matches, first/last bet time, mean and max stake."""
    return bets.groupBy("bettor").agg(
        F.count(F.lit(1)).alias("bets"),
        F.count_distinct("match").alias("matches"),
        F.timestamp_millis(F.min("timestamp")).alias("first_bet"),
        F.timestamp_millis(F.max("timestamp")).alias("last_bet"),
        F.avg(F.col("amount").cast("double")).alias("mean_stake"),
        F.max("amount").alias("max_stake"))


def match_liability(bets: DataFrame) -> DataFrame:
    """Per match: stake and payout on each outcome and the worst net result."""
    g = with_gain(bets)
    sums = []
    for o in ("H", "D", "A"):
        on = F.col("outcome") == o
        sums.append(F.coalesce(F.sum(F.when(on, F.col("amount"))), F.lit(0)).cast("bigint")
                    .alias(f"stake_{o.lower()}"))
        sums.append(F.coalesce(F.sum(F.when(on, F.col("gain"))), F.lit(0)).cast("bigint")
                    .alias(f"payout_{o.lower()}"))
    agg = g.groupBy("match").agg(*sums)
    stake = F.col("stake_h") + F.col("stake_d") + F.col("stake_a")
    return agg.select(
        "match", "stake_h", "stake_d", "stake_a", "payout_h", "payout_d", "payout_a",
        stake.alias("stake"),
        F.least(stake - F.col("payout_h"), stake - F.col("payout_d"),
                stake - F.col("payout_a")).alias("worst_net"))


def final_scores(scores: DataFrame) -> DataFrame:
    """Final score per match: greatest payload time, then (partition, offset)."""
    last = F.max_by(F.struct("home", "away", F.col("timestamp").alias("final_time")),
                    F.struct("timestamp", "partition", "offset"))
    return scores.groupBy("match").agg(last.alias("s")).select("match", "s.home", "s.away", "s.final_time")


def settle(bets_with_final: DataFrame, *also: str) -> DataFrame:
    """Won or lost and the payout due, from bets joined with final home/away.

    Columns named in ``also`` are kept beside the usual ones.
    """
    result = score_result("home", "away")
    won = F.col("outcome") == result
    return bets_with_final.select(
        "partition", "offset", "bettor", "match", "outcome", "amount",
        result.alias("result"), won.alias("won"),
        F.when(won, F.col("gain")).when(result.isNotNull(), F.lit(0).cast("bigint"))
        .alias("payout"), *also)


def bettor_net_result(settled: DataFrame) -> DataFrame:
    """Per bettor: settled and unsettled bets, stake, payout and net on settled bets."""
    is_settled = F.col("result").isNotNull()
    agg = settled.groupBy("bettor").agg(
        F.count("result").alias("settled_bets"),
        F.coalesce(F.sum(F.when(is_settled, F.col("amount"))), F.lit(0)).cast("bigint").alias("stake"),
        F.coalesce(F.sum(F.when(is_settled, F.col("payout"))), F.lit(0)).cast("bigint").alias("payout"),
        F.count(F.when(~is_settled, F.lit(1))).alias("unsettled_bets"))
    return agg.select("bettor", "settled_bets", "stake", "payout",
                      (F.col("payout") - F.col("stake")).alias("net"), "unsettled_bets")


def odds_movement(bets: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Per match, outcome and hour of payload time: bets, least and greatest
    odds, and the first and last odds taken (by payload time, then partition
    and offset).  All parts combine map-side."""
    order = F.struct("timestamp", "partition", "offset")
    hour = F.floor(F.col("timestamp") / F.lit(bucket_ms)) * F.lit(bucket_ms)
    agg = bets.groupBy("match", "outcome", hour.alias("_h")).agg(
        F.count(F.lit(1)).alias("bets"), F.min("odds").alias("min_odds"),
        F.max("odds").alias("max_odds"), F.min_by("odds", order).alias("first_odds"),
        F.max_by("odds", order).alias("last_odds"))
    return agg.select("match", "outcome", F.timestamp_millis("_h").alias("hour"), "bets",
                      "min_odds", "max_odds", "first_odds", "last_odds")
