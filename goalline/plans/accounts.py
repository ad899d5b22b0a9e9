"""Jobs for bookkeeping: account statements, the daily books, expected payouts, and bettors who beat the closing odds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.operators import betting, forecast, joins, ordered
from goalline.plans import inputs, matches
from goalline.session import landed

#: Matches that kick off earlier are history to learn from, the others are forecast.
FORECAST_FROM = dt.datetime(2026, 4, 13, tzinfo=dt.timezone.utc)


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stake taken and payout credited, in time order, with the bettor's balance after it.

    A payout is credited at the payload time of the final score, or at the bet's
    own time if that is later.  Accounts are summed day by day, so a busy
    bettor's entries spread over many tasks.
    """
    bets = matches.settle_bets(spark, data_dir, "timestamp", "final_time")
    entry = lambda step, name, time, change: F.struct(
        F.lit(step).alias("step"), F.lit(name).alias("entry"), time.alias("time"), change.alias("change"))
    entries = F.array(entry(0, "stake", F.col("timestamp"), -F.col("amount")),
                      F.when(F.col("won"), entry(1, "payout", F.greatest("timestamp", "final_time"), F.col("payout"))))
    lines = bets.select("bettor", "partition", "offset", "match", F.explode(entries).alias("e")).where(
        "e is not null").select("bettor", "partition", "offset", "match", "e.*").withColumn("day", F.floor(F.col("time") / 86_400_000))
    balanced = ordered.blocked_scan(lines, ["bettor"], ["day"], ["time", "partition", "offset", "step"],
                                    F.col("change"), "sum", "balance")
    return balanced.select("bettor", "partition", "offset", "entry", "match", "time", "change", "balance")


def daily_book_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match day and competition: stakes, payouts, gross win and margin on settled bets, and what is open.

    Bets are summed per match first; only those sums meet the fixtures.
    """
    settled = F.col("result").isNotNull()
    total = lambda column, rows: F.sum(F.when(rows, F.col(column)).otherwise(0)).cast("bigint")
    by_match = matches.settle_bets(spark, data_dir).groupBy("match").agg(
        F.count("result").alias("settled_bets"), total("amount", settled).alias("stake"), total("payout", settled).alias("payout"),
        F.count(F.when(~settled, 1)).alias("open_bets"), total("amount", ~settled).alias("open_stake"))
    fixtures = inputs.fixtures(spark, data_dir).select("match", F.to_date("kickoff").alias("match_day"), "competition")
    sums = ["settled_bets", "stake", "payout", "open_bets", "open_stake"]
    books = joins.lookup_join(by_match, fixtures, "match").groupBy("match_day", "competition").agg(
        F.count("match").alias("matches"), *[F.sum(c).alias(c) for c in sums])
    win = F.col("stake") - F.col("payout")
    return books.select("match_day", "competition", "matches", "settled_bets", "stake", "payout", win.alias("gross_win"),
                        F.when(F.col("stake") != 0, win / F.col("stake")).alias("margin"), "open_bets", "open_stake")


def sharp_bettors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bettor, how often and by how much their odds beat the last ones before kickoff."""
    kickoff = inputs.fixtures(spark, data_dir).select("match", "kickoff")
    early = landed(joins.lookup_join(inputs.bets(spark, data_dir).where("odds > 0"), kickoff, "match", "inner").where(
        F.col("timestamp") < F.unix_millis("kickoff")).select(
        "bettor", "match", "outcome", "odds", "timestamp", "partition", "offset"), "bets-before-kickoff")
    closing = early.groupBy("match", "outcome").agg(
        F.max_by("odds", F.struct("timestamp", "partition", "offset")).alias("closing"))
    return joins.lookup_join(early, closing, ["match", "outcome"]).groupBy("bettor").agg(
        F.count("odds").alias("bets"), F.count_if(F.col("odds") > F.col("closing")).alias("beat_close"),
        F.avg(F.col("odds") / F.col("closing")).alias("mean_ratio"))


def forecast_book(spark: SparkSession, data_dir: str, since: dt.datetime = FORECAST_FROM) -> DataFrame:
    """Per coming match and outcome: its probability, the bets taken on it and the payout to expect.

    Team strengths come from the final scores of matches that kicked off before ``since``.
    """
    fixtures = inputs.fixtures(spark, data_dir).select("match", "home_team", "away_team", "kickoff")
    finals = betting.final_scores(inputs.scores(spark, data_dir))
    strengths = forecast.fit_strengths(fixtures.where(F.col("kickoff") < F.lit(since)).join(finals, "match"))
    coming = forecast.forecast_results(fixtures.where(F.col("kickoff") >= F.lit(since)), strengths)
    taken = betting.with_gain(inputs.bets(spark, data_dir)).groupBy("match", "outcome").agg(
        F.sum("amount").alias("stake"), F.sum("gain").alias("payout"))
    return coming.join(taken, ["match", "outcome"], "left").fillna(0, ["stake", "payout"]).select(
        "match", "outcome", "probability", "stake", "payout", (F.col("probability") * F.col("payout")).alias("expected_payout"))


# Reference SQL (DuckDB) over views named after the tables.
ACCOUNT_STATEMENTS_SQL = f"""
WITH f AS (SELECT match, max(timestamp) AS final_time FROM ({inputs.VALID_SCORES_SQL}) GROUP BY match),
b AS (
  SELECT s.*, v.timestamp FROM ({matches.SETTLE_BETS_SQL}) s JOIN ({inputs.VALID_BETS_SQL}) v USING (partition, "offset")),
e AS (
  SELECT bettor, partition, "offset", 'stake' AS entry, match, timestamp AS time, -amount AS change, 0 AS step FROM b
  UNION ALL
  SELECT bettor, partition, "offset", 'payout', match, greatest(timestamp, final_time), payout, 1 FROM b JOIN f USING (match) WHERE won)
SELECT *, CAST(sum(change) OVER (PARTITION BY bettor ORDER BY time, partition, "offset", step ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance
FROM e"""

DAILY_BOOK_RESULT_SQL = f"""
WITH d AS (
  SELECT CAST(f.kickoff AT TIME ZONE 'UTC' AS DATE) AS match_day, f.competition, count(DISTINCT s.match) AS matches,
    count(result) AS settled_bets,
    CAST(coalesce(sum(amount) FILTER (result IS NOT NULL), 0) AS BIGINT) AS stake, CAST(coalesce(sum(payout), 0) AS BIGINT) AS payout,
    count(*) FILTER (result IS NULL) AS open_bets, CAST(coalesce(sum(amount) FILTER (result IS NULL), 0) AS BIGINT) AS open_stake
  FROM ({matches.SETTLE_BETS_SQL}) s LEFT JOIN match_list f ON f.match = s.match GROUP BY ALL)
SELECT *, stake - payout AS gross_win, CASE WHEN stake <> 0 THEN (stake - payout) / stake END AS margin FROM d"""

SHARP_BETTORS_SQL = f"""
WITH b AS (
  SELECT v.*, last_value(odds) OVER (PARTITION BY v.match, outcome ORDER BY timestamp, partition, "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS closing
  FROM ({inputs.VALID_BETS_SQL}) v JOIN match_list f ON f.match = v.match
  WHERE odds > 0 AND timestamp < epoch_ms(f.kickoff))
SELECT bettor, count(*) AS bets, count(*) FILTER (odds > closing) AS beat_close, avg(odds / closing) AS mean_ratio
FROM b GROUP BY bettor"""
