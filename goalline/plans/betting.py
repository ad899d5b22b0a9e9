"""Jobs over decoded bets: payouts, totals, rankings and per-bettor reports.

Each job takes a Spark session and the folder holding the betting tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.operators import betting, ordered, sketches
from goalline.plans import inputs


def bet_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Potential payout of every bet, keyed by match:outcome."""
    return betting.gains(inputs.bets(spark, data_dir))


def drop_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bets placed on a team; bets on a draw left out."""
    return betting.drop_draws(inputs.bets(spark, data_dir))


def backed_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team each non-draw bet backs."""
    return betting.with_backed_team(inputs.bets(spark, data_dir)).select(
        "partition", "offset", "bettor", "match", "outcome", "amount", "team")


def bettor_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stake per bettor, draws included."""
    return betting.bettor_amounts(inputs.bets(spark, data_dir))


def team_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stake backing each team, draws left out."""
    return betting.team_amounts(inputs.bets(spark, data_dir))


def gain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bets and total potential payout per match and outcome."""
    return betting.gain_totals(inputs.bets(spark, data_dir))


def running_gain_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bet with its key's payout total so far in (partition, offset) order."""
    g = betting.gains(inputs.bets(spark, data_dir))
    return ordered.running_sum(g, ["key"], F.col("gain"), "running_total").select(
        "partition", "offset", "key", "gain", "running_total")


def top_bettors_by_stake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred bettors with the largest total stake, ranked."""
    return betting.top_by_total(betting.bettor_amounts(inputs.bets(spark, data_dir)), 100)


def bettor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bettor: bets, matches, first and last bet, mean and largest stake."""
    return betting.bettor_activity(inputs.bets(spark, data_dir))


def match_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match: stake and payout per outcome and the worst net result."""
    return betting.match_liability(inputs.bets(spark, data_dir))


def approx_distinct_bettors_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bets and an estimate of distinct bettors per match."""
    return sketches.approx_distinct(inputs.bets(spark, data_dir), "match", "bettor",
                                    "approx_bettors")


def stake_quantiles_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile stake per match."""
    return sketches.approx_quantiles(inputs.bets(spark, data_dir), "match", "amount",
                                     {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def heavy_hitter_bettors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bettors placing at least 0.5% of all bets, with their counts."""
    return sketches.heavy_hitters(inputs.bets(spark, data_dir), "bettor", 0.005)


def odds_movement_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match, outcome and hour: how the odds taken moved (least, greatest,
    first, last), to watch prices before and during play."""
    return betting.odds_movement(inputs.bets(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
BET_GAIN_SQL = f"""
WITH bets AS ({inputs.VALID_BETS_SQL})
SELECT partition, "offset", match || ':' || outcome AS key,
       CAST(floor(amount * odds + 0.5) AS BIGINT) AS gain
FROM bets"""

BETTOR_AMOUNTS_SQL = f"""
WITH bets AS ({inputs.VALID_BETS_SQL})
SELECT bettor, CAST(sum(amount) AS BIGINT) AS total FROM bets GROUP BY bettor"""

TEAM_AMOUNTS_SQL = f"""
WITH bets AS ({inputs.VALID_BETS_SQL}),
sides AS (
  SELECT amount, outcome, string_split(match, '-') AS parts FROM bets
  WHERE outcome IN ('H', 'A')),
teams AS (
  SELECT amount, CASE WHEN outcome = 'H' THEN parts[1] ELSE parts[2] END AS team
  FROM sides WHERE len(parts) = 2 AND parts[1] <> '' AND parts[2] <> '')
SELECT team, CAST(sum(amount) AS BIGINT) AS total FROM teams GROUP BY team"""

GAIN_TOTALS_SQL = f"""
WITH bets AS ({inputs.VALID_BETS_SQL})
SELECT match, outcome, count(*) AS bets,
       CAST(sum(CAST(floor(amount * odds + 0.5) AS BIGINT)) AS BIGINT) AS total_gain
FROM bets GROUP BY match, outcome"""

RUNNING_GAIN_TOTAL_SQL = f"""
WITH g AS ({BET_GAIN_SQL})
SELECT partition, "offset", key, gain,
       CAST(sum(gain) OVER (PARTITION BY key ORDER BY partition, "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_total
FROM g"""

MATCH_LIABILITY_SQL = f"""
WITH g AS (
  SELECT match, outcome, amount, CAST(floor(amount * odds + 0.5) AS BIGINT) AS gain
  FROM ({inputs.VALID_BETS_SQL})),
s AS (
  SELECT match,
    CAST(coalesce(sum(amount) FILTER (WHERE outcome = 'H'), 0) AS BIGINT) AS stake_h,
    CAST(coalesce(sum(amount) FILTER (WHERE outcome = 'D'), 0) AS BIGINT) AS stake_d,
    CAST(coalesce(sum(amount) FILTER (WHERE outcome = 'A'), 0) AS BIGINT) AS stake_a,
    CAST(coalesce(sum(gain) FILTER (WHERE outcome = 'H'), 0) AS BIGINT) AS payout_h,
    CAST(coalesce(sum(gain) FILTER (WHERE outcome = 'D'), 0) AS BIGINT) AS payout_d,
    CAST(coalesce(sum(gain) FILTER (WHERE outcome = 'A'), 0) AS BIGINT) AS payout_a
  FROM g GROUP BY match)
SELECT *, stake_h + stake_d + stake_a AS stake,
  least(stake_h + stake_d + stake_a - payout_h, stake_h + stake_d + stake_a - payout_d,
        stake_h + stake_d + stake_a - payout_a) AS worst_net
FROM s"""

DROP_DRAWS_SQL = f"""
SELECT * FROM ({inputs.VALID_BETS_SQL}) WHERE outcome IN ('H', 'A')"""

BACKED_TEAM_SQL = f"""
WITH b AS (
  SELECT *, string_split(match, '-') AS parts FROM ({inputs.VALID_BETS_SQL})
  WHERE outcome IN ('H', 'A'))
SELECT partition, "offset", bettor, match, outcome, amount,
  CASE WHEN len(parts) = 2 AND parts[1] <> '' AND parts[2] <> ''
       THEN CASE WHEN outcome = 'H' THEN parts[1] ELSE parts[2] END END AS team
FROM b"""

TOP_BETTORS_BY_STAKE_SQL = f"""
WITH t AS ({BETTOR_AMOUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY total DESC, bettor ASC) AS INTEGER)
         AS rank, bettor, total
FROM t ORDER BY total DESC, bettor ASC LIMIT 100"""

BETTOR_ACTIVITY_SQL = f"""
SELECT bettor, count(*) AS bets, count(DISTINCT match) AS matches,
  make_timestamp(min(timestamp) * 1000) AS first_bet,
  make_timestamp(max(timestamp) * 1000) AS last_bet,
  avg(CAST(amount AS DOUBLE)) AS mean_stake, max(amount) AS max_stake
FROM ({inputs.VALID_BETS_SQL}) GROUP BY bettor"""

ODDS_MOVEMENT_BY_MATCH_SQL = f"""
SELECT match, outcome, make_timestamp(h * 1000) AS hour, count(*) AS bets,
  min(odds) AS min_odds, max(odds) AS max_odds,
  arg_min(odds, (timestamp, partition, "offset")) AS first_odds,
  arg_max(odds, (timestamp, partition, "offset")) AS last_odds
FROM (SELECT *, CAST(floor(timestamp / 3600000.0) AS BIGINT) * 3600000 AS h
      FROM ({inputs.VALID_BETS_SQL}))
GROUP BY match, outcome, h"""
