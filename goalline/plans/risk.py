"""Jobs for the people who watch the book: rings of bettors, alerts, breached limits, corrected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline import session
from goalline.operators import betting, breaches, joins, rings
from goalline.operators.goals import result_corrections
from goalline.plans import inputs, logs, matches
from goalline.sources import outbox

#: Loss on one outcome of a match that the trading desk wants to hear of.
LIABILITY_LIMIT = 10_000


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bettors who repeatedly place suspicious bets on the same goals, grouped into rings."""
    goal = F.concat_ws(":", "match", "outcome", F.col("goal_offset").cast("string"))
    return rings.rings(matches.possible_frauds(spark, data_dir).withColumn("goal", goal), "bettor", "goal")


def liability_breaches(spark: SparkSession, data_dir: str, limit: int = LIABILITY_LIMIT) -> DataFrame:
    """The bet at which the possible loss on an outcome of a match first passed the limit."""
    return breaches.liability_breaches(inputs.bets(spark, data_dir), limit)


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for each suspicious bet; a bet that was only sent again gives none."""
    again = logs.producer_resends(spark, data_dir).select(
        F.col("partition").alias("bet_partition"), F.col("offset").alias("bet_offset"))
    flagged = matches.possible_frauds(spark, data_dir).groupBy("bet_partition", "bet_offset").agg(
        F.min(F.struct("lag", "bettor", "match", "outcome", "amount", "odds")).alias("b"))
    return flagged.join(again, ["bet_partition", "bet_offset"], "left_anti").select(
        "bet_partition", "bet_offset", "b.bettor", "b.match", "b.outcome", "b.amount", "b.odds", "b.lag")


def fraud_alerts_dedup(spark: SparkSession, data_dir: str, alerts: str | None = None) -> DataFrame:
    """Send one alert per suspicious bet to the outbox ``alerts`` (by default a new one) and return those sent now."""
    return outbox.send_once(fraud_alerts(spark, data_dir), ["bet_partition", "bet_offset"],
                            alerts or session.work_dir(spark, "fraud-alerts"))


def settlements_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bets placed before a score was corrected, with their payout before and after."""
    bets = betting.with_gain(inputs.bets(spark, data_dir))
    corrected = result_corrections(inputs.scores(spark, data_dir)).withColumnsRenamed(
        {"partition": "correction_partition", "offset": "correction_offset", "timestamp": "correction_time"})
    pays = lambda result: F.when(F.col("outcome") == F.col(result), F.col("gain")).otherwise(0).cast("bigint")
    both = joins.lookup_join(bets, corrected, "match", "inner").where(F.col("timestamp") < F.col("correction_time"))
    return both.select("partition", "offset", "bettor", "match", "outcome", "correction_partition", "correction_offset",
                       pays("result_before").alias("payout_before"), pays("result_after").alias("payout_after")).withColumn(
        "difference", F.col("payout_after") - F.col("payout_before"))


# Reference SQL (DuckDB) over views named after the tables.
LIABILITY_BREACHES_SQL = f"""
WITH b AS (SELECT *, CAST(floor(amount * odds + 0.5) AS BIGINT) AS gain FROM ({inputs.VALID_BETS_SQL})),
r AS (
  SELECT b.match, o.outcome, b.partition, b."offset", b.log_time,
    row_number() OVER w AS bets_so_far, CAST(sum(amount) OVER w AS BIGINT) AS stake_so_far,
    CAST(sum(amount - CASE WHEN b.outcome = o.outcome THEN gain ELSE 0 END) OVER w AS BIGINT) AS net
  FROM b, (VALUES ('H'), ('D'), ('A')) AS o(outcome)
  WINDOW w AS (PARTITION BY b.match, o.outcome ORDER BY b.log_time, b.partition, b."offset" ROWS UNBOUNDED PRECEDING))
SELECT * FROM r WHERE net < -{LIABILITY_LIMIT}
QUALIFY row_number() OVER (PARTITION BY match, outcome ORDER BY bets_so_far) = 1"""

FRAUD_ALERTS_DEDUP_SQL = f"""
SELECT bet_partition, bet_offset, any_value(bettor) AS bettor, any_value(match) AS match, any_value(outcome) AS outcome,
  any_value(amount) AS amount, any_value(odds) AS odds, min(lag) AS lag
FROM ({matches.POSSIBLE_FRAUDS_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM ({logs.PRODUCER_RESENDS_SQL}) r WHERE r.partition = bet_partition AND r."offset" = bet_offset)
GROUP BY bet_partition, bet_offset"""

SETTLEMENTS_AFTER_CORRECTIONS_SQL = f"""
WITH s AS (
  SELECT *, lag(home) OVER w AS h0, lag(away) OVER w AS a0 FROM ({inputs.VALID_SCORES_SQL})
  WINDOW w AS (PARTITION BY match ORDER BY timestamp, partition, "offset")),
c AS (
  SELECT match, partition AS cp, "offset" AS co, timestamp AS ct,
    CASE WHEN h0 > a0 THEN 'H' WHEN a0 > h0 THEN 'A' ELSE 'D' END AS r0,
    CASE WHEN home > away THEN 'H' WHEN away > home THEN 'A' ELSE 'D' END AS r1
  FROM s WHERE home < h0 OR away < a0),
p AS (
  SELECT b.partition, b."offset", bettor, match, outcome, cp AS correction_partition, co AS correction_offset,
    CASE WHEN outcome = r0 THEN CAST(floor(amount * odds + 0.5) AS BIGINT) ELSE 0 END AS payout_before,
    CASE WHEN outcome = r1 THEN CAST(floor(amount * odds + 0.5) AS BIGINT) ELSE 0 END AS payout_after
  FROM ({inputs.VALID_BETS_SQL}) b JOIN c USING (match) WHERE b.timestamp < ct)
SELECT *, payout_after - payout_before AS difference FROM p"""

FRAUD_RINGS_SQL = f"""
WITH RECURSIVE g AS (SELECT DISTINCT bettor, match || ':' || outcome || ':' || goal_offset AS goal FROM ({matches.POSSIBLE_FRAUDS_SQL})),
n AS (SELECT bettor, count(*) AS n FROM g GROUP BY bettor),
l AS (
  SELECT x.bettor AS a, y.bettor AS b FROM g x JOIN g y ON x.goal = y.goal AND x.bettor <> y.bettor
  JOIN n p ON p.bettor = x.bettor JOIN n q ON q.bettor = y.bettor
  GROUP BY x.bettor, y.bettor, p.n, q.n HAVING count(*) >= 2 AND 2 * count(*) >= greatest(p.n, q.n)),
reach(a, b) AS (SELECT a, b FROM l UNION SELECT reach.a, l.b FROM reach JOIN l ON l.a = reach.b)
SELECT a AS bettor, min(b) AS ring, count(DISTINCT b) AS ring_size, (SELECT count(*) FROM l WHERE l.a = reach.a) AS links
FROM reach GROUP BY a"""
