"""Jobs that combine bets with match scores and fixtures: goals, suspicious
bets, latest scores, as-of enrichment, settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.operators import betting, goals, joins, tables
from goalline.plans import inputs
from goalline.sources import logs

# A bet is suspicious when its team scores within this many milliseconds
# after it, both ends included.
FRAUD_WINDOW_MS = 1000


def goal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals found by comparing each score with the match's previous one."""
    return goals.goal_events(inputs.scores(spark, data_dir))


def running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal events folded back into the score after each goal."""
    g = goals.goal_events(inputs.scores(spark, data_dir))
    return goals.running_score(g).drop("timestamp")


def goal_timeline_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match, its goals in order with the score after each, nested."""
    g = goals.goal_events(inputs.scores(spark, data_dir))
    return goals.goal_timeline(goals.running_score(g))


def goal_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score updates that take goals back, per side lowered."""
    return goals.goal_corrections(inputs.scores(spark, data_dir))


def find_frauds(bets: DataFrame, goal_rows: DataFrame,
                window_ms: int = FRAUD_WINDOW_MS) -> DataFrame:
    """Pairs of a bet on a team and a goal of that team in the same match
    scored 0..window_ms after the bet.  One row per pair, no deduplication."""
    b = betting.drop_draws(bets).select(
        "bettor", "match", "outcome", "amount", "odds",
        F.col("timestamp").alias("bet_time"), F.col("partition").alias("bet_partition"),
        F.col("offset").alias("bet_offset"))
    g = goal_rows.select("match", "outcome", F.col("timestamp").alias("goal_time"),
                         F.col("offset").alias("goal_offset"))
    pairs = joins.interval_join(b, g, ["match", "outcome"], "bet_time", "goal_time",
                                0, window_ms)
    return pairs.select("bettor", "match", "outcome", "amount", "odds",
                        (F.col("goal_time") - F.col("bet_time")).alias("lag"),
                        "bet_partition", "bet_offset", "goal_offset")


def possible_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bets on a team placed within one second before that team scored."""
    return find_frauds(inputs.bets(spark, data_dir),
                       goals.goal_events(inputs.scores(spark, data_dir)))


def fraud_summary_by_bettor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flagged bettor: alerts, flagged bets and stake, matches, lag range."""
    f = possible_frauds(spark, data_dir)
    per_bet = f.groupBy("bettor", "bet_partition", "bet_offset").agg(
        F.count(F.lit(1)).alias("_alerts"), F.first("amount").alias("_amount"),
        F.first("match").alias("_match"), F.min("lag").alias("_min"),
        F.max("lag").alias("_max"))
    return per_bet.groupBy("bettor").agg(
        F.sum("_alerts").alias("alerts"), F.count(F.lit(1)).alias("flagged_bets"),
        F.sum("_amount").alias("flagged_stake"), F.count_distinct("_match").alias("matches"),
        F.min("_min").alias("min_lag"), F.max("_max").alias("max_lag"))


def fraud_rate_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match with bets: share of bets placed within a second before a goal
    of the backed side, and the number of goals."""
    bets = inputs.bets(spark, data_dir)
    goal_rows = goals.goal_events(inputs.scores(spark, data_dir))
    flagged = (find_frauds(bets, goal_rows).select("match", "bet_partition", "bet_offset")
               .distinct().groupBy("match").agg(F.count(F.lit(1)).alias("flagged_bets")))
    n_goals = goal_rows.groupBy("match").agg(F.count(F.lit(1)).alias("goals"))
    per_match = bets.groupBy("match").agg(F.count(F.lit(1)).alias("bets"))
    return (per_match.join(flagged, "match", "left").join(n_goals, "match", "left")
            .select("match", "bets",
                    F.coalesce("flagged_bets", F.lit(0)).cast("bigint").alias("flagged_bets"),
                    (F.coalesce("flagged_bets", F.lit(0)) / F.col("bets")).cast("double")
                    .alias("flagged_share"),
                    F.coalesce("goals", F.lit(0)).cast("bigint").alias("goals")))


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted score table: last value per match; deletes remove it."""
    return tables.latest_scores(logs.score_changes(inputs.score_log(spark, data_dir)))


def gain_score_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payout totals per bet key with the latest score of the match, if any."""
    totals = betting.gain_totals(inputs.bets(spark, data_dir))
    latest = latest_scores(spark, data_dir).select("match", "home", "away")
    return totals.join(latest, "match", "left").select(
        "match", "outcome", "total_gain", "home", "away")


def bets_with_score_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bet with the score of its match current when it was placed."""
    log = inputs.score_log(spark, data_dir)
    valid = logs.decode_scores(log).select(
        "match", "partition", "offset", "home", "away", F.col("timestamp").alias("event_ms"))
    deletes = logs.distinct_records(log.where(F.col("value").isNull() & F.col("key").isNotNull())) \
        .select(F.col("key").cast("string").alias("match"), "partition", "offset",
                F.lit(None).cast("int").alias("home"), F.lit(None).cast("int").alias("away"),
                F.unix_millis("timestamp").alias("event_ms"))
    events = valid.unionByName(deletes)
    bets = inputs.bets(spark, data_dir).select(
        "partition", "offset", "bettor", "match", "outcome", "amount", "timestamp")
    return joins.asof_join(bets, events, "match", "timestamp", "event_ms",
                           ["partition", "offset"], ["home", "away"])


def bets_with_fixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bet with its match's teams, competition and kickoff, the bets not moved."""
    fx = inputs.fixtures(spark, data_dir).select(
        "match", "home_team", "away_team", "competition", "kickoff")
    bets = inputs.bets(spark, data_dir).select(
        "partition", "offset", "bettor", "match", "outcome", "amount", "timestamp")
    j = joins.lookup_join(bets, fx, "match")
    to_kickoff = F.floor((F.unix_millis("kickoff") - F.col("timestamp")) / F.lit(1000))
    return j.select("partition", "offset", "bettor", "match", "outcome", "amount",
                    "home_team", "away_team", "competition", "kickoff",
                    to_kickoff.cast("bigint").alias("seconds_to_kickoff"))


def stake_by_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bets and stake per competition; unknown competitions form one group."""
    return bets_with_fixture(spark, data_dir).groupBy("competition").agg(
        F.count_distinct("match").alias("matches"), F.count(F.lit(1)).alias("bets"),
        F.sum("amount").alias("stake"))


def in_play_share_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed match: bets and stake, and how much came at or after kickoff."""
    fx = inputs.fixtures(spark, data_dir).select("match", "kickoff")
    bets = inputs.bets(spark, data_dir).select("match", "amount", "timestamp")
    j = joins.lookup_join(bets, fx, "match", how="inner")
    in_play = F.col("timestamp") >= F.unix_millis("kickoff")
    per_match = j.groupBy("match").agg(
        F.count(F.lit(1)).alias("_bets"), F.sum("amount").alias("_stake"),
        F.count(F.when(in_play, 1)).alias("_ip_bets"),
        F.sum(F.when(in_play, F.col("amount"))).alias("_ip_stake"))
    out = fx.join(per_match, "match", "left")
    bets_n = F.coalesce("_bets", F.lit(0)).cast("bigint")
    return out.select(
        "match", bets_n.alias("bets"),
        F.coalesce("_stake", F.lit(0)).cast("bigint").alias("stake"),
        F.coalesce("_ip_bets", F.lit(0)).cast("bigint").alias("in_play_bets"),
        F.coalesce("_ip_stake", F.lit(0)).cast("bigint").alias("in_play_stake"),
        F.when(bets_n > 0, F.coalesce("_ip_bets", F.lit(0)) / bets_n).cast("double")
        .alias("in_play_share"))


def bet_score_window_join(spark: SparkSession, data_dir: str,
                          before_ms: int = 60_000, after_ms: int = 60_000) -> DataFrame:
    """Each bet paired with the score updates of its match from ``before_ms``
    before to ``after_ms`` after it."""
    b = inputs.bets(spark, data_dir).select(
        "match", F.col("partition").alias("bet_partition"),
        F.col("offset").alias("bet_offset"), F.col("timestamp").alias("bet_time"))
    s = inputs.scores(spark, data_dir).select(
        "match", F.col("partition").alias("score_partition"),
        F.col("offset").alias("score_offset"), F.col("timestamp").alias("score_time"),
        "home", "away")
    pairs = joins.interval_join(b, s, ["match"], "bet_time", "score_time",
                                -before_ms, after_ms)
    return pairs.select("match", "bet_partition", "bet_offset", "score_partition",
                        "score_offset", (F.col("score_time") - F.col("bet_time")).alias("delta"),
                        "home", "away")


def settle_bets(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    """Every bet settled against the final score of its match.

    ``also`` names more columns to keep, of the bet or ``final_time``, that score's payload time.
    """
    finals = betting.final_scores(inputs.scores(spark, data_dir))
    bets = betting.with_gain(inputs.bets(spark, data_dir))
    return betting.settle(joins.lookup_join(bets, finals, "match"), *also)


def bettor_net_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bettor: settled stake, payout and net, and unsettled bets."""
    return betting.bettor_net_result(settle_bets(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
GOAL_EVENTS_SQL = f"""
WITH s AS ({inputs.VALID_SCORES_SQL}),
p AS (
  SELECT *, lag(home, 1, 0) OVER w AS ph, lag(away, 1, 0) OVER w AS pa
  FROM s WINDOW w AS (PARTITION BY match ORDER BY partition, "offset"))
SELECT match, 'H' AS outcome, timestamp, partition, "offset" FROM p WHERE home > ph
UNION ALL
SELECT match, 'A' AS outcome, timestamp, partition, "offset" FROM p WHERE away > pa"""

POSSIBLE_FRAUDS_SQL = f"""
WITH b AS ({inputs.VALID_BETS_SQL}), g AS ({GOAL_EVENTS_SQL})
SELECT b.bettor, b.match, b.outcome, b.amount, b.odds, g.timestamp - b.timestamp AS lag,
       b.partition AS bet_partition, b."offset" AS bet_offset, g."offset" AS goal_offset
FROM b JOIN g ON b.match = g.match AND b.outcome = g.outcome
WHERE b.outcome IN ('H', 'A') AND g.timestamp - b.timestamp BETWEEN 0 AND 1000"""

LATEST_SCORES_SQL = f"""
WITH valid AS ({inputs.VALID_SCORES_SQL}),
changes AS (
  SELECT DISTINCT decode(l.key) AS k, l.partition, l."offset", l.value IS NULL AS del,
         v.home, v.away, v.timestamp
  FROM score_log l LEFT JOIN valid v ON l.partition = v.partition AND l."offset" = v."offset"
  WHERE l.key IS NOT NULL AND (l.value IS NULL OR v."offset" IS NOT NULL)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY partition DESC, "offset" DESC) AS rn
  FROM changes)
SELECT k AS match, home, away, home || ':' || away AS score_text,
       timestamp, "offset"
FROM ranked WHERE rn = 1 AND NOT del"""

RUNNING_SCORE_SQL = f"""
WITH g AS ({GOAL_EVENTS_SQL})
SELECT match, partition, "offset", outcome,
  CAST(sum(CASE WHEN outcome = 'H' THEN 1 ELSE 0 END) OVER w AS INTEGER) AS home,
  CAST(sum(CASE WHEN outcome = 'A' THEN 1 ELSE 0 END) OVER w AS INTEGER) AS away
FROM g WINDOW w AS (PARTITION BY match ORDER BY timestamp, partition, "offset",
                    CASE WHEN outcome = 'H' THEN 0 ELSE 1 END
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

FRAUD_SUMMARY_BY_BETTOR_SQL = f"""
WITH f AS ({POSSIBLE_FRAUDS_SQL}),
per_bet AS (
  SELECT bettor, bet_partition, bet_offset, count(*) AS n, any_value(amount) AS amount,
         any_value(match) AS match, min(lag) AS lo, max(lag) AS hi
  FROM f GROUP BY bettor, bet_partition, bet_offset)
SELECT bettor, CAST(sum(n) AS BIGINT) AS alerts, count(*) AS flagged_bets,
  CAST(sum(amount) AS BIGINT) AS flagged_stake, count(DISTINCT match) AS matches,
  min(lo) AS min_lag, max(hi) AS max_lag
FROM per_bet GROUP BY bettor"""

FRAUD_RATE_BY_MATCH_SQL = f"""
WITH b AS ({inputs.VALID_BETS_SQL}), f AS ({POSSIBLE_FRAUDS_SQL}), g AS ({GOAL_EVENTS_SQL}),
flagged AS (SELECT match, count(DISTINCT (bet_partition, bet_offset)) AS n FROM f GROUP BY match),
goals AS (SELECT match, count(*) AS n FROM g GROUP BY match),
per AS (SELECT match, count(*) AS bets FROM b GROUP BY match)
SELECT per.match, per.bets, coalesce(flagged.n, 0) AS flagged_bets,
  coalesce(flagged.n, 0) / per.bets AS flagged_share, coalesce(goals.n, 0) AS goals
FROM per LEFT JOIN flagged USING (match) LEFT JOIN goals USING (match)"""

GAIN_SCORE_LEFT_JOIN_SQL = f"""
WITH t AS (
  SELECT match, outcome, CAST(sum(CAST(floor(amount * odds + 0.5) AS BIGINT)) AS BIGINT)
         AS total_gain
  FROM ({inputs.VALID_BETS_SQL}) GROUP BY match, outcome),
l AS ({LATEST_SCORES_SQL})
SELECT t.match, t.outcome, t.total_gain, l.home, l.away FROM t LEFT JOIN l USING (match)"""

BETS_WITH_FIXTURE_SQL = f"""
SELECT b.partition, b."offset", b.bettor, b.match, b.outcome, b.amount,
  f.home_team, f.away_team, f.competition, f.kickoff,
  CAST(floor((epoch_us(f.kickoff) // 1000 - b.timestamp) / 1000.0) AS BIGINT)
    AS seconds_to_kickoff
FROM ({inputs.VALID_BETS_SQL}) b LEFT JOIN match_list f ON b.match = f.match"""

STAKE_BY_COMPETITION_SQL = f"""
SELECT competition, count(DISTINCT match) AS matches, count(*) AS bets,
  CAST(sum(amount) AS BIGINT) AS stake
FROM ({BETS_WITH_FIXTURE_SQL}) GROUP BY competition"""

IN_PLAY_SHARE_BY_MATCH_SQL = f"""
WITH b AS ({inputs.VALID_BETS_SQL}),
agg AS (
  SELECT f.match, count(b.match) AS bets, CAST(coalesce(sum(b.amount), 0) AS BIGINT) AS stake,
    count(b.match) FILTER (WHERE b.timestamp >= epoch_us(f.kickoff) // 1000) AS in_play_bets,
    CAST(coalesce(sum(b.amount) FILTER (WHERE b.timestamp >= epoch_us(f.kickoff) // 1000), 0)
         AS BIGINT) AS in_play_stake
  FROM match_list f LEFT JOIN b ON b.match = f.match GROUP BY f.match)
SELECT *, CASE WHEN bets > 0 THEN in_play_bets / bets END AS in_play_share FROM agg"""

BET_SCORE_WINDOW_JOIN_SQL = f"""
SELECT b.match, b.partition AS bet_partition, b."offset" AS bet_offset,
  s.partition AS score_partition, s."offset" AS score_offset,
  s.timestamp - b.timestamp AS delta, s.home, s.away
FROM ({inputs.VALID_BETS_SQL}) b JOIN ({inputs.VALID_SCORES_SQL}) s ON b.match = s.match
WHERE s.timestamp - b.timestamp BETWEEN -60000 AND 60000"""

SETTLE_BETS_SQL = f"""
WITH s AS ({inputs.VALID_SCORES_SQL}),
final AS (
  SELECT match, home, away FROM (
    SELECT *, row_number() OVER (PARTITION BY match
                                 ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
    FROM s) WHERE rn = 1),
b AS (
  SELECT *, CAST(floor(amount * odds + 0.5) AS BIGINT) AS gain FROM ({inputs.VALID_BETS_SQL})),
r AS (
  SELECT b.*, CASE WHEN f.match IS NULL THEN NULL WHEN f.home > f.away THEN 'H'
                   WHEN f.away > f.home THEN 'A' ELSE 'D' END AS result
  FROM b LEFT JOIN final f USING (match))
SELECT partition, "offset", bettor, match, outcome, amount, result,
  CASE WHEN result IS NULL THEN NULL ELSE outcome = result END AS won,
  CASE WHEN result IS NULL THEN NULL WHEN outcome = result THEN gain ELSE 0 END AS payout
FROM r"""

BETTOR_NET_RESULT_SQL = f"""
WITH s AS ({SETTLE_BETS_SQL})
SELECT bettor, count(result) AS settled_bets,
  CAST(coalesce(sum(amount) FILTER (WHERE result IS NOT NULL), 0) AS BIGINT) AS stake,
  CAST(coalesce(sum(payout) FILTER (WHERE result IS NOT NULL), 0) AS BIGINT) AS payout,
  CAST(coalesce(sum(payout) FILTER (WHERE result IS NOT NULL), 0)
       - coalesce(sum(amount) FILTER (WHERE result IS NOT NULL), 0) AS BIGINT) AS net,
  count(*) FILTER (WHERE result IS NULL) AS unsettled_bets
FROM s GROUP BY bettor"""

GOAL_TIMELINE_BY_MATCH_SQL = f"""
WITH r AS ({RUNNING_SCORE_SQL}), g AS ({GOAL_EVENTS_SQL}),
j AS (SELECT r.*, g.timestamp FROM r JOIN g USING (match, partition, "offset", outcome))
SELECT match, count(*) AS goals,
  list({{'outcome': outcome, 'timestamp': timestamp, 'home': home, 'away': away}}
       ORDER BY timestamp, partition, "offset", CASE WHEN outcome = 'H' THEN 0 ELSE 1 END)
    AS timeline
FROM j GROUP BY match"""

BETS_WITH_SCORE_ASOF_SQL = f"""
WITH ev AS (
  SELECT match, timestamp AS t, partition, "offset", home, away
  FROM ({inputs.VALID_SCORES_SQL})
  UNION ALL
  SELECT DISTINCT decode(key) AS match, epoch_us("timestamp") // 1000 AS t, partition,
         "offset", NULL::INTEGER AS home, NULL::INTEGER AS away
  FROM score_log WHERE value IS NULL AND key IS NOT NULL),
last_at AS (
  SELECT match, t, arg_max(home, (partition, "offset")) AS home,
         arg_max(away, (partition, "offset")) AS away
  FROM ev GROUP BY match, t),
b AS ({inputs.VALID_BETS_SQL})
SELECT b.partition, b."offset", b.bettor, b.match, b.outcome, b.amount, b.timestamp,
       e.home, e.away
FROM b ASOF LEFT JOIN last_at e ON b.match = e.match AND b.timestamp >= e.t"""

GOAL_CORRECTIONS_SQL = f"""
WITH s AS ({inputs.VALID_SCORES_SQL}),
p AS (
  SELECT *, lag(home, 1, 0) OVER w AS ph, lag(away, 1, 0) OVER w AS pa
  FROM s WINDOW w AS (PARTITION BY match ORDER BY partition, "offset"))
SELECT match, 'H' AS outcome, timestamp, partition, "offset", ph AS before, home AS after
FROM p WHERE home < ph
UNION ALL
SELECT match, 'A' AS outcome, timestamp, partition, "offset", pa AS before, away AS after
FROM p WHERE away < pa"""
