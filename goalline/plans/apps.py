"""The streaming applications run end to end over a data folder.

Each job streams the logs of ``data_dir`` with ``availableNow`` (everything
present, then stop), writes its topic or table under a fresh work folder in
the checkpoint root, and returns what it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline import session
from goalline.operators import betting
from goalline.plans import betting as betting_sql
from goalline.plans import inputs
from goalline.plans import matches as matches_sql
from goalline.sources import logs, sinks
from goalline.streaming import apps, board, service, switches


def _logs(spark, data_dir, **kw):
    return (logs.stream_table(spark, data_dir, "bet_log", **kw),
            logs.stream_table(spark, data_dir, "score_log", **kw))


def _sized(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a job split its state by the size of the bet log, all of which comes in its first batch."""
    @wraps(job)
    def sized(spark: SparkSession, data_dir: str, *args, **kw) -> DataFrame:
        with apps.state_for(spark, logs.stored_bytes(spark, logs.table_path(data_dir, "bet_log"))):
            return job(spark, data_dir, *args, **kw)
    return sized


@_sized
def gain_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stateless app: bet payouts to the gain topic; stops on the first bad record."""
    work = session.work_dir(spark, "gain-app")
    bets, _ = _logs(spark, data_dir)
    apps.run(apps.gain_app(bets, f"{work}/gain", f"{work}/checkpoint"), fail_fast=True)
    return spark.read.parquet(f"{work}/gain")


@_sized
def totalling_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counting app: running payout total per bet key, kept in keyed state."""
    return _totalling(spark, data_dir)[0]


def _totalling(spark, data_dir):
    work = session.work_dir(spark, "totalling-app")
    bets, _ = _logs(spark, data_dir)
    apps.run(apps.totalling_app(bets, f"{work}/out", f"{work}/checkpoint"))
    return apps.read_running_totals(spark, f"{work}/out"), f"{work}/checkpoint"


@_sized
def totalling_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totalling app's keyed state, read from its checkpoint after a full run."""
    _, checkpoint = _totalling(spark, data_dir)
    return apps.read_stored_totals(spark, checkpoint)


def _table_topic(spark, data_dir, by):
    work = session.work_dir(spark, f"{by}-amounts-app")
    bets, _ = _logs(spark, data_dir)
    apps.run(apps.table_app(bets, f"{work}/topic", f"{work}/checkpoint", by))
    return apps.read_table_topic(spark, f"{work}/topic")


@_sized
def bettor_amounts_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bettor totals as a table topic of 8-byte big-endian values; final state."""
    return _table_topic(spark, data_dir, "bettor")


@_sized
def team_amounts_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team totals (draws ignored) as a table topic; final state."""
    return _table_topic(spark, data_dir, "team")


def _frauds(spark, data_dir, keyed_by):
    work = session.work_dir(spark, "fraud-app")
    bets, scores = _logs(spark, data_dir)
    apps.run(apps.fraud_topic_app(bets, scores, f"{work}/topic", f"{work}/checkpoint",
                                  keyed_by))
    return spark.read.parquet(f"{work}/topic")


@_sized
def possible_frauds_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious bets as a stream topic of JSON alerts keyed by bettor."""
    return _frauds(spark, data_dir, "bettor")


@_sized
def windows_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed-join app: suspicious bets to the fraud topic keyed by bet key."""
    topic = _frauds(spark, data_dir, "bet")
    fields = F.from_json(F.col("value").cast("string"),
                         "bettor string, match string, outcome string, amount bigint, "
                         "odds double, lag bigint")
    return topic.select(F.col("key").cast("string").alias("key"), fields.alias("f")).select(
        "key", "f.bettor", "f.match", "f.outcome", "f.amount", "f.odds", "f.lag")


@_sized
def tables_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payout totals per bet key joined with the latest score, both streamed tables."""
    work = session.work_dir(spark, "tables-app")
    bets, scores = _logs(spark, data_dir)
    apps.run(apps.tables_app(bets, scores, f"{work}/changelog", f"{work}/checkpoint"))
    return apps.read_tables_app(spark, f"{work}/changelog")


@_sized
def bettor_amounts_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bettor totals streamed as per-batch updates, and the table their replay rebuilds."""
    work = session.work_dir(spark, "bettor-changelog")
    bets, _ = _logs(spark, data_dir)
    apps.run(apps.totals_changelog_app(bets, f"{work}/updates", f"{work}/checkpoint"))
    return apps.latest_by_batch(spark.read.parquet(f"{work}/updates"), "bettor", ["total"])


@_sized
def gain_callback_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bet payouts handed batch by batch to a callback that keeps them by batch id."""
    work = session.work_dir(spark, "gain-callback")
    received = f"{work}/received"

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(received, f"batch_id={batch_id}"))

    bets, _ = _logs(spark, data_dir)
    apps.run(apps.callback_app(bets, keep, f"{work}/checkpoint"))
    return spark.read.parquet(received).select("partition", "offset", "key", "gain")


def goal_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal detection as a restartable stream with the previous score as keyed state."""
    work = session.work_dir(spark, "goal-stream")
    _, scores = _logs(spark, data_dir)
    apps.run(apps.goal_events_app(scores, f"{work}/goals", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/goals")


def stake_change_by_match(key, rec, st):
    """Example user function for keyed state: per bettor, remember the last
    stake and emit, under the bet's match, how much the stake changed."""
    prev = st[0] if st is not None else None
    change = None if prev is None else int(rec["amount"]) - int(prev)
    return rec["match"], change, (int(rec["amount"]),)


@_sized
def keyed_state_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function over every bet with typed state per bettor, re-keyed by match."""
    work = session.work_dir(spark, "keyed-transform")
    bets, _ = _logs(spark, data_dir)
    apps.run(apps.keyed_transform_app(bets, stake_change_by_match, ["bettor"],
                                      "last_amount bigint", f"{work}/out",
                                      f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select(
        F.col("out_key").alias("match"), F.col("out_value").alias("stake_change"))


@_sized
def read_back_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bettor totals written as binary and as JSON text records, decoded back."""
    binary = bettor_amounts_app(spark, data_dir)
    text = sinks.total_records(betting.bettor_amounts(inputs.bets(spark, data_dir)),
                               "bettor", "json")
    work = session.work_dir(spark, "totals-topics")
    binary.write.parquet(f"{work}/binary")
    text.write.parquet(f"{work}/json")
    both = (sinks.decode_totals(spark.read.parquet(f"{work}/binary"), "binary")
            .unionByName(sinks.decode_totals(spark.read.parquet(f"{work}/json"), "json")))
    return both.select(F.col("name").alias("bettor"), "form", "total")


@_sized
def betting_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole betting service over a folder's logs, and its three topics read back."""
    work = session.work_dir(spark, "betting-service")
    target = service.Endpoint(f"{work}/topics")
    bets, scores = (service.Endpoint(logs.stream_path(data_dir, n)) for n in ("bet_log", "score_log"))
    service.Service(bets, scores, target, f"{work}/checkpoint").run(spark)
    return service.read_topics(spark, target)


@_sized
def live_match_board(spark: SparkSession, data_dir: str, interval_ms: int = 2000) -> DataFrame:
    """Every match's stakes and score as last published by a board that runs on the wall clock."""
    work = session.work_dir(spark, "match-board")
    query = board.match_board_app(*_logs(spark, data_dir), f"{work}/board", f"{work}/checkpoint", interval_ms)
    board.run_until_published(query, interval_ms)
    return board.read_board(spark, f"{work}/board")


@_sized
def payout_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payout totals with the match score as a feed of changes; returns each key's last record."""
    work = session.work_dir(spark, "payout-feed")
    apps.run(apps.payout_feed_app(*_logs(spark, data_dir), f"{work}/topic", f"{work}/checkpoint"))
    return apps.read_payout_feed(spark, f"{work}/topic")


@_sized
def bettor_side_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bets on another outcome than the bettor's previous bet on the same match, found as a stream."""
    work = session.work_dir(spark, "side-switches")
    bets, _ = _logs(spark, data_dir)
    apps.run(apps.stored_function_app(bets, switches.SideSwitches(), "bettor", f"{work}/out", f"{work}/checkpoint"))
    return switches.read_switches(spark, f"{work}/out")


# Reference SQL (DuckDB): what the read-back job returns, bettor totals in
# both encodings.
READ_BACK_TOTALS_SQL = f"""
WITH t AS ({betting_sql.BETTOR_AMOUNTS_SQL})
SELECT bettor, 'binary' AS form, total FROM t
UNION ALL SELECT bettor, 'json' AS form, total FROM t"""

# What the streaming apps end with, stated over the tables.
TOTALLING_STATE_SNAPSHOT_SQL = f"""
SELECT match || ':' || outcome AS key, total_gain AS total
FROM ({betting_sql.GAIN_TOTALS_SQL})"""

WINDOWS_APP_SQL = f"""
SELECT match || ':' || outcome AS key, bettor, match, outcome, amount, odds, lag
FROM ({matches_sql.POSSIBLE_FRAUDS_SQL})"""

TABLES_APP_SQL = f"""
SELECT * FROM ({matches_sql.GAIN_SCORE_LEFT_JOIN_SQL}) WHERE home IS NOT NULL"""

BETTING_SERVICE_SQL = f"""
SELECT 'bettor-amounts' AS topic, bettor AS key, total AS amount, NULL AS match, NULL AS outcome, NULL AS odds, NULL AS lag
FROM ({betting_sql.BETTOR_AMOUNTS_SQL})
UNION ALL SELECT 'team-amounts', team, total, NULL, NULL, NULL, NULL FROM ({betting_sql.TEAM_AMOUNTS_SQL})
UNION ALL SELECT 'possible-frauds', bettor, amount, match, outcome, odds, lag FROM ({matches_sql.POSSIBLE_FRAUDS_SQL})"""

LIVE_MATCH_BOARD_SQL = f"""
WITH b AS (
  SELECT match, count(*) AS bets, CAST(coalesce(sum(amount) FILTER (outcome = 'H'), 0) AS BIGINT) AS stake_h,
    CAST(coalesce(sum(amount) FILTER (outcome = 'D'), 0) AS BIGINT) AS stake_d,
    CAST(coalesce(sum(amount) FILTER (outcome = 'A'), 0) AS BIGINT) AS stake_a
  FROM ({inputs.VALID_BETS_SQL}) GROUP BY match)
SELECT b.*, l.home, l.away FROM b LEFT JOIN ({matches_sql.LATEST_SCORES_SQL}) l USING (match)"""

UPSERT_LATEST_SCORES_SQL = f"""
SELECT match, home, away, timestamp, "offset" FROM ({matches_sql.LATEST_SCORES_SQL})"""

PAYOUT_SCORE_FEED_SQL = f"""
WITH l AS (
  SELECT DISTINCT ON (k) k, del, home, away FROM (
    SELECT decode(s.key) AS k, s.partition, s."offset", s.value IS NULL AS del, v.home, v.away
    FROM score_log s LEFT JOIN ({inputs.VALID_SCORES_SQL}) v ON v.partition = s.partition AND v."offset" = s."offset"
    WHERE s.key IS NOT NULL AND (s.value IS NULL OR v."offset" IS NOT NULL))
  ORDER BY k, partition DESC, "offset" DESC)
SELECT match || ':' || outcome AS key, del AS deleted, CASE WHEN NOT del THEN total_gain END AS total_gain, home, away
FROM ({betting_sql.GAIN_TOTALS_SQL}) JOIN l ON k = match"""

BETTOR_SIDE_SWITCHES_SQL = f"""
SELECT partition, "offset", bettor, match, outcome, lag(partition) OVER w AS previous_partition,
  lag("offset") OVER w AS previous_offset, lag(outcome) OVER w AS previous_outcome
FROM ({inputs.VALID_BETS_SQL})
WINDOW w AS (PARTITION BY bettor, match ORDER BY log_time, partition, "offset")
QUALIFY previous_outcome <> outcome"""
