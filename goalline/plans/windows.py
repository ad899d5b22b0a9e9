"""Event-time window jobs over decoded bets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.operators import windows
from goalline.plans import inputs
from goalline.session import landed

TUMBLING = "10 minutes"
HOPPING_SIZE, HOPPING_SLIDE = "1 hour", "15 minutes"
SESSION_GAP_MS = 30 * 60 * 1000
LATE_WINDOW_MS, RETENTION_MS = 10 * 60 * 1000, 60 * 60 * 1000


def stake_tumbling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bets and stake per match in disjoint ten-minute windows of payload time."""
    return windows.window_totals(inputs.bets(spark, data_dir), TUMBLING)


def stake_windows_by_time_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute stake windows by the bets' own time and by the log's, to compare the two."""
    bets = landed(inputs.bets(spark, data_dir).select("match", "amount", "timestamp", "log_time"), "timed-bets")
    by = [windows.window_totals(bets, TUMBLING, time_source=s).select(F.lit(s).alias("time_source"), "*") for s in ("payload", "log")]
    return by[0].unionByName(by[1])


def stake_hopping_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bets and stake per match in one-hour windows starting every 15 minutes."""
    return windows.window_totals(inputs.bets(spark, data_dir), HOPPING_SIZE, HOPPING_SLIDE)


def bettor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bettor's bets grouped into bursts split by 30 quiet minutes."""
    spark.conf.set("spark.sql.sessionWindow.merge.sessions.in.local.partition", "true")
    return windows.sessions(inputs.bets(spark, data_dir), SESSION_GAP_MS)


def late_bets_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute stake windows kept open one hour of stream time; late bets
    beyond that are counted as dropped."""
    return windows.retained_window_totals(inputs.bets(spark, data_dir),
                                          LATE_WINDOW_MS, RETENTION_MS)


def hourly_stake_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match's bets and stake so far at every whole hour of payload time."""
    return windows.hourly_ticks(inputs.bets(spark, data_dir))


# Reference SQL (DuckDB) for the window jobs, over views named after the tables.
STAKE_TUMBLING_TOTALS_SQL = f"""
WITH b AS (
  SELECT match, amount, CAST(floor(timestamp / 600000.0) AS BIGINT) * 600000 AS ws
  FROM ({inputs.VALID_BETS_SQL}))
SELECT match, make_timestamp(ws * 1000) AS window_start,
  make_timestamp((ws + 600000) * 1000) AS window_end, count(*) AS bets,
  CAST(sum(amount) AS BIGINT) AS stake
FROM b GROUP BY match, ws"""

STAKE_WINDOWS_BY_TIME_SOURCE_SQL = f"""
SELECT 'payload' AS time_source, * FROM ({STAKE_TUMBLING_TOTALS_SQL})
UNION ALL
SELECT 'log', match, time_bucket(INTERVAL 10 MINUTES, log_time, TIMESTAMP '1970-01-01') AS ws,
  ws + INTERVAL 10 MINUTES, count(*), CAST(sum(amount) AS BIGINT) FROM ({inputs.VALID_BETS_SQL}) GROUP BY match, ws"""

STAKE_HOPPING_TOTALS_SQL = f"""
WITH b AS (
  SELECT match, amount, CAST(floor(timestamp / 900000.0) AS BIGINT) * 900000 AS last_start
  FROM ({inputs.VALID_BETS_SQL})),
w AS (
  SELECT match, amount, last_start - k * 900000 AS ws
  FROM b, (VALUES (0), (1), (2), (3)) AS ks(k))
SELECT match, make_timestamp(ws * 1000) AS window_start,
  make_timestamp((ws + 3600000) * 1000) AS window_end, count(*) AS bets,
  CAST(sum(amount) AS BIGINT) AS stake
FROM w GROUP BY match, ws"""

BETTOR_SESSIONS_SQL = f"""
WITH b AS (
  SELECT bettor, timestamp, amount,
    CASE WHEN timestamp - lag(timestamp) OVER w > 1800000 OR lag(timestamp) OVER w IS NULL
         THEN 1 ELSE 0 END AS starts
  FROM ({inputs.VALID_BETS_SQL})
  WINDOW w AS (PARTITION BY bettor ORDER BY timestamp, partition, "offset")),
s AS (
  SELECT *, sum(starts) OVER (PARTITION BY bettor ORDER BY timestamp
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM b)
SELECT bettor, make_timestamp(min(timestamp) * 1000) AS session_start,
  make_timestamp(max(timestamp) * 1000) AS session_end, count(*) AS bets,
  CAST(sum(amount) AS BIGINT) AS stake
FROM s GROUP BY bettor, sid"""

LATE_BETS_DROPPED_SQL = f"""
WITH b AS (
  SELECT match, amount, CAST(floor(timestamp / 600000.0) AS BIGINT) * 600000 AS ws,
    max(timestamp) OVER (ORDER BY log_time, partition, "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM ({inputs.VALID_BETS_SQL})),
f AS (SELECT *, coalesce(ws + 600000 + 3600000 <= stream_time, false) AS dropped FROM b)
SELECT match, make_timestamp(ws * 1000) AS window_start,
  make_timestamp((ws + 600000) * 1000) AS window_end,
  count(*) FILTER (WHERE NOT dropped) AS bets,
  CAST(coalesce(sum(amount) FILTER (WHERE NOT dropped), 0) AS BIGINT) AS stake,
  count(*) FILTER (WHERE dropped) AS dropped
FROM f GROUP BY match, ws"""

HOURLY_STAKE_TICKS_SQL = f"""
WITH b AS (
  SELECT match, amount, (timestamp // 3600000 + 1) * 3600000 AS nt
  FROM ({inputs.VALID_BETS_SQL}) WHERE timestamp > 0),
span AS (SELECT match, min(nt) AS lo, max(nt) AS hi FROM b GROUP BY match),
ticks AS (
  SELECT match, unnest(generate_series(lo, hi, 3600000)) AS t FROM span)
SELECT t.match, make_timestamp(t.t * 1000) AS tick,
  (SELECT count(*) FROM b WHERE b.match = t.match AND b.nt <= t.t) AS bets_so_far,
  (SELECT CAST(coalesce(sum(amount), 0) AS BIGINT) FROM b
    WHERE b.match = t.match AND b.nt <= t.t) AS stake_so_far
FROM ticks t"""
