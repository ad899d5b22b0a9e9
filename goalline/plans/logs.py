"""Jobs over the raw logs: decoding, quarantine, inspection, landing, offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline import session
from goalline.functions.columns import utc_date_of_ms
from goalline.operators import betting, logstats, ordered, sketches, tables
from goalline.plans import inputs
from goalline.sources import landing, logs, sinks

COMMIT_COLUMNS = ["group_id", "topic", "partition", "committed_offset", "commit_time"]


def _stored(spark: SparkSession, data_dir: str) -> int:
    return logs.stored_bytes(spark, logs.table_path(data_dir, "bet_log"))


def read_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct valid record of the bet log as a typed bet."""
    return inputs.bets(spark, data_dir)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct valid record of the score log as a typed cumulative score."""
    return inputs.scores(spark, data_dir)


def quarantine_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct bet record that does not decode, with the reason,
    written to a quarantine table and read back."""
    bad = logs.rejected_records(logs.classify_bets(inputs.bet_log(spark, data_dir)))
    return sinks.write_table(spark, bad, session.work_dir(spark, "quarantine-bets"))


def quarantine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct score record that does not decode; deletes are not rejects."""
    bad = logs.rejected_records(logs.classify_scores(inputs.score_log(spark, data_dir)))
    return sinks.write_table(spark, bad, session.work_dir(spark, "quarantine-scores"))


def validate_bets_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the bet log, failing on the first record that does not decode.

    The decoded rows are written before anything is returned, so a bad record
    fails this call and commits no output.
    """
    classified = logs.classify_bets(inputs.bet_log(spark, data_dir)).select(
        "topic", "partition", "offset", "log_time", "bettor", "match", "outcome",
        "amount", "odds", "timestamp", "reason")
    checked = logs.fail_on_invalid(classified).dropDuplicates(logs.RECORD_ID).drop("topic")
    return sinks.write_table(spark, checked, session.work_dir(spark, "strict-bets"),
                             fail_fast=True)


def inspect_bet_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record as text with partition and value size."""
    return logs.inspect_records(inputs.bet_log(spark, data_dir), _stored(spark, data_dir))


def dedupe_bet_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bet log without dump copies, written as a table and read back."""
    deduped = logs.distinct_records(inputs.bet_log(spark, data_dir), _stored(spark, data_dir))
    return sinks.write_table(spark, deduped, session.work_dir(spark, "bet-log-deduped"))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per record key of the bet log; copies count once."""
    records = logs.distinct_records(inputs.bet_log(spark, data_dir).select(
        "key", "topic", "partition", "offset"), _stored(spark, data_dir))
    return betting.count_by_key(records)


def log_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition: rows, records, copies, nulls, invalid, ranges."""
    cols = ["key", "value", "topic", "partition", "offset", "log_time", "reason"]
    both = (logs.classify_bets(inputs.bet_log(spark, data_dir)).select(*cols)
            .unionByName(logs.classify_scores(inputs.score_log(spark, data_dir)).select(*cols)))
    return logstats.log_health(both)


def producer_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bet records sent more than once, each later copy pointing at the first."""
    return logstats.producer_resends(inputs.bet_log(spark, data_dir).select(
        "key", "value", "partition", "offset"))


def latest_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consumer group's current position per topic partition."""
    return tables.latest_commits(inputs.commits(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each group has left to read per topic partition."""
    positions = tables.latest_commits(inputs.commits(spark, data_dir))
    ids = ["topic", "partition", "offset"]
    bet_ids = inputs.bet_log(spark, data_dir).where(F.col("topic") == "bet").select(*ids)
    score_ids = inputs.score_log(spark, data_dir).where(
        F.col("topic") == "eventscore").select(*ids)
    records = bet_ids.unionByName(score_ids).distinct()
    return tables.consumer_lag(positions, records)


def unread_bets(spark: SparkSession, data_dir: str,
                group: str = "bettor-amounts-app", commits_dir: str | None = None) -> DataFrame:
    """Bets a consumer group has not read yet, resuming at its committed
    position per partition (from the start where it never committed).

    The new positions (one past the last record read, valid or not) are
    appended as commits of the group to ``commits_dir``, a new folder under the
    checkpoint root by default.  A later run given that folder starts there.
    """
    commits = inputs.commits(spark, data_dir).select(*COMMIT_COLUMNS)
    if commits_dir and landing.table_exists(spark, commits_dir):
        commits = commits.unionByName(spark.read.parquet(commits_dir).select(*COMMIT_COLUMNS))
    positions = tables.latest_commits(
        commits.where((F.col("group_id") == group) & (F.col("topic") == "bet")))
    log = tables.unread_from(inputs.bet_log(spark, data_dir),
                             {r.partition: r.committed_offset for r in positions.collect()})
    out = sinks.write_table(spark, logs.decode_bets(log), session.work_dir(spark, f"unread-{group}"))
    log.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"), F.lit("bet").alias("topic"), "partition",
        "committed_offset", F.current_timestamp().alias("commit_time")).write.mode("append").parquet(
        commits_dir or session.work_dir(spark, f"commits-{group}"))
    return out


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bet with its payload event time, log time and delivery delay."""
    return logstats.delivery_delays(inputs.bets(spark, data_dir))


def late_bet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition and day: bets, late bets and bets with a clock ahead."""
    return logstats.late_report(logstats.delivery_delays(inputs.bets(spark, data_dir)))


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile delivery delay per partition."""
    d = logstats.delivery_delays(inputs.bets(spark, data_dir))
    return sketches.approx_quantiles(d, "partition", "delay_ms",
                                     {"p50_ms": 0.5, "p99_ms": 0.99})


def rekey_bets_by_bettor(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The valid bet records rewritten under the bettor as key into ``n``
    partitions, each bettor's order kept, as a folder split by partition.

    Records move once, to the span of log time of their new partition, which
    brings copies together too.  Offsets then follow from the sizes of the spans.
    """
    log = inputs.bet_log(spark, data_dir)
    tasks = logs.tasks_for(log, _stored(spark, data_dir))
    c = logs.classify_bets(log).where(F.col("reason").isNull())
    cell = ["partition", "_span"]
    recs = c.select(
        F.encode("bettor", "UTF-8").alias("key"), "value", "topic", "log_time",
        F.pmod(F.hash("bettor"), F.lit(n)).alias("partition"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        ordered.time_span(log, "timestamp", -(-4 * tasks // n), "log_time").alias("_span"))
    moved = recs.repartition(tasks, *cell).dropDuplicates([*cell, "topic", "source_partition", "source_offset"])
    out = ordered.numbered(moved, "partition", "_span", ["log_time", "source_partition", "source_offset"], "offset")
    return sinks.write_log_folder(spark, out.drop("topic", "_span"), "bet-by-bettor",
                                  session.work_dir(spark, "bet-by-bettor"), in_place=True).select(
        "key", "value", "partition", "offset", "source_partition", "source_offset")


def bets_by_day_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded bets written to a folder split by UTC date of event time."""
    b = inputs.bets(spark, data_dir).withColumn("event_date", utc_date_of_ms("timestamp"))
    path = session.work_dir(spark, "bets-by-day")
    b.write.mode("overwrite").partitionBy("event_date").parquet(path)
    return spark.read.parquet(path).select(
        "partition", "offset", "log_time", "bettor", "match", "outcome", "amount",
        "odds", "timestamp", "event_date")


def publish_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded bets written back as a keyed JSON log folder."""
    recs = sinks.bet_records(inputs.bets(spark, data_dir))
    return sinks.write_log_folder(spark, recs, "bet", session.work_dir(spark, "published-bets"))\
        .select("key", "value", "source_partition", "source_offset")


def publish_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded scores written back as a keyed nested-JSON log folder."""
    recs = sinks.score_records(inputs.scores(spark, data_dir))
    return sinks.write_log_folder(spark, recs, "eventscore",
                                  session.work_dir(spark, "published-scores"))\
        .select("key", "value", "source_partition", "source_offset")


# Reference SQL (DuckDB) for some jobs above, over views named after the tables.
COUNT_BY_KEY_SQL = """
SELECT decode(key) AS key, count(*) AS messages
FROM (SELECT DISTINCT topic, partition, "offset", key FROM bet_log)
WHERE key IS NOT NULL GROUP BY key"""

LATEST_COMMITS_SQL = """
SELECT group_id, topic, partition, committed_offset, commit_time FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                               ORDER BY commit_time DESC, committed_offset DESC) AS rn
  FROM offset_commits) WHERE rn = 1"""

CONSUMER_LAG_SQL = f"""
WITH pos AS ({LATEST_COMMITS_SQL}),
rec AS (
  SELECT DISTINCT topic, partition, "offset" FROM bet_log WHERE topic = 'bet'
  UNION SELECT DISTINCT topic, partition, "offset" FROM score_log WHERE topic = 'eventscore')
SELECT p.group_id, p.topic, p.partition, p.committed_offset,
  (SELECT max("offset") FROM rec r WHERE r.topic = p.topic AND r.partition = p.partition)
    AS end_offset,
  (SELECT count(*) FROM rec r WHERE r.topic = p.topic AND r.partition = p.partition
     AND r."offset" >= p.committed_offset) AS lag
FROM pos p"""

ASSIGN_EVENT_TIME_SQL = f"""
SELECT partition, "offset", make_timestamp(timestamp * 1000) AS event_time, log_time,
  epoch_us(log_time) // 1000 - timestamp AS delay_ms
FROM ({inputs.VALID_BETS_SQL})"""

LATE_BET_REPORT_SQL = f"""
SELECT partition, CAST(log_time AT TIME ZONE 'UTC' AS DATE) AS log_date, count(*) AS bets,
  count(*) FILTER (WHERE delay_ms > 60000) AS late_bets,
  count(*) FILTER (WHERE delay_ms < 0) AS ahead_bets, max(delay_ms) AS max_delay_ms
FROM ({ASSIGN_EVENT_TIME_SQL}) GROUP BY ALL"""

DEDUPE_BET_LOG_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") * FROM bet_log"""

PRODUCER_RESENDS_SQL = """
WITH r AS (
  SELECT DISTINCT key, value, partition, "offset" FROM bet_log
  WHERE value IS NOT NULL AND octet_length(value) > 0),
f AS (
  SELECT *, first_value(partition) OVER w AS fp, first_value("offset") OVER w AS fo
  FROM r WINDOW w AS (PARTITION BY key, value ORDER BY partition, "offset"))
SELECT partition, "offset", fp AS first_partition, fo AS first_offset
FROM f WHERE NOT (partition = fp AND "offset" = fo)"""

UNREAD_BETS_SQL = f"""
WITH pos AS (
  SELECT partition, committed_offset FROM ({LATEST_COMMITS_SQL})
  WHERE group_id = 'bettor-amounts-app' AND topic = 'bet')
SELECT b.* FROM ({inputs.VALID_BETS_SQL}) b LEFT JOIN pos USING (partition)
WHERE pos.committed_offset IS NULL OR b."offset" >= pos.committed_offset"""

_REASON_SQL = """
  CASE WHEN r.value IS NULL THEN 'null_value'
       WHEN octet_length(r.value) = 0 THEN 'empty'
       WHEN try(decode(r.value)) IS NULL THEN 'not_utf8'
       WHEN v."offset" IS NOT NULL THEN NULL
       WHEN NOT json_valid(decode(r.value)) THEN 'bad_json'
       WHEN json_type(decode(r.value)) <> 'OBJECT' THEN 'bad_json'
       ELSE 'bad_field' END"""

QUARANTINE_BETS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM bet_log),
v AS ({inputs.VALID_BETS_SQL}),
c AS (
  SELECT r.partition, r."offset", r."timestamp" AS log_time, decode(r.key) AS key, r.value,
         {_REASON_SQL} AS reason
  FROM r LEFT JOIN v ON r.partition = v.partition AND r."offset" = v."offset")
SELECT * FROM c WHERE reason IS NOT NULL"""

QUARANTINE_SCORES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM score_log),
v AS ({inputs.VALID_SCORES_SQL}),
c AS (
  SELECT r.partition, r."offset", r."timestamp" AS log_time, decode(r.key) AS key, r.value,
         {_REASON_SQL} AS reason
  FROM r LEFT JOIN v ON r.partition = v.partition AND r."offset" = v."offset")
SELECT * FROM c WHERE reason IS NOT NULL AND reason <> 'null_value'"""

LOG_HEALTH_REPORT_SQL = f"""
WITH raw AS (
  SELECT topic, partition, "offset", key, value, "timestamp" FROM bet_log
  UNION ALL SELECT topic, partition, "offset", key, value, "timestamp" FROM score_log),
valid AS (
  SELECT 'bet' AS kind, partition, "offset" FROM ({inputs.VALID_BETS_SQL})
  UNION ALL SELECT 'eventscore', partition, "offset" FROM ({inputs.VALID_SCORES_SQL})),
rec AS (
  SELECT topic, partition, "offset", count(*) AS n, any_value(value IS NULL) AS null_value,
         any_value(key IS NULL) AS null_key, min("timestamp") AS t
  FROM raw GROUP BY ALL),
flag AS (
  SELECT rec.*, (NOT null_value AND valid."offset" IS NULL) AS invalid
  FROM rec LEFT JOIN valid ON valid.kind = rec.topic AND valid.partition = rec.partition
                          AND valid."offset" = rec."offset")
SELECT topic, partition, CAST(sum(n) AS BIGINT) AS rows, count(*) AS records,
  CAST(sum(n) - count(*) AS BIGINT) AS copies, count(*) FILTER (WHERE null_value) AS null_values,
  count(*) FILTER (WHERE invalid) AS invalid, count(*) FILTER (WHERE null_key) AS null_keys,
  min("offset") AS min_offset, max("offset") AS max_offset, min(t) AS first_time,
  max(t) AS last_time
FROM flag GROUP BY topic, partition"""
