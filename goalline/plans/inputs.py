"""Inputs of the jobs: the four betting tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goalline.sources import logs


def bet_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.load_log(spark, logs.table_path(data_dir, "bet_log"))


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.load_log(spark, logs.table_path(data_dir, "score_log"))


def bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded, distinct, valid bets."""
    return logs.decode_bets(bet_log(spark, data_dir))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded, distinct, valid cumulative scores."""
    return logs.decode_scores(score_log(spark, data_dir))


def fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(logs.table_path(data_dir, "match_list"))


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(logs.table_path(data_dir, "offset_commits"))


# Reference SQL (DuckDB) for the decoded inputs, over views named after the
# tables.  Used by the tests as an independent statement of the decoding
# rules.
VALID_BETS_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM bet_log),
txt AS (
  SELECT partition, "offset", "timestamp" AS log_time, try(decode(value)) AS t
  FROM rec WHERE value IS NOT NULL AND octet_length(value) > 0),
obj AS (
  SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM txt WHERE t IS NOT NULL)
SELECT partition, "offset", log_time,
  json_extract_string(j, '$.bettor') AS bettor,
  json_extract_string(j, '$.match') AS match,
  json_extract_string(j, '$.outcome') AS outcome,
  CAST(json_extract_string(j, '$.amount') AS BIGINT) AS amount,
  COALESCE(CAST(json_extract(j, '$.odds') AS DOUBLE), 0.0) AS odds,
  COALESCE(CAST(json_extract_string(j, '$.timestamp') AS BIGINT), 0) AS timestamp
FROM obj
WHERE j IS NOT NULL
  AND json_type(j, '$.bettor') = 'VARCHAR'
  AND json_type(j, '$.match') = 'VARCHAR'
  AND json_type(j, '$.outcome') = 'VARCHAR'
  AND json_extract_string(j, '$.outcome') IN ('H', 'D', 'A')
  AND json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT')
  AND try_cast(json_extract_string(j, '$.amount') AS BIGINT) IS NOT NULL
  AND coalesce(json_type(j, '$.odds'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND coalesce(json_type(j, '$.timestamp'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
"""

VALID_SCORES_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM score_log),
txt AS (
  SELECT partition, "offset", "timestamp" AS log_time, try(decode(value)) AS t
  FROM rec WHERE value IS NOT NULL AND octet_length(value) > 0),
obj AS (
  SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM txt WHERE t IS NOT NULL)
SELECT partition, "offset", log_time,
  json_extract_string(j, '$.event') AS match,
  COALESCE(CAST(json_extract_string(j, '$.score.home') AS INTEGER), 0) AS home,
  COALESCE(CAST(json_extract_string(j, '$.score.away') AS INTEGER), 0) AS away,
  COALESCE(CAST(json_extract_string(j, '$.timestamp') AS BIGINT), 0) AS timestamp
FROM obj
WHERE j IS NOT NULL
  AND json_type(j, '$.event') = 'VARCHAR'
  AND json_type(j, '$.score') = 'OBJECT'
  AND coalesce(json_type(j, '$.score.home'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND coalesce(json_type(j, '$.score.away'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND try_cast(coalesce(json_extract_string(j, '$.score.home'), '0') AS INTEGER) IS NOT NULL
  AND try_cast(coalesce(json_extract_string(j, '$.score.away'), '0') AS INTEGER) IS NOT NULL
  AND coalesce(json_type(j, '$.timestamp'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
"""
