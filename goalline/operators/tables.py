"""Stream-to-table operators: latest value per key, positions, merges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.functions.columns import score_text
from goalline.session import landed


def latest_scores(changes: DataFrame) -> DataFrame:
    """The compacted score table: the last record per match by (partition,
    offset); a match whose last record is a delete has no row.

    Deletes are applied after choosing the latest record, as compaction does.
    ``changes`` comes from :func:`goalline.sources.logs.score_changes`.
    """
    last = F.max_by(F.struct("is_delete", "home", "away", "timestamp", "offset"),
                    F.struct("partition", "offset"))
    latest = changes.groupBy("match").agg(last.alias("l"))
    return latest.where(~F.col("l.is_delete")).select(
        "match", F.col("l.home").alias("home"), F.col("l.away").alias("away"),
        score_text("l.home", "l.away").alias("score_text"),
        F.col("l.timestamp").alias("timestamp"), F.col("l.offset").alias("offset"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's current position per topic partition: the latest commit
    by time, the larger offset on equal times (a later reset wins)."""
    last = F.max_by(F.struct("committed_offset", "commit_time"),
                    F.struct("commit_time", "committed_offset"))
    return (commits.groupBy("group_id", "topic", "partition").agg(last.alias("c"))
            .select("group_id", "topic", "partition",
                    F.col("c.committed_offset").alias("committed_offset"),
                    F.col("c.commit_time").alias("commit_time")))


def consumer_lag(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Records at or after each group's position, per topic partition.

    ``records`` holds distinct (topic, partition, offset).  Positions are few
    (groups x partitions), which lets Spark broadcast them; each record meets only its own partition's positions and counts are combined
    map-side.
    """
    ends = records.groupBy("topic", "partition").agg(F.max("offset").alias("end_offset"))
    positions = landed(positions.select("group_id", "topic", "partition", "committed_offset"), "positions")
    behind = (records.join(positions, on=["topic", "partition"])
              .where(F.col("offset") >= F.col("committed_offset"))
              .groupBy("group_id", "topic", "partition").agg(F.count(F.lit(1)).alias("lag")))
    return (positions.join(ends, on=["topic", "partition"], how="left")
            .join(behind, on=["group_id", "topic", "partition"], how="left")
            .select("group_id", "topic", "partition", "committed_offset", "end_offset",
                    F.coalesce(F.col("lag"), F.lit(0)).cast("bigint").alias("lag")))


def unread_from(log: DataFrame, positions: Mapping[int, int]) -> DataFrame:
    """Records of a log at or after their partition's position; all records of a
    partition without one.

    Positions are one number a partition, so they become a plain filter, which
    reaches the scan.
    """
    unread = ~F.col("partition").isin(list(positions))
    for partition, start in sorted(positions.items()):
        unread |= (F.col("partition") == partition) & (F.col("offset") >= start)
    return log.where(unread)
