"""Landing logs into tables over several runs.

Parquet has no MERGE, so a merge is written functionally: each run reads the
current table, combines it with the run's records and writes the next
version (or appends only what is new).  Re-running a slice leaves the
tables unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.sources import logs

IDENTITY = ["partition", "offset"]


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path holds a table; any other failure to read it is raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def merge_bets(spark: SparkSession, log_slice: DataFrame, bets_path: str,
               quarantine_path: str) -> None:
    """Decode a slice of the bet log and add records not yet in the bets
    table (keyed by partition and offset); add rejects to the quarantine
    table the same way."""
    classified = logs.classify_bets(log_slice)
    new_bets = logs.decode_bets(log_slice)
    new_bad = logs.rejected_records(classified)
    for rows, path in ((new_bets, bets_path), (new_bad, quarantine_path)):
        if table_exists(spark, path):
            have = spark.read.parquet(path).select(*IDENTITY)
            rows = rows.join(have, on=IDENTITY, how="left_anti")
        rows.write.mode("append").parquet(path)


def upsert_scores(spark: SparkSession, log_slice: DataFrame, current: DataFrame | None,
                  out_path: str) -> DataFrame:
    """Merge a slice of the score log into a score table keyed by match.

    The stored table keeps the latest record per match by (partition,
    offset), deletes included as tombstones, so an older record merged again
    never revives or overwrites a newer one.  Writes the next version to
    ``out_path`` and returns it; :func:`visible_scores` hides tombstones.
    """
    changes = logs.score_changes(log_slice).select(
        "match", "partition", "offset", "is_delete", "home", "away", "timestamp")
    if current is not None:
        changes = changes.unionByName(current.select(*changes.columns))
    last = F.max_by(F.struct(*[c for c in changes.columns if c != "match"]),
                    F.struct("partition", "offset"))
    table = changes.groupBy("match").agg(last.alias("l")).select("match", "l.*")
    table.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def visible_scores(table: DataFrame) -> DataFrame:
    """The score table as readers see it: tombstoned matches removed."""
    return table.where(~F.col("is_delete")).select(
        "match", "home", "away", "timestamp", "offset")

