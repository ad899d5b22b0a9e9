"""Goal detection from cumulative scores, and its inverse.

Each needs the scores of a match in order.  A match has a handful of updates
however large the log is, so plain windows per match are enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalline.functions.columns import score_result


def _with_previous(scores: DataFrame) -> DataFrame:
    """Scores with the match's previous home and away (0:0 before the first)."""
    w = Window.partitionBy("match").orderBy("partition", "offset")
    return scores.select("match", "home", "away", "timestamp", "partition", "offset",
                         F.lag("home", 1, 0).over(w).alias("prev_home"),
                         F.lag("away", 1, 0).over(w).alias("prev_away"))


def goal_events(scores: DataFrame) -> DataFrame:
    """One row per score update and side whose count rose over the match's
    previous score (0:0 before the first), in (partition, offset) order.

    A rise of several goals gives one row; a lower count gives none but still
    becomes the previous score.  Columns: match, outcome, timestamp,
    partition, offset.
    """
    s = _with_previous(scores)
    prev_home, prev_away = F.col("prev_home"), F.col("prev_away")
    sides = F.array(F.when(F.col("home") > prev_home, F.lit("H")),
                    F.when(F.col("away") > prev_away, F.lit("A")))
    rose = s.select("match", "timestamp", "partition", "offset",
                         F.filter(sides, lambda s: s.isNotNull()).alias("sides"))
    return rose.select("match", F.explode("sides").alias("outcome"), "timestamp",
                       "partition", "offset")


def running_score(goals: DataFrame) -> DataFrame:
    """Fold goals back into the score after each goal, per match.

    Goals are ordered by (timestamp, partition, offset), H before A on a tie;
    the score starts at 0:0.
    """
    side = F.when(F.col("outcome") == "H", 0).otherwise(1)
    w = Window.partitionBy("match").orderBy("timestamp", "partition", "offset", side).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return goals.select("match", "partition", "offset", "outcome", "timestamp",
                        F.sum(1 - side).over(w).cast("int").alias("home"),
                        F.sum(side).over(w).cast("int").alias("away"))


def goal_timeline(scored: DataFrame) -> DataFrame:
    """One nested row per match: its goals in order with the score after each.

    ``scored`` is the output of :func:`running_score`.  A match's goals are
    few, so its list is small.
    """
    item = F.struct(
        F.col("timestamp").alias("t"), F.col("partition").alias("p"),
        F.col("offset").alias("o"),
        F.when(F.col("outcome") == "H", 0).otherwise(1).alias("r"),
        "outcome", "home", "away")
    agg = scored.groupBy("match").agg(F.count(F.lit(1)).alias("goals"),
                                      F.sort_array(F.collect_list(item)).alias("items"))
    timeline = F.transform("items", lambda x: F.struct(
        x["outcome"].alias("outcome"), x["t"].alias("timestamp"),
        x["home"].alias("home"), x["away"].alias("away")))
    return agg.select("match", "goals", timeline.alias("timeline"))


def goal_corrections(scores: DataFrame) -> DataFrame:
    """Score updates that take goals back: a side's count lower than in the
    match's previous score, in (partition, offset) order.  One row per side
    lowered: match, outcome, timestamp, partition, offset, the count before
    and after."""
    s = _with_previous(scores)
    prev_home, prev_away = F.col("prev_home"), F.col("prev_away")
    sides = F.array(
        F.when(F.col("home") < prev_home, F.struct(F.lit("H").alias("outcome"),
                                                   prev_home.alias("before"),
                                                   F.col("home").alias("after"))),
        F.when(F.col("away") < prev_away, F.struct(F.lit("A").alias("outcome"),
                                                   prev_away.alias("before"),
                                                   F.col("away").alias("after"))))
    fell = s.select("match", "timestamp", "partition", "offset",
                         F.filter(sides, lambda s: s.isNotNull()).alias("sides"))
    return fell.select("match", F.explode("sides").alias("s"), "timestamp", "partition",
                       "offset").select("match", "s.outcome", "timestamp", "partition",
                                        "offset", "s.before", "s.after")


def result_corrections(scores: DataFrame) -> DataFrame:
    """Scores with a lower count than the match's score before them by payload time.

    Columns: match, timestamp, partition, offset, and the outcome that the score before
    and the corrected one stand for (result_before, result_after).  Of scores at one
    time, the greater (partition, offset) is the later one.
    """
    w = Window.partitionBy("match").orderBy("timestamp", "partition", "offset")
    s = scores.withColumns({"prev_home": F.lag("home").over(w), "prev_away": F.lag("away").over(w)})
    return s.where((F.col("home") < F.col("prev_home")) | (F.col("away") < F.col("prev_away"))).select(
        "match", "timestamp", "partition", "offset", score_result("prev_home", "prev_away").alias("result_before"),
        score_result().alias("result_after"))
