"""User functions with a keyed store, and feeds with retractions, over logs that come in pieces.  All bets are made up."""

import random

import pandas as pd
from pyspark.sql.types import LongType, StringType, StructField, StructType

from goalline import session
from goalline.sources import logs
from goalline.streaming import apps
from tests.logs_builder import T, bet, bet_log, make_log, score


def test_a_deleted_score_retracts_its_totals(spark):
    work = session.work_dir(spark, "feed")
    by_event = lambda s: s["event"]
    deletion = make_log(spark, [None], "eventscore", start=2).selectExpr(
        "cast('A-B' as binary) as key", "value", "topic", "partition", "offset", "timestamp")
    pieces = [
        (bet_log(spark, [bet("u", "A-B", "H", 10, 2.0, T), bet("u", "E-F", "A", 1, 2.0, T)]),
         make_log(spark, [score("A-B", 1, 0, T), score("C-D", 0, 0, T)], "eventscore", by_event)),
        (bet_log(spark, [bet("u", "C-D", "D", 3, 2.0, T)], start=2), deletion),
        (bet_log(spark, [bet("u", "A-B", "A", 5, 2.0, T)], start=3), make_log(spark, [score("E-F", 2, 2, T)], "eventscore", by_event, start=3))]
    seen = []
    for bets, scores in pieces:
        bets.coalesce(1).write.mode("append").parquet(f"{work}/bets")
        scores.coalesce(1).write.mode("append").parquet(f"{work}/scores")
        apps.run(apps.payout_feed_app(*[logs.stream_log(spark, f"{work}/{n}", "*.parquet") for n in ("bets", "scores")],
                                      f"{work}/topic", f"{work}/ck"))
        seen.append({tuple(r) for r in apps.read_payout_feed(spark, f"{work}/topic").collect()})
    gone = ("A-B:H", True, None, None, None)
    assert seen == [{("A-B:H", False, 20, 1, 0)}, {gone, ("C-D:D", False, 6, 0, 0)},
                    {gone, ("A-B:A", True, None, None, None), ("C-D:D", False, 6, 0, 0), ("E-F:A", False, 2, 2, 2)}]


class Entries(dict):
    """The state under one key, counting what is asked of it."""

    asked = 0

    def exists(self):
        return bool(self)

    def containsKey(self, key):
        self.asked += 1
        return key in self

    getValue, updateValue = dict.__getitem__, dict.__setitem__
