"""Wall-clock timers and windows by a choice of clock."""

import time

import pytest
from pyspark.sql import functions as F

from goalline import session
from goalline.plans import apps as jobs
from goalline.sources import logs
from goalline.streaming import apps
from tests.helpers import duck_rows, rows
from tests.logs_builder import T, bet, bet_log, score, score_log


def test_live_board_equals_sql(spark, data_root):
    got = jobs.live_match_board(spark, f"{data_root}/sf0.001", 500)
    assert rows(got) == duck_rows(f"{data_root}/sf0.001", jobs.LIVE_MATCH_BOARD_SQL, got.columns)


@pytest.mark.parametrize("source", ["payload", "log", "wall"])
def test_windows_hold_all_bets_under_each_clock(spark, source):
    work = session.work_dir(spark, "clocks")
    bets = [bet("x", "A-B" if i % 3 else "C-D", "H", i, 2.0, T + 200_000 * i) for i in range(30)]
    log = bet_log(spark, [*bets, bet("late", "A-B", "H", 1, 2.0)])
    for part in ("offset % 2 = 0", "offset % 2 = 1"):
        log.where(part).coalesce(1).write.mode("append").parquet(f"{work}/in")
    begun = time.time()
    apps.run(apps.stake_windows_app(logs.stream_log(spark, f"{work}/in", "*.parquet", max_files_per_trigger=1),
                                    f"{work}/out", f"{work}/ck", time_source=source))
    last = spark.read.parquet(f"{work}/out").groupBy("match", "window_start").agg(F.max_by(F.struct("bets", "stake"), "batch_id").alias("w"))
    per_match = last.groupBy("match").agg(F.sum("w.bets"), F.sum("w.stake"))
    assert {r[0]: (r[1], r[2]) for r in per_match.collect()} == {"A-B": (21, 301), "C-D": (10, 135)}
    starts = [r.s for r in last.select(F.unix_seconds("window_start").alias("s")).collect()]
    assert {"payload": min(starts) == 0 and len(starts) > 9, "log": set(starts) == {T // 600_000 * 600},
            "wall": min(starts) >= begun - 600}[source]
