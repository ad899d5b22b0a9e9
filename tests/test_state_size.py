"""Jobs over stored logs split their state by the size of the log."""

import pytest

from goalline import session
from goalline.plans import apps as jobs
from goalline.streaming import apps
from tests.logs_builder import T, bet, bet_log, score, score_log


class Started(Exception):
    """Raised in place of starting a query."""


@pytest.fixture(scope="module")
def stored(spark):
    folder = session.work_dir(spark, "stored-logs")
    bet_log(spark, [bet(f"u{i}", "A-B", "H", 1, 2.0, T + i) for i in range(600)]).write.parquet(f"{folder}/bet_log.parquet")
    score_log(spark, [score("A-B", 1, 0, T + 9)]).write.parquet(f"{folder}/score_log.parquet")
    return folder


@pytest.mark.parametrize("job", [
    "payout_score_feed", "tables_app", "gain_callback_sink", "possible_frauds_app", "totalling_app",
    "totalling_state_snapshot", "windows_app", "team_amounts_app", "live_match_board", "bettor_amounts_changelog",
    "read_back_totals", "gain_app", "bettor_amounts_app", "keyed_state_transform", "betting_service",
    "bettor_side_switches",
])
def test_a_larger_log_gets_more_state_partitions(spark, stored, monkeypatch, job):
    numbers = []

    def start(spark, *_):
        numbers.append(int(spark.conf.get(apps.STATE_PARTITIONS, "0")))
        raise Started

    monkeypatch.setattr(apps, "start", start)
    for size in (1 << 30, 400, 200):
        monkeypatch.setattr(apps, "STATE_PARTITION_BYTES", size)
        with pytest.raises(Started):
            getattr(jobs, job)(spark, stored)
    assert numbers[0] == spark.sparkContext.defaultParallelism < numbers[1] < numbers[2]
    assert spark.conf.get(apps.STATE_PARTITIONS, None) is None
