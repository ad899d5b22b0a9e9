"""Final outputs of the streaming apps against SQL statements of them."""

import pytest

from goalline.plans import apps, betting, matches
from tests.helpers import duck_rows, rows

CASES = [
    (apps.totalling_app, betting.RUNNING_GAIN_TOTAL_SQL),
    (apps.totalling_state_snapshot, apps.TOTALLING_STATE_SNAPSHOT_SQL),
    (apps.windows_app, apps.WINDOWS_APP_SQL),
    (apps.tables_app, apps.TABLES_APP_SQL),
    (apps.bettor_amounts_changelog, betting.BETTOR_AMOUNTS_SQL),
    (apps.goal_events_stream, matches.GOAL_EVENTS_SQL),
    (apps.gain_callback_sink, betting.BET_GAIN_SQL),
    (apps.read_back_totals, apps.READ_BACK_TOTALS_SQL),
    (apps.payout_score_feed, apps.PAYOUT_SCORE_FEED_SQL),
    (apps.bettor_side_switches, apps.BETTOR_SIDE_SWITCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_app_matches_sql(spark, data_dir, job, sql):
    df = job(spark, data_dir)
    assert rows(df) == duck_rows(data_dir, sql, df.columns)


def test_keyed_state_transform_equals_batch_lag(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from goalline.plans import logs
    got = apps.keyed_state_transform(spark, data_dir)
    w = Window.partitionBy("bettor").orderBy("partition", "offset")
    want = logs.read_bets(spark, data_dir).select(
        "match", (F.col("amount") - F.lag("amount").over(w)).alias("stake_change"))
    assert rows(got) == rows(want)


def test_tables_app_left_form(spark, data_dir):
    from goalline import session
    from goalline.sources import logs as logsrc
    from goalline.streaming import apps as streams
    work = session.work_dir(spark, "tables-left")
    bets = logsrc.stream_table(spark, data_dir, "bet_log")
    scores = logsrc.stream_table(spark, data_dir, "score_log")
    streams.run(streams.tables_app(bets, scores, f"{work}/changelog", f"{work}/ck"))
    got = streams.read_tables_app(spark, f"{work}/changelog", how="left")
    assert rows(got) == duck_rows(data_dir, matches.GAIN_SCORE_LEFT_JOIN_SQL, got.columns)
