"""Jobs against independent reference SQL run by DuckDB on the same tables."""

import pytest

from goalline.plans import accounts, betting, inputs, logs, matches, risk, windows
from tests.helpers import duck_rows, rows

CASES = [
    (logs.read_bets, inputs.VALID_BETS_SQL),
    (logs.read_scores, inputs.VALID_SCORES_SQL),
    (betting.bet_gain, betting.BET_GAIN_SQL),
    (betting.bettor_amounts, betting.BETTOR_AMOUNTS_SQL),
    (betting.team_amounts, betting.TEAM_AMOUNTS_SQL),
    (betting.gain_totals, betting.GAIN_TOTALS_SQL),
    (betting.running_gain_total, betting.RUNNING_GAIN_TOTAL_SQL),
    (betting.match_liability, betting.MATCH_LIABILITY_SQL),
    (matches.goal_events, matches.GOAL_EVENTS_SQL),
    (matches.possible_frauds, matches.POSSIBLE_FRAUDS_SQL),
    (matches.latest_scores, matches.LATEST_SCORES_SQL),
    (logs.count_by_key, logs.COUNT_BY_KEY_SQL),
    (logs.latest_commits, logs.LATEST_COMMITS_SQL),
    (logs.consumer_lag, logs.CONSUMER_LAG_SQL),
    (betting.drop_draws, betting.DROP_DRAWS_SQL),
    (betting.backed_team, betting.BACKED_TEAM_SQL),
    (betting.top_bettors_by_stake, betting.TOP_BETTORS_BY_STAKE_SQL),
    (betting.bettor_activity, betting.BETTOR_ACTIVITY_SQL),
    (matches.running_score, matches.RUNNING_SCORE_SQL),
    (matches.fraud_summary_by_bettor, matches.FRAUD_SUMMARY_BY_BETTOR_SQL),
    (matches.fraud_rate_by_match, matches.FRAUD_RATE_BY_MATCH_SQL),
    (matches.gain_score_left_join, matches.GAIN_SCORE_LEFT_JOIN_SQL),
    (matches.bets_with_fixture, matches.BETS_WITH_FIXTURE_SQL),
    (matches.stake_by_competition, matches.STAKE_BY_COMPETITION_SQL),
    (matches.in_play_share_by_match, matches.IN_PLAY_SHARE_BY_MATCH_SQL),
    (matches.bet_score_window_join, matches.BET_SCORE_WINDOW_JOIN_SQL),
    (matches.settle_bets, matches.SETTLE_BETS_SQL),
    (matches.bettor_net_result, matches.BETTOR_NET_RESULT_SQL),
    (windows.stake_tumbling_totals, windows.STAKE_TUMBLING_TOTALS_SQL),
    (windows.stake_hopping_totals, windows.STAKE_HOPPING_TOTALS_SQL),
    (logs.assign_event_time, logs.ASSIGN_EVENT_TIME_SQL),
    (logs.late_bet_report, logs.LATE_BET_REPORT_SQL),
    (logs.dedupe_bet_log, logs.DEDUPE_BET_LOG_SQL),
    (logs.producer_resends, logs.PRODUCER_RESENDS_SQL),
    (logs.unread_bets, logs.UNREAD_BETS_SQL),
    (matches.goal_timeline_by_match, matches.GOAL_TIMELINE_BY_MATCH_SQL),
    (matches.bets_with_score_asof, matches.BETS_WITH_SCORE_ASOF_SQL),
    (windows.bettor_sessions, windows.BETTOR_SESSIONS_SQL),
    (windows.late_bets_dropped, windows.LATE_BETS_DROPPED_SQL),
    (windows.hourly_stake_ticks, windows.HOURLY_STAKE_TICKS_SQL),
    (logs.quarantine_bets, logs.QUARANTINE_BETS_SQL),
    (logs.quarantine_scores, logs.QUARANTINE_SCORES_SQL),
    (logs.log_health_report, logs.LOG_HEALTH_REPORT_SQL),
    (matches.goal_corrections, matches.GOAL_CORRECTIONS_SQL),
    (betting.odds_movement_by_match, betting.ODDS_MOVEMENT_BY_MATCH_SQL),
    (risk.fraud_rings, risk.FRAUD_RINGS_SQL),
    (risk.liability_breaches, risk.LIABILITY_BREACHES_SQL),
    (risk.fraud_alerts_dedup, risk.FRAUD_ALERTS_DEDUP_SQL),
    (risk.settlements_after_corrections, risk.SETTLEMENTS_AFTER_CORRECTIONS_SQL),
    (accounts.account_statements, accounts.ACCOUNT_STATEMENTS_SQL),
    (accounts.daily_book_result, accounts.DAILY_BOOK_RESULT_SQL),
    (accounts.sharp_bettors, accounts.SHARP_BETTORS_SQL),
    (windows.stake_windows_by_time_source, windows.STAKE_WINDOWS_BY_TIME_SOURCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    df = job(spark, data_dir)
    got = rows(df)
    want = duck_rows(data_dir, sql, df.columns)
    assert sum(got.values()) == sum(want.values())
    assert got == want
