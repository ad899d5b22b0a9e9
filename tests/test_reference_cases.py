"""The three worked cases of the betting application and the edge cases of
each rule, on small logs built here."""

from pyspark.sql import functions as F

from goalline.functions.columns import bytes_to_long, long_to_bytes
from goalline.operators import betting, goals, ordered, tables
from goalline.plans.matches import find_frauds
from goalline.sources import logs
from tests.logs_builder import T, bet, bet_log, score, score_log


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_bettor_amounts_case(spark):
    log = bet_log(spark, [bet("John", "A-B", "A", 100), bet("Mary", "C-D", "D", 50),
                          bet("John", "E-F", "H", 10)])
    got = as_dict(betting.bettor_amounts(logs.decode_bets(log)), "bettor", "total")
    assert got == {"John": 110, "Mary": 50}


def test_team_amounts_case(spark):
    log = bet_log(spark, [bet("John", "A-B", "A", 100), bet("Mary", "B-A", "H", 50),
                          bet("John", "A-C", "D", 10), bet("John", "C-A", "A", 30)])
    got = as_dict(betting.team_amounts(logs.decode_bets(log)), "team", "total")
    assert got == {"B": 150, "A": 30}


def _fraud_case(spark, bets_first=False):
    scores = [score("A-B", 1, 0, T), score("A-B", 2, 0, T + 100000), score("A-B", 2, 1, T + 200000)]
    bets = [bet("John", "A-B", "H", 1, 1.0, T - 2000), bet("Sara", "A-B", "H", 1, 1.0, T + 98000),
            bet("Sara", "A-B", "H", 1, 1.0, T + 99990), bet("Mary", "A-B", "A", 1, 1.0, T + 199980)]
    b = logs.decode_bets(bet_log(spark, bets, log_ms=T if bets_first else T + 500000))
    s = logs.decode_scores(score_log(spark, scores))
    return find_frauds(b, goals.goal_events(s))


def test_fraud_case(spark):
    got = sorted((r.bettor, r.outcome, r.lag) for r in _fraud_case(spark).collect())
    assert got == [("Mary", "A", 20), ("Sara", "H", 10)]
    got2 = sorted((r.bettor, r.outcome, r.lag) for r in _fraud_case(spark, True).collect())
    assert got2 == got


def test_fraud_window_ends_and_two_goals(spark):
    scores = [score("M-N", 1, 0, T), score("M-N", 2, 0, T + 5000), score("M-N", 3, 0, T + 5800)]
    bets = [bet("a", "M-N", "H", 1, 2.0, T + 1), bet("b", "M-N", "H", 1, 2.0, T),
            bet("c", "M-N", "H", 1, 2.0, T - 1000), bet("d", "M-N", "H", 1, 2.0, T - 1001),
            bet("e", "M-N", "H", 1, 2.0, T + 4900), bet("f", "M-N", "D", 1, 2.0, T),
            bet("g", "M-N", "A", 1, 2.0, T), bet("h", "X-Y", "H", 1, 2.0, T)]
    f = find_frauds(logs.decode_bets(bet_log(spark, bets)),
                    goals.goal_events(logs.decode_scores(score_log(spark, scores))))
    got = sorted((r.bettor, r.lag) for r in f.collect())
    assert got == [("b", 0), ("c", 1000), ("e", 100), ("e", 900)]


def test_goal_detection_rule(spark):
    seq = [(0, 0), (1, 0), (1, 0), (0, 0), (1, 1), (3, 1)]
    s = logs.decode_scores(score_log(spark, [score("P-Q", h, a, T + i) for i, (h, a) in enumerate(seq)]))
    got = sorted((r.offset, r.outcome) for r in goals.goal_events(s).collect())
    assert got == [(1, "H"), (4, "A"), (4, "H"), (5, "H")]


def test_running_score_inverts_goals(spark):
    seq = [(0, 0), (1, 0), (1, 1), (2, 1), (2, 2)]
    s = logs.decode_scores(score_log(spark, [score("P-Q", h, a, T + 10 * i) for i, (h, a) in enumerate(seq)]))
    rs = goals.running_score(goals.goal_events(s))
    got = sorted((r.offset, r.home, r.away) for r in rs.collect())
    assert got == [(1, 1, 0), (2, 1, 1), (3, 2, 1), (4, 2, 2)]


def test_gain_rounding(spark):
    b = logs.decode_bets(bet_log(spark, [bet("x", "A-B", "H", 100, 1.7), bet("x", "A-B", "H", 1, 1.5),
                                         bet("x", "A-B", "H", 50, 1.15), bet("x", "A-B", "H", 5)]))
    got = sorted(r.gain for r in betting.gains(b).collect())
    assert got == [0, 2, 57, 170]


def test_unclear_match_names_have_no_team(spark):
    b = logs.decode_bets(bet_log(spark, [bet("x", "AB", "H", 1), bet("x", "A-", "H", 2),
                                         bet("x", "A-B-C", "A", 4), bet("x", "A-B", "A", 8)]))
    assert as_dict(betting.team_amounts(b), "team", "total") == {"B": 8}
    assert as_dict(betting.bettor_amounts(b), "bettor", "total") == {"x": 15}


def test_running_total_follows_offsets(spark):
    df = spark.createDataFrame([(0, 2, "k", -2), (0, 0, "k", 5), (0, 1, "k", 7), (1, 0, "j", 3)],
                               "partition int, offset bigint, key string, gain bigint")
    for rows_per_block in (1, 2, 1_000_000):
        r = ordered.running_sum(df, ["key"], F.col("gain"), "t", rows_per_block=rows_per_block)
        assert sorted((x.key, x.offset, x.t) for x in r.collect()) == \
            [("j", 0, 3), ("k", 0, 5), ("k", 1, 12), ("k", 2, 10)]


def test_latest_applies_delete_after_choice(spark):
    log = score_log(spark, [score("a", 1, 0, T), score("b", 2, 0, T), score("a", 3, 0, T), None])
    log = log.withColumn("key", F.when(F.col("offset") == 3, F.lit(b"b")).otherwise(F.col("key")))
    got = tables.latest_scores(logs.score_changes(log)).collect()
    assert [(r.match, r.home, r.score_text) for r in got] == [("a", 3, "3:0")]


def test_bad_records_and_reasons(spark):
    # Made-up corrupted values, one per rejection rule.
    values = [b'{"bettor":"x","match":"A-B","outcome":"H","amount":1}', b'{"bettor":"x",', b"",
              None, b'\xff\xfe', b'{"bettor":"x","match":"A-B","outcome":"H","amount":"z"}',
              b'{"bettor":"x","match":"A-B","outcome":"X","amount":1}', b'[1,2]',
              b'{"bettor":7,"match":"A-B","outcome":"H","amount":1}',
              b'{"bettor":"x","match":"A-B","outcome":"h","amount":1.5}']
    from tests.logs_builder import make_log
    c = logs.classify_bets(make_log(spark, values))
    got = [r.reason for r in c.orderBy("offset").collect()]
    assert got == [None, "bad_json", "empty", "null_value", "not_utf8", "bad_field", "bad_field",
                   "bad_json", "bad_field", "bad_field"]


def test_long_encoding_round_trip(spark):
    vals = [0, 110, -1, -(2 ** 63), 2 ** 63 - 1]
    df = spark.createDataFrame([(v,) for v in vals], "x bigint")
    enc = df.select("x", long_to_bytes("x").alias("b"))
    assert bytes(enc.where("x = 110").first().b) == bytes.fromhex("000000000000006E")
    back = [r.y for r in enc.select(bytes_to_long("b").alias("y")).collect()]
    assert back == vals


def test_goal_corrections(spark):
    seq = [(0, 0), (1, 0), (0, 0), (2, 1), (1, 0)]
    s = logs.decode_scores(score_log(spark, [score("P-Q", h, a, T + i) for i, (h, a) in enumerate(seq)]))
    got = sorted((r.offset, r.outcome, r.before, r.after)
                 for r in goals.goal_corrections(s).collect())
    assert got == [(2, "H", 1, 0), (4, "A", 1, 0), (4, "H", 2, 1)]


def test_apply_goal_and_score_text(spark):
    from goalline.functions.columns import apply_goal, score_text
    df = spark.createDataFrame([(None, "H"), ((1, 2), "A"), ((3, 0), "H"), ((0, 0), None)],
                               "s struct<home:int,away:int>, side string")
    after = df.select(apply_goal(F.col("s"), F.col("side")).alias("n")).select(
        score_text("n.home", "n.away").alias("t"))
    assert [r.t for r in after.collect()] == ["1:0", "1:3", "4:0", "0:0"]
