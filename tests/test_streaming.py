"""Streaming apps agree with the batch jobs however the input is cut into
batches, and continue from their checkpoints after a stop."""

import tempfile
import weakref
from unittest.mock import MagicMock

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from goalline.operators import betting, goals, ordered
from goalline.plans.matches import find_frauds
from goalline.sources import logs
from goalline.streaming import apps, state
from tests.logs_builder import T, bet, bet_log, score, score_log


def _bets():
    # Made-up bets over two keys, with a copy and a bad record.
    out = []
    for i in range(40):
        out.append(bet(f"u{i % 3}", "A-B" if i % 2 else "C-D", "H" if i % 3 else "A",
                       i + 1, 1.5 + (i % 4) / 10, T + 1000 * i))
    return out


def _write_pieces(spark, log, folder, pieces):
    """Append the log to a folder in ``pieces`` files, oldest first."""
    w = F.ntile(pieces).over(Window.orderBy("offset"))
    tagged = log.withColumn("_piece", w)
    for i in range(1, pieces + 1):
        tagged.where(F.col("_piece") == i).drop("_piece").coalesce(1) \
            .write.mode("append").parquet(folder)


def test_totalling_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="totalling-", dir=spark.conf.get("spark.checkpoint.dir"))
    log = bet_log(spark, _bets())
    log = log.unionByName(log.where("offset = 5"))  # a dump copy
    _write_pieces(spark, log, f"{work}/in", 4)

    def start():
        src = logs.stream_log(spark, f"{work}/in", "*.parquet", max_files_per_trigger=1)
        return apps.totalling_app(src, f"{work}/out", f"{work}/ck", once=True)

    q = start()
    q.awaitTermination()
    _write_pieces(spark, bet_log(spark, [bet("u9", "A-B", "H", 7, 2.0, T)], start=100),
                  f"{work}/in", 1)
    apps.run(start())
    got = {(r.partition, r.offset): r.running_total
           for r in apps.read_running_totals(spark, f"{work}/out").collect()}
    allbets = logs.decode_bets(log.unionByName(
        bet_log(spark, [bet("u9", "A-B", "H", 7, 2.0, T)], start=100)))
    want = ordered.running_sum(betting.gains(allbets), ["key"], F.col("gain"), "t")
    assert got == {(r.partition, r.offset): r.t for r in want.collect()}
    totals = {r.key: r.total for r in apps.read_stored_totals(spark, f"{work}/ck").collect()}
    gt = betting.gain_totals(allbets).select(
        F.concat("match", F.lit(":"), "outcome").alias("k"), "total_gain")
    assert totals == {r.k: r.total_gain for r in gt.collect()}


def test_fraud_stream_matches_batch_in_either_order(spark):
    scores = [score("A-B", 1, 0, T), score("A-B", 2, 0, T + 100000), score("A-B", 2, 1, T + 200000)]
    bets = [bet("John", "A-B", "H", 1, 1.0, T - 2000), bet("Sara", "A-B", "H", 1, 1.0, T + 98000),
            bet("Sara", "A-B", "H", 1, 1.0, T + 99990), bet("Mary", "A-B", "A", 1, 1.0, T + 199980)]
    for bets_first in (False, True):
        work = tempfile.mkdtemp(prefix="fraud-", dir=spark.conf.get("spark.checkpoint.dir"))
        bl = bet_log(spark, bets, log_ms=T if bets_first else T + 500000)
        sl = score_log(spark, scores, log_ms=T + 500000 if bets_first else T)
        _write_pieces(spark, bl, f"{work}/bets", 2)
        _write_pieces(spark, sl, f"{work}/scores", 2)
        b = logs.stream_log(spark, f"{work}/bets", "*.parquet", max_files_per_trigger=1)
        s = logs.stream_log(spark, f"{work}/scores", "*.parquet", max_files_per_trigger=1)
        apps.run(apps.fraud_topic_app(b, s, f"{work}/out", f"{work}/ck"))
        got = sorted((bytes(r.key).decode(), bytes(r.value)) for r in
                     spark.read.parquet(f"{work}/out").collect())
        assert [k for k, _ in got] == ["Mary", "Sara"]
        batch = find_frauds(logs.decode_bets(bl), goals.goal_events(logs.decode_scores(sl)))
        assert sorted(r.lag for r in batch.collect()) == [10, 20]
        assert all(b'"lag":' in v for _, v in got)


def test_goal_stream_restart_matches_batch(spark):
    seq = [(0, 0), (1, 0), (1, 0), (0, 0), (1, 1), (3, 1)]
    sl = score_log(spark, [score("P-Q", h, a, T + i) for i, (h, a) in enumerate(seq)])
    sl = sl.unionByName(sl.where("offset = 1"))  # a dump copy
    work = tempfile.mkdtemp(prefix="goals-", dir=spark.conf.get("spark.checkpoint.dir"))
    _write_pieces(spark, sl, f"{work}/in", 3)
    for _ in range(2):
        src = logs.stream_log(spark, f"{work}/in", "*.parquet", max_files_per_trigger=1)
        apps.run(apps.goal_events_app(src, f"{work}/out", f"{work}/ck"))
    got = sorted((r.offset, r.outcome) for r in spark.read.parquet(f"{work}/out").collect())
    want = sorted((r.offset, r.outcome) for r in goals.goal_events(logs.decode_scores(sl)).collect())
    assert got == want == [(1, "H"), (4, "A"), (4, "H"), (5, "H")]


def test_table_topic_final_state(spark):
    work = tempfile.mkdtemp(prefix="topic-", dir=spark.conf.get("spark.checkpoint.dir"))
    log = bet_log(spark, _bets())
    _write_pieces(spark, log, f"{work}/in", 3)
    src = logs.stream_log(spark, f"{work}/in", "*.parquet", max_files_per_trigger=1)
    apps.run(apps.table_app(src, f"{work}/topic", f"{work}/ck", "bettor"))
    final = apps.read_table_topic(spark, f"{work}/topic")
    got = {bytes(r.key).decode(): int.from_bytes(bytes(r.value), "big", signed=True)
           for r in final.collect()}
    want = {r.bettor: r.total for r in betting.bettor_amounts(logs.decode_bets(log)).collect()}
    assert got == want


def test_watermark_drops_late_bets_per_batch(spark):
    # 10-minute windows kept 1 hour: after a batch at T + 3 h, a bet at T is
    # accepted in the next batch (the watermark moves after it) and another
    # at T in the batch after that is dropped.
    work = tempfile.mkdtemp(prefix="retain-", dir=spark.conf.get("spark.checkpoint.dir"))
    pieces = [[bet("a", "A-B", "H", 1, 2.0, T + 3 * 3_600_000)], [bet("b", "A-B", "H", 2, 2.0, T)],
              [bet("c", "A-B", "H", 4, 2.0, T + 1)], [bet("d", "A-B", "H", 8, 2.0, T + 6 * 3_600_000)]]
    for i, p in enumerate(pieces):
        bet_log(spark, p, start=10 * i).coalesce(1).write.mode("append").parquet(f"{work}/in")
    src = logs.stream_log(spark, f"{work}/in", "*.parquet", max_files_per_trigger=1)
    q = apps.retained_windows_app(src, f"{work}/out", f"{work}/ck")
    apps.run(q)
    got = {(r.bets, r.stake) for r in spark.read.parquet(f"{work}/out").collect()}
    assert (1, 2) in got and (1, 1) in got
    assert all(stake != 4 for _, stake in got)


def test_asof_stream(spark):
    # Made-up scores of one match (two goals, then a delete) and bets around them;
    # far-future markers on both streams move the watermark past every bet.
    work = tempfile.mkdtemp(prefix="asof-", dir=spark.conf.get("spark.checkpoint.dir"))
    sl = score_log(spark, [score("A-B", 1, 0, T), score("A-B", 2, 0, T + 100)], log_ms=T)
    delete = score_log(spark, [None], start=5, log_ms=T + 300).withColumn(
        "key", F.lit(b"A-B"))
    bets = [bet("p", "A-B", "H", 1, 2.0, T - 5), bet("q", "A-B", "H", 1, 2.0, T),
            bet("r", "A-B", "A", 1, 2.0, T + 50), bet("s", "A-B", "H", 1, 2.0, T + 100),
            bet("t", "A-B", "H", 1, 2.0, T + 400), bet("u", "C-D", "H", 1, 2.0, T + 10)]
    bl = bet_log(spark, bets, log_ms=T)
    marker = bet_log(spark, [bet("z", "Y-Z", "H", 1, 2.0, T + 10 ** 8)], start=100,
                     log_ms=T + 10 ** 8)
    score_marker = score_log(spark, [score("Y-Z", 0, 0, T + 10 ** 8)], start=100,
                             log_ms=T + 10 ** 8)
    sl.unionByName(delete).unionByName(score_marker).coalesce(1).write.parquet(f"{work}/scores")
    bl.coalesce(1).write.parquet(f"{work}/bets")
    marker.coalesce(1).write.mode("append").parquet(f"{work}/bets")
    b = logs.stream_log(spark, f"{work}/bets", "*.parquet", max_files_per_trigger=1)
    s = logs.stream_log(spark, f"{work}/scores", "*.parquet")
    apps.run(apps.asof_app(b, s, f"{work}/out", f"{work}/ck"))
    got = {r.bettor: (r.home, r.away) for r in spark.read.parquet(f"{work}/out").collect()
           if r.match != "Y-Z"}
    assert got == {"p": (None, None), "q": (1, 0), "r": (1, 0), "s": (2, 0),
                   "t": (None, None), "u": (None, None)}


def test_asof_stream_equals_batch_on_table(spark, data_root):
    from goalline.plans import inputs, matches
    data_dir = f"{data_root}/odd"
    work = tempfile.mkdtemp(prefix="asof-table-", dir=spark.conf.get("spark.checkpoint.dir"))
    inputs.bet_log(spark, data_dir).coalesce(1).write.parquet(f"{work}/bets")
    inputs.score_log(spark, data_dir).coalesce(1).write.parquet(f"{work}/scores")
    # Markers far in the future on both streams release every pending bet.
    far = T + 10 ** 11
    bet_log(spark, [bet("z", "Y-Z", "H", 1, 2.0, far)], start=0, log_ms=far) \
        .coalesce(1).write.mode("append").parquet(f"{work}/bets")
    score_log(spark, [score("Y-Z", 0, 0, far)], start=0, log_ms=far) \
        .coalesce(1).write.mode("append").parquet(f"{work}/scores")
    b = logs.stream_log(spark, f"{work}/bets", "*.parquet", max_files_per_trigger=1)
    s = logs.stream_log(spark, f"{work}/scores", "*.parquet", max_files_per_trigger=1)
    apps.run(apps.asof_app(b, s, f"{work}/out", f"{work}/ck", lateness="30 days"))
    got = spark.read.parquet(f"{work}/out").where(F.col("match") != "Y-Z")
    want = matches.bets_with_score_asof(spark, data_dir)
    cols = ["partition", "offset", "home", "away"]
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, want.select(*cols).collect()))


def test_changelog_retry_leaves_replay_unchanged(spark):
    work = tempfile.mkdtemp(prefix="changelog-", dir=spark.conf.get("spark.checkpoint.dir"))
    write = apps.changelog_writer(f"{work}/updates", "bettor", lambda b: b)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "bettor string, total bigint")
    second = spark.createDataFrame([("a", 5)], "bettor string, total bigint")
    write(first, 0)
    write(second, 1)
    write(second, 1)  # the same batch handed over again after a failure
    replay = apps.latest_by_batch(spark.read.parquet(f"{work}/updates"), "bettor", ["total"])
    assert sorted(map(tuple, replay.collect())) == [("a", 5), ("b", 2)]
    assert spark.read.parquet(f"{work}/updates").count() == 3


def test_hourly_ticks_hold_one_frame_at_a_time():
    ticker, seen, alive = state.HourlyTicker(tick_ms=10), [], []
    ticker.init(MagicMock())
    ticker.pending.containsKey.return_value = ticker.span.exists.return_value = False

    def frames():
        for i in range(6):
            alive.append(sum(r() is not None for r in seen))
            df = pd.DataFrame({"timestamp": [0, 5, 15], "amount": [9, 1, i]})
            seen.append(weakref.ref(df))
            yield df
            del df

    assert list(ticker.handleInputRows(("m",), frames(), None)) == []
    assert max(alive) <= 1
    assert [c.args for c in ticker.pending.updateValue.call_args_list] == [((10,), (6, 6)), ((20,), (6, 15))]
    ticker.span.update.assert_called_once_with((10, 20))
