"""Jobs without a SQL statement, checked against a brute-force Python model."""

from collections import Counter

from pyspark.sql import functions as F

from goalline.plans import betting, logs, matches, windows
from tests import model


def _ms(col):
    return F.unix_millis(col)


def test_read_bets_count(spark, data_dir):
    assert logs.read_bets(spark, data_dir).count() == len(model.bets(data_dir))


def test_asof(spark, data_dir):
    want = model.asof(data_dir)
    got = {(r.partition, r.offset): (r.home, r.away)
           for r in matches.bets_with_score_asof(spark, data_dir).collect()}
    assert got == want


def test_sessions(spark, data_dir):
    df = windows.bettor_sessions(spark, data_dir).select(
        "bettor", _ms("session_start").alias("s"), _ms("session_end").alias("e"), "bets", "stake")
    got = {(r.bettor, r.s, r.e, r.bets, r.stake) for r in df.collect()}
    assert got == model.sessions(data_dir)


def test_late_bets_dropped(spark, data_dir):
    df = windows.late_bets_dropped(spark, data_dir).select(
        "match", _ms("window_start").alias("w"), "bets", "stake", "dropped")
    got = {(r.match, r.w, r.bets, r.stake, r.dropped) for r in df.collect()}
    assert got == model.late_drops(data_dir)


def test_hourly_ticks(spark, data_dir):
    df = windows.hourly_stake_ticks(spark, data_dir).select(
        "match", _ms("tick").alias("t"), "bets_so_far", "stake_so_far")
    got = {(r.match, r.t, r.bets_so_far, r.stake_so_far) for r in df.collect()}
    assert got == model.ticks(data_dir)


def test_producer_resends(spark, data_dir):
    got = {tuple(r) for r in logs.producer_resends(spark, data_dir).collect()}
    assert got == model.resends(data_dir)


def test_quarantine_complements_read_bets(spark, data_dir):
    bad = logs.quarantine_bets(spark, data_dir)
    good = logs.read_bets(spark, data_dir)
    ids = bad.select("partition", "offset").unionByName(good.select("partition", "offset"))
    assert ids.count() == ids.distinct().count() == \
        logs.dedupe_bet_log(spark, data_dir).count()


def test_sketch_bounds(spark, data_dir):
    bets = model.bets(data_dir)
    exact = {}
    for b in bets:
        exact.setdefault(b["match"], set()).add(b["bettor"])
    for r in betting.approx_distinct_bettors_by_match(spark, data_dir).collect():
        n = len(exact[r.match])
        assert abs(r.approx_bettors - n) <= max(0.05 * n, 2 if n < 40 else 0)
    amounts = {}
    for b in bets:
        amounts.setdefault(b["match"], []).append(b["amount"])
    for r in betting.stake_quantiles_by_match(spark, data_dir).collect():
        xs = sorted(amounts[r.match])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
    counts = Counter(b["bettor"] for b in bets)
    n = len(bets)
    got = {r.bettor: r.approx_bets for r in betting.heavy_hitter_bettors(spark, data_dir).collect()}
    for k, c in counts.items():
        if c >= 0.005 * n:
            assert k in got
        if c < 0.004 * n:
            assert k not in got
    for k, v in got.items():
        assert abs(v - counts[k]) <= 0.001 * n


def test_top_bettors(spark, data_dir):
    bets = model.bets(data_dir)
    tot = Counter()
    for b in bets:
        tot[b["bettor"]] += b["amount"]
    want = sorted(tot.items(), key=lambda kv: (-kv[1], [ord(ch) for ch in kv[0]]))[:100]
    got = [(r.bettor, r.total) for r in betting.top_bettors_by_stake(spark, data_dir)
           .orderBy("rank").collect()]
    assert got == want


def test_inspect_bet_log_matches_python_decoding(spark, data_dir):
    import pyarrow.parquet as pq
    t = pq.read_table(f"{data_dir}/bet_log.parquet").to_pydict()
    want = {}
    for k, v, p, o in zip(t["key"], t["value"], t["partition"], t["offset"]):
        want[(p, o)] = (None if k is None else k.decode("utf-8", "replace"),
                        None if v is None else v.decode("utf-8", "replace"),
                        None if v is None else len(v))
    got = {(r.partition, r.offset): (r.key_text, r.value_text, r.value_bytes)
           for r in logs.inspect_bet_log(spark, data_dir).collect()}
    assert got == want
