"""Bets wait for goals in packs, and apps can share decoded bets."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from goalline import session
from goalline.sources import logs
from goalline.streaming import apps, packs
from tests.logs_builder import T, bet, bet_log, score, score_log


def test_packs_hold_every_bet_once():
    n = 5_000
    bets = pa.table({
        "match": ["A-B" if i % 3 else "C-D" for i in range(n)], "outcome": ["H" if i % 2 else "A" for i in range(n)],
        "bettor": [f"u{i}" for i in range(n)], "amount": list(range(n)), "odds": [2.0] * n,
        "partition": pa.array([0] * n, pa.int32()), "offset": list(range(n)),
        "bet_ms": [T + i * 7_919 % 200_000_000 if i % 50 else 0 for i in range(n)]})
    [found] = packs._pack(iter(bets.to_batches(max_chunksize=700)))
    held = []
    for p in found.to_pylist():
        times = [b["bet_ms"] for b in p["bets"]]
        assert (min(times), max(times)) == (p["first_ms"], p["last_ms"]) and max(times) - min(times) < packs.PACK_MS
        assert len(times) <= packs.PACK_BETS
        held += [{"match": p["match"], "outcome": p["outcome"], **b} for b in p["bets"]]
    assert sorted(held, key=lambda b: b["offset"]) == bets.to_pylist()
    assert found.num_rows < 40


@pytest.mark.parametrize("lateness", [None, "1 hour"])
def test_goals_find_bets_in_few_entries_of_state(spark, lateness):
    work = session.work_dir(spark, "packed-frauds")
    bet_log(spark, [bet(f"u{i}", "A-B", "H", 1, 2.0, T + i) for i in range(2_500)]).coalesce(1).write.parquet(f"{work}/bets")
    score_log(spark, [score("A-B", 1, 0, T + 1_700)]).coalesce(1).write.parquet(f"{work}/scores")
    query = apps.fraud_topic_app(logs.stream_log(spark, f"{work}/bets"), logs.stream_log(spark, f"{work}/scores"),
                                 f"{work}/out", f"{work}/ck", lateness=lateness)
    apps.run(query)
    lags = spark.read.parquet(f"{work}/out").select(F.get_json_object(F.col("value").cast("string"), "$.lag").cast("int"))
    assert sorted(r[0] for r in lags.collect()) == list(range(1_001))
    [join] = [o for o in query.recentProgress[0].stateOperators if o.operatorName == "symmetricHashJoin"]
    assert join.numRowsTotal < 10


def test_apps_take_decoded_bets_as_their_log(spark, monkeypatch):
    work = session.work_dir(spark, "shared-bets")
    log = bet_log(spark, [bet(f"u{i % 4}", "A-B", "H", i, 2.0, T + i) for i in range(40)])
    log.union(log.where("offset < 9")).write.parquet(f"{work}/log")  # made-up copies
    apps.run(apps.bets_app(logs.stream_log(spark, f"{work}/log"), f"{work}/bets", f"{work}/ck"))
    monkeypatch.delattr(logs, "classify_bets")
    apps.run(apps.table_app(apps.decoded_bets(spark, f"{work}/bets"), f"{work}/topic", f"{work}/ck-topic", "bettor"))
    totals = apps.read_table_topic(spark, f"{work}/topic").collect()
    assert {bytes(r.key).decode(): int.from_bytes(bytes(r.value), "big") for r in totals} == {
        f"u{k}": sum(range(k, 40, 4)) for k in range(4)}
