"""Rings, breached limits and alerts on small made-up rows, against plain loops."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from goalline import session
from goalline.operators import breaches, rings
from goalline.plans import risk
from goalline.sources import logs, outbox
from tests.logs_builder import T, bet, bet_log


def _rings(acts, least=2):
    """Members to (ring, size, links), comparing every pair."""
    sets = defaultdict(set)
    for member, event in acts:
        sets[member].add(event)
    links = {m: {o for o in sets if o != m and (n := len(sets[m] & sets[o])) >= least and 2 * n >= max(len(sets[m]), len(sets[o]))}
             for m in sets}
    result = {}
    for member in links:
        ring, todo = set(), [member]
        while todo:
            if (m := todo.pop()) not in ring:
                ring.add(m)
                todo += links[m]
        if links[member]:
            result[member] = (min(ring), len(ring), len(links[member]))
    return result


@pytest.mark.parametrize("seed", [1, 2])
def test_rings_equal_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(rings, "BLOCK", 5)
    monkeypatch.setattr(rings.overlapping_sets, "__defaults__", (2, 5))
    draw = random.Random(seed)
    acts = [(f"é{m}" if m % 9 == 0 else f"m{m}", f"e{draw.choice([0, 0, 1, draw.randrange(60)])}") for m in range(120)
            for _ in range(draw.choice([1, 2, 3, 5, 9]))]
    acts += [(f"twin{i}", e) for i in range(30) for e in ("e0", "x1", "x2")]
    acts += [(f"busy{i}", f"e{e}") for i in range(3) for e in range(i, 50)]
    got = rings.rings(spark.createDataFrame(acts, "who string, what string"), "who", "what")
    assert {r.who: (r.ring, r.ring_size, r.links) for r in got.collect()} == _rings(acts)


@pytest.mark.parametrize("block_ms", [1, 7, 1_000_000_000])
def test_breaches_equal_a_loop(spark, block_ms):
    draw = random.Random(5)
    bets = [bet("b", draw.choice(["A-B", "A-B", "C-D"]), draw.choice("HDA"), draw.randrange(-3, 40), draw.choice([1.1, 2.0, 3.5]), T)
            for _ in range(400)]
    rows = logs.decode_bets(bet_log(spark, bets))
    want, state = {}, defaultdict(lambda: [0, 0, {"H": 0, "D": 0, "A": 0}])
    for i, b in enumerate(bets):
        match = state[b["match"]]
        match[0] += 1
        match[1] += b["amount"]
        match[2][b["outcome"]] += math.floor(b["amount"] * b["odds"] + 0.5)
        for o, gain in match[2].items():
            if match[1] - gain < -60:
                want.setdefault((b["match"], o), (i, match[0], match[1], match[1] - gain))
    got = {(r.match, r.outcome): (r.offset, r.bets_so_far, r.stake_so_far, r.net)
           for r in breaches.liability_breaches(rows, 60, block_ms).collect()}
    assert got == want and got


def test_no_alert_is_sent_twice(spark, data_root):
    box = session.work_dir(spark, "alerts")
    data = f"{data_root}/odd"
    first = risk.fraud_alerts_dedup(spark, data, box)
    broken = f"{box}/run=broken"  # what a run that broke off leaves: rows, but no mark of completion
    first.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(broken)
    assert first.count() > 0
    assert risk.fraud_alerts_dedup(spark, data, box).count() == 0
    more = first.limit(3).withColumn("bet_offset", -F.col("bet_offset")).unionByName(first)
    assert outbox.send_once(more, ["bet_partition", "bet_offset"], box).count() == 3
    sent = outbox.sent(spark, box, "bet_partition int, bet_offset bigint")
    assert sent.count() == sent.distinct().count() == first.count() + 3
