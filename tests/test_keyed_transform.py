"""A user function with typed state per key, over a log that comes in pieces.  All bets are made up."""

from goalline import session
from goalline.sources import logs
from goalline.streaming import apps
from tests.logs_builder import T, bet, bet_log


def _count_up(key, rec, held):
    n = (held[0] if held else 0) + 1
    return f"{key[0]}/{key[1]}", n * 1000 + rec["amount"], (n,)


def test_each_key_keeps_its_own_state_over_restarts(spark, monkeypatch):
    monkeypatch.setattr(apps, "KEY_SHARES", 2)  # so that keys share groups
    work = session.work_dir(spark, "counted")
    bets = [(f"u{i % 5}", "HD"[i % 2], i) for i in range(60)]
    for start in (0, 30):
        bet_log(spark, [bet(u, "A-B", o, i, 2.0, T) for u, o, i in bets[start:start + 30]], start=start).coalesce(
            1).write.mode("append").parquet(f"{work}/in")
        apps.run(apps.keyed_transform_app(logs.stream_log(spark, f"{work}/in", "*.parquet"), _count_up, ["bettor", "outcome"],
                                          "n bigint", f"{work}/out", f"{work}/ck"))
    want, seen = set(), {}
    for u, o, i in bets:
        seen[u, o] = seen.get((u, o), 0) + 1
        want.add((f"{u}/{o}", seen[u, o] * 1000 + i))
    assert {tuple(r) for r in spark.read.parquet(f"{work}/out").collect()} == want

    groups = apps.read_state(spark, f"{work}/ck", "user-state").select("key").distinct().count()
    assert groups <= 2 and len(seen) == 10  # calls do not grow with the keys
