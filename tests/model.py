"""A plain-Python model of the decoding rules and of the ordered jobs, run
on the small tables to check the Spark jobs by brute force."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq


def _records(path):
    t = pq.read_table(path).to_pydict()
    seen = {}
    for i in range(len(t["offset"])):
        rid = (t["topic"][i], t["partition"][i], t["offset"][i])
        seen.setdefault(rid, {c: t[c][i] for c in t})
    return list(seen.values())


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _obj(raw):
    if raw is None or len(raw) == 0:
        return None
    try:
        o = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return o if isinstance(o, dict) else None


def bets(data_dir):
    out = []
    for r in _records(f"{data_dir}/bet_log.parquet"):
        o = _obj(r["value"])
        if o is None or not isinstance(o.get("bettor"), str) or not isinstance(o.get("match"), str):
            continue
        if o.get("outcome") not in ("H", "D", "A") or not _is_int(o.get("amount")):
            continue
        if not (-2 ** 63 <= o["amount"] < 2 ** 63):
            continue
        odds = o.get("odds")
        if odds is not None and not (isinstance(odds, (int, float)) and not isinstance(odds, bool)):
            continue
        ts = o.get("timestamp")
        if ts is not None and not _is_int(ts):
            continue
        out.append(dict(partition=r["partition"], offset=r["offset"], log_time=r["timestamp"],
                        bettor=o["bettor"], match=o["match"], outcome=o["outcome"],
                        amount=o["amount"], odds=float(odds or 0.0), timestamp=ts or 0))
    return out


def score_records(data_dir):
    """Distinct score records as (record, decoded score or None)."""
    out = []
    for r in _records(f"{data_dir}/score_log.parquet"):
        o = _obj(r["value"])
        dec = None
        if o is not None and isinstance(o.get("event"), str) and isinstance(o.get("score"), dict):
            s = o["score"]
            h, a = s.get("home", 0), s.get("away", 0)
            ts = o.get("timestamp", 0)
            if _is_int(h) and _is_int(a) and _is_int(ts):
                dec = dict(match=o["event"], home=h, away=a, timestamp=ts)
        out.append((r, dec))
    return out


def asof(data_dir):
    events = defaultdict(list)
    for r, d in score_records(data_dir):
        if r["value"] is None and r["key"] is not None:
            t = int(r["timestamp"].timestamp() * 1_000_000) // 1000
            events[r["key"].decode()].append((t, r["partition"], r["offset"], None, None))
        elif d is not None:
            events[d["match"]].append((d["timestamp"], r["partition"], r["offset"],
                                       d["home"], d["away"]))
    for v in events.values():
        v.sort()
    res = {}
    for b in bets(data_dir):
        cur = None
        for e in events.get(b["match"], []):
            if e[0] <= b["timestamp"]:
                cur = e
        res[(b["partition"], b["offset"])] = (cur[3], cur[4]) if cur else (None, None)
    return res


def sessions(data_dir, gap=1_800_000):
    by = defaultdict(list)
    for b in bets(data_dir):
        by[b["bettor"]].append((b["timestamp"], b["amount"]))
    out = set()
    for k, xs in by.items():
        xs.sort()
        start, end, n, s = None, None, 0, 0
        for t, a in xs:
            if start is not None and t - end > gap:
                out.add((k, start, end, n, s))
                start = None
            if start is None:
                start, n, s = t, 0, 0
            end, n, s = t, n + 1, s + a
        out.add((k, start, end, n, s))
    return out


def late_drops(data_dir, size=600_000, retention=3_600_000):
    bs = sorted(bets(data_dir), key=lambda b: (b["log_time"], b["partition"], b["offset"]))
    stream, agg = None, defaultdict(lambda: [0, 0, 0])
    for b in bs:
        start = math.floor(b["timestamp"] / size) * size
        a = agg[(b["match"], start)]
        if stream is not None and start + size + retention <= stream:
            a[2] += 1
        else:
            a[0] += 1
            a[1] += b["amount"]
        stream = b["timestamp"] if stream is None else max(stream, b["timestamp"])
    return {(k[0], k[1], v[0], v[1], v[2]) for k, v in agg.items()}


def ticks(data_dir, h=3_600_000):
    by = defaultdict(list)
    for b in bets(data_dir):
        if b["timestamp"] > 0:
            by[b["match"]].append((b["timestamp"], b["amount"]))
    out = set()
    for m, xs in by.items():
        first = min(t for t, _ in xs)
        last = max(t for t, _ in xs)
        t = (first // h + 1) * h
        while t <= (last // h + 1) * h:
            sel = [a for ts, a in xs if ts < t]
            out.add((m, t, len(sel), sum(sel)))
            t += h
    return out


def resends(data_dir):
    groups = defaultdict(list)
    for r in _records(f"{data_dir}/bet_log.parquet"):
        if r["value"] is not None and len(r["value"]) > 0:
            groups[(r["key"], r["value"])].append((r["partition"], r["offset"]))
    out = set()
    for v in groups.values():
        v.sort()
        for p, o in v[1:]:
            out.add((p, o, v[0][0], v[0][1]))
    return out
