"""Small keyed logs built in tests.  All names, matches and values here are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from goalline import schemas

T = 1_700_000_000_000


def _ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).replace(tzinfo=None)


def bet(bettor, match, outcome, amount, odds=None, timestamp=None, **extra):
    d = {"bettor": bettor, "match": match, "outcome": outcome, "amount": amount}
    if odds is not None:
        d["odds"] = odds
    if timestamp is not None:
        d["timestamp"] = timestamp
    d.update(extra)
    return d


def score(event, home, away, timestamp):
    return {"event": event, "score": {"home": home, "away": away}, "timestamp": timestamp}


def make_log(spark, values, topic="bet", key_fn=None, partition=0, start=0, log_ms=None):
    """A log of the given values (dicts become JSON; bytes or None kept) at
    consecutive offsets of one partition."""
    out = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            key = key_fn(v) if key_fn else None
            raw = json.dumps(v).encode()
        else:
            key, raw = None, v
        ts = (log_ms if log_ms is not None else T) + i
        out.append((key.encode() if key else None, raw, topic, partition, start + i, _ts(ts)))
    return spark.createDataFrame(out, schemas.ENVELOPE)


def bet_log(spark, bets, **kw):
    return make_log(spark, bets, "bet", lambda b: f"{b.get('match')}:{b.get('outcome')}", **kw)


def score_log(spark, scores, **kw):
    return make_log(spark, scores, "eventscore", lambda s: s.get("event"), **kw)
