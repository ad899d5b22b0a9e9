"""Keyed-state processors for ``transformWithStateInPandas``.

Each processor receives the rows of one key in a micro-batch as pandas
frames, orders them, folds them into the key's state and emits rows.  The
work per key and batch is vectorised with pandas; state lives in the
RocksDB state store and is restored from the checkpoint after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType)

TOTALLING_STORE = "totalling-store"

RUNNING_TOTAL_OUT = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("key", StringType()), StructField("gain", LongType()),
    StructField("partition_total", LongType()),
])

GOAL_OUT = StructType([
    StructField("match", StringType()), StructField("outcome", StringType()),
    StructField("timestamp", LongType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()),
])


def _concat(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = list(rows)
    return frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)


class RunningTotal(StatefulProcessor):
    """Per key and log partition, emit each record's total so far in offset order.

    The total is kept in a value state named ``totalling-store``.  A log only
    orders records within a partition, so partitions are totalled apart.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState(TOTALLING_STORE, "total bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _concat(rows).sort_values("offset", kind="stable")
        base = int(self.total.get()[0]) if self.total.exists() else 0
        running = df["gain"].astype("int64").cumsum() + base
        self.total.update((int(running.iloc[-1]),))
        yield pd.DataFrame({"partition": df["partition"].astype("int32"),
                            "offset": df["offset"].astype("int64"),
                            "key": key[0], "gain": df["gain"].astype("int64"),
                            "partition_total": running.astype("int64")})

    def close(self) -> None:
        pass


class GoalDetector(StatefulProcessor):
    """Per match, emit a goal for each side whose count rose over the previous
    score; the previous score (0:0 at first) is keyed state.

    The state also holds the last (partition, offset) applied, so a replayed
    or copied record changes nothing.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.prev = handle.getValueState(
            "score-cache", "home int, away int, partition int, offset bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _concat(rows).sort_values(["partition", "offset"], kind="stable")
        df = df.drop_duplicates(["partition", "offset"])
        if self.prev.exists():
            h0, a0, p0, o0 = self.prev.get()
            newer = (df["partition"] > p0) | ((df["partition"] == p0) & (df["offset"] > o0))
            df = df[newer]
        else:
            h0, a0 = 0, 0
        if df.empty:
            return
        home = df["home"].astype("int64").to_numpy()
        away = df["away"].astype("int64").to_numpy()
        prev_home = pd.Series(home).shift(1, fill_value=h0).to_numpy()
        prev_away = pd.Series(away).shift(1, fill_value=a0).to_numpy()
        last = df.iloc[-1]
        self.prev.update((int(last["home"]), int(last["away"]),
                          int(last["partition"]), int(last["offset"])))
        out = []
        for side, rose in (("H", home > prev_home), ("A", away > prev_away)):
            hit = df[rose]
            if len(hit):
                out.append(pd.DataFrame({
                    "match": key[0], "outcome": side,
                    "timestamp": hit["timestamp"].astype("int64").to_numpy(),
                    "partition": hit["partition"].astype("int32").to_numpy(),
                    "offset": hit["offset"].astype("int64").to_numpy()}))
        if out:
            yield pd.concat(out, ignore_index=True)

    def close(self) -> None:
        pass


class KeyedTransform(StatefulProcessor):
    """Run a user function on each record of a key, in order, with typed state.

    ``fn(key, row, state) -> (out_key, out_value, new_state) | None`` gets the
    key tuple, the record as a dict and the state tuple (None at first);
    returning None emits nothing but may still not change state.
    ``state_schema`` is a DDL string; outputs are (out_key string, out_value
    bigint).  The user function runs once per record; keep it small.

    Calling a processor costs far more than a record does, so the stream is grouped
    by ``_share``, a hash of the key, and each share holds the states of its keys.
    """

    def __init__(self, fn: Callable, key_schema: StructType, state_schema: str, order: list[str],
                 state_name: str = "user-state"):
        self.fn, self.key_schema, self.state_schema, self.order = fn, key_schema, state_schema, order
        self.state_name = state_name

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.states = handle.getMapState(self.state_name, self.key_schema, self.state_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _concat(rows).sort_values(self.order, kind="stable")
        begun = self.states.exists()
        held, keys, values = {}, [], []
        for rec in df.to_dict("records"):
            own = tuple(rec[c] for c in self.key_schema.names)
            if own not in held:
                held[own] = tuple(self.states.getValue(own)) if begun and self.states.containsKey(own) else None
            res = self.fn(own, rec, held[own])
            if res is None:
                continue
            out_key, out_value, held[own] = res
            if out_key is not None:
                keys.append(out_key)
                values.append(out_value)
        for own, st in held.items():
            if st is not None:
                self.states.updateValue(own, tuple(st))
        if keys:
            yield pd.DataFrame({"out_key": keys, "out_value": pd.array(values, dtype="Int64")})

    def close(self) -> None:
        pass


KEYED_TRANSFORM_OUT = StructType([StructField("out_key", StringType()),
                                  StructField("out_value", LongType())])


TICK_OUT = StructType([
    StructField("match", StringType()), StructField("tick_ms", LongType()),
    StructField("bets_so_far", LongType()), StructField("stake_so_far", LongType()),
])


class HourlyTicker(StatefulProcessor):
    """Per key, report bets and stake so far at every whole tick of event
    time, from the first tick after the key's first bet to the first tick
    after its last, including ticks with no new bets.

    Bets are folded per tick into a map state (one update per distinct tick
    in a batch, not per bet).  An event-time timer fires at the next tick to
    report; it reports every tick the watermark has passed, then re-arms at
    the following tick.
    """

    def __init__(self, tick_ms: int = 3_600_000):
        self.tick_ms = tick_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getMapState("pending-ticks", "tick bigint", "n bigint, s bigint")
        self.totals = handle.getValueState("totals", "n bigint, s bigint")
        self.span = handle.getValueState("span", "next_tick bigint, last_tick bigint")

    def _arm(self, at: int) -> None:
        for t in list(self.handle.listTimers()):
            if t != at:
                self.handle.deleteTimer(t)
        if at not in list(self.handle.listTimers()):
            self.handle.registerTimer(at)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        # One frame at a time: a busy key may have more bets in a batch than fit in memory.
        per: dict[int, tuple[int, int]] = {}
        for df in rows:
            df = df[df["timestamp"] > 0]
            tick = (df["timestamp"] // self.tick_ms + 1) * self.tick_ms
            for t, n, s in df.assign(tick=tick).groupby("tick").agg(n=("amount", "size"), s=("amount", "sum")).itertuples():
                before = per.get(int(t), (0, 0))
                per[int(t)] = (before[0] + int(n), before[1] + int(s))
        if not per:
            return iter(())
        for t, (more, stake) in per.items():
            n, s = (self.pending.getValue((t,)) if self.pending.containsKey((t,)) else (0, 0))
            self.pending.updateValue((t,), (int(n) + more, int(s) + stake))
        lo, hi = min(per), max(per)
        if self.span.exists():
            nxt, last = self.span.get()
            nxt, last = min(int(nxt), lo), max(int(last), hi)
        else:
            nxt, last = lo, hi
        self.span.update((nxt, last))
        self._arm(nxt)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        wm = timerValues.getCurrentWatermarkInMs()
        nxt, last = (int(x) for x in self.span.get())
        n, s = self.totals.get() if self.totals.exists() else (0, 0)
        n, s = int(n), int(s)
        due = {int(k[0]): v for k, v in self.pending.iterator() if int(k[0]) <= min(last, wm)}
        ticks, ns, ss = [], [], []
        t = nxt
        while t <= last and t <= wm:
            if t in due:
                n += int(due[t][0])
                s += int(due[t][1])
                self.pending.removeKey((t,))
            ticks.append(t)
            ns.append(n)
            ss.append(s)
            t += self.tick_ms
        self.totals.update((n, s))
        self.span.update((t, last))
        if t <= last:
            self._arm(t)
        if ticks:
            yield pd.DataFrame({"match": key[0], "tick_ms": ticks,
                                "bets_so_far": ns, "stake_so_far": ss})

    def close(self) -> None:
        pass


ASOF_OUT = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("bettor", StringType()), StructField("match", StringType()),
    StructField("outcome", StringType()), StructField("amount", LongType()),
    StructField("timestamp", LongType()), StructField("home", IntegerType()),
    StructField("away", IntegerType()),
])

_EVENT_SCHEMA = "t bigint, partition int, offset bigint, home int, away int, is_delete boolean"
_BET_SCHEMA = ("partition int, offset bigint, bettor string, outcome string, amount bigint, "
               "timestamp bigint")


class AsOfEnricher(StatefulProcessor):
    """Per match, enrich each bet with the score current at its time.

    Input rows are bets (``kind`` 0) and score events (``kind`` 1: a score at
    its payload time, or a delete).  Both are appended to list state in bulk;
    a bet waits until the watermark passes its time, so every event at or
    before it has arrived, and is then matched to the latest such event (on
    equal times the greater partition and offset).  Events the watermark has
    passed, except the latest of them, are dropped from state.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.events = handle.getListState("score-events", _EVENT_SCHEMA)
        self.pending = handle.getListState("pending-bets", _BET_SCHEMA)

    def _arm(self, at: int) -> None:
        for t in list(self.handle.listTimers()):
            self.handle.deleteTimer(t)
        self.handle.registerTimer(at)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _concat(rows)
        ev = df[df["kind"] == 1]
        bets = df[df["kind"] == 0]
        if len(ev):
            self.events.appendList([
                (int(r.t), int(r.partition), int(r.offset),
                 None if pd.isna(r.home) else int(r.home),
                 None if pd.isna(r.away) else int(r.away), bool(r.is_delete))
                for r in ev.itertuples()])
        if len(bets):
            self.pending.appendList([
                (int(r.partition), int(r.offset), r.bettor, r.outcome, int(r.amount),
                 int(r.t)) for r in bets.itertuples()])
            waiting = [int(b[5]) for b in self.pending.get()]
            self._arm(min(waiting))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        wm = timerValues.getCurrentWatermarkInMs()
        bets = pd.DataFrame(list(self.pending.get()), columns=[
            "partition", "offset", "bettor", "outcome", "amount", "timestamp"])
        due, rest = bets[bets["timestamp"] <= wm], bets[bets["timestamp"] > wm]
        ev = pd.DataFrame(list(self.events.get()) if self.events.exists() else [],
                          columns=["t", "partition", "offset", "home", "away", "is_delete"])
        ev = ev.sort_values(["t", "partition", "offset"]).drop_duplicates("t", keep="last")
        self.pending.clear()
        if len(rest):
            self.pending.put(list(rest.itertuples(index=False, name=None)))
            self._arm(int(rest["timestamp"].min()))
        if len(ev):
            passed = ev[ev["t"] <= wm]
            keep = pd.concat([passed.tail(1), ev[ev["t"] > wm]])
            self.events.clear()
            self.events.put([(int(r.t), int(r.partition), int(r.offset),
                              None if pd.isna(r.home) else int(r.home),
                              None if pd.isna(r.away) else int(r.away), bool(r.is_delete))
                             for r in keep.itertuples()])
        if due.empty:
            return
        due = due.sort_values("timestamp")
        if len(ev):
            m = pd.merge_asof(due, ev[["t", "home", "away", "is_delete"]],
                              left_on="timestamp", right_on="t", direction="backward")
            live = ~m["is_delete"].fillna(True).astype(bool)
            home = m["home"].where(live)
            away = m["away"].where(live)
        else:
            m = due
            home = away = pd.Series([None] * len(due))
        yield pd.DataFrame({
            "partition": m["partition"].astype("int32").to_numpy(),
            "offset": m["offset"].astype("int64").to_numpy(),
            "bettor": m["bettor"].to_numpy(), "match": key[0],
            "outcome": m["outcome"].to_numpy(),
            "amount": m["amount"].astype("int64").to_numpy(),
            "timestamp": m["timestamp"].astype("int64").to_numpy(),
            "home": pd.array(home.to_numpy(), dtype="Int32"),
            "away": pd.array(away.to_numpy(), dtype="Int32")})

    def close(self) -> None:
        pass
