"""Bets of a stream in packs: those of one match and outcome that were placed close together, as one row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Times of payload in a pack differ by less than this.
PACK_MS = 86_400_000

#: Most bets of a pack, so that a search by time opens few others.
PACK_BETS = 1_000

#: Bets that a task holds to sort them into packs.
PACKED_TOGETHER = 200_000

_KEY = ["match", "outcome"]
_BET = {"bettor": "string", "amount": "bigint", "odds": "double", "partition": "int", "offset": "bigint", "bet_ms": "bigint"}


def _packs(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in (*_KEY, "bet_ms")]).combine_chunks()
    ms, rows = table["bet_ms"].to_numpy(), np.arange(table.num_rows)
    opens = np.append(True, np.diff(ms // PACK_MS) != 0)
    for name in _KEY:
        opens[1:] |= pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
    opens |= (rows - np.maximum.accumulate(np.where(opens, rows, 0))) % PACK_BETS == 0
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(rows))
    bets = pa.StructArray.from_arrays([table[name].combine_chunks() for name in _BET], list(_BET))
    return pa.RecordBatch.from_pydict({
        **{name: table[name].take(pa.array(starts)).combine_chunks() for name in _KEY},
        "first_ms": pa.array(ms[starts]), "last_ms": pa.array(ms[ends - 1]),
        "bets": pa.ListArray.from_arrays(pa.array(np.append(starts, len(rows)), pa.int32()), bets)})


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= PACKED_TOGETHER:
            yield _packs(held)
            held, rows = [], 0
    if held:
        yield _packs(held)


def packed_bets(bets: DataFrame) -> DataFrame:
    """Packs of bets with the first and last payload time in each; ``last_time`` is the latter as a timestamp.

    How many bets share a pack depends on how they lie in the stream, never which bets there are.
    """
    fields = ", ".join(f"{name}: {kind}" for name, kind in _BET.items())
    packs = bets.select(*_KEY, *_BET).mapInArrow(
        _pack, f"match string, outcome string, first_ms bigint, last_ms bigint, bets array<struct<{fields}>>")
    return packs.withColumn("last_time", F.timestamp_millis(F.greatest("last_ms", F.lit(1).cast("bigint"))))
