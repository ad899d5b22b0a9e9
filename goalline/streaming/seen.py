"""Removal of repeated log records from a stream, with the offsets seen kept as ranges.

A record is one (topic, partition, offset).  Neighbouring offsets are merged into
one range, so the state of a log without gaps is a single range per partition,
however many records it has, and a late copy is still known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Offsets alike but for so many low bits share a key of the state.  It only spreads a log with very wide gaps over tasks.
SPAN_BITS = 44

#: Records that a task holds to sort them into packs.
PACKED_TOGETHER = 200_000


class Ranges:
    """Disjoint half-open ranges of integers, in order."""

    def __init__(self, packed: bytes = b""):
        self.starts, self.ends = np.frombuffer(packed, np.int64).reshape(2, -1)

    def pack(self) -> bytes:
        return np.concatenate([self.starts, self.ends]).tobytes()

    def holds(self, values: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(len(values), bool)
        at = np.searchsorted(self.starts, values, "right") - 1
        return (at >= 0) & (values < self.ends[at])

    def add(self, values: np.ndarray) -> None:
        """Add values that no range holds yet."""
        values = np.unique(values)
        starts, ends = np.concatenate([self.starts, values]), np.concatenate([self.ends, values + 1])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
        opens = np.append(True, starts[1:] > ends[:-1])[:len(starts)]
        self.starts, self.ends = starts[opens], ends[np.append(opens[1:], True)[:len(opens)]]


class UnseenRecords(StatefulProcessor):
    """Of the packs of one log partition, tell the records whose offsets have not come before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.ranges = handle.getValueState("seen-offsets", "ranges binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        seen = Ranges(bytes(self.ranges.get()[0]) if self.ranges.exists() else b"")
        for frame in rows:
            packs = [np.frombuffer(p, np.int64) for p in frame["offsets"]]
            offsets = np.concatenate(packs)
            new = ~(pd.Series(offsets).duplicated().to_numpy() | seen.holds(offsets))
            if new.any():
                seen.add(offsets[new])
                parts = np.split(new, np.cumsum([len(p) for p in packs])[:-1])
                some = [part.any() for part in parts]
                yield pd.DataFrame({"records": frame["records"].to_numpy()[some],
                                    "new": [part.tobytes() for part in parts if part.any()]})
        self.ranges.update((seen.pack(),))

    def close(self) -> None:
        pass


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of the same log partition and span as one row, with their offsets beside them."""
    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        keys = table.select(["topic", "partition"]).to_pandas()
        keys["span"] = table["offset"].to_numpy() >> SPAN_BITS
        group = keys.groupby(["topic", "partition", "span"], sort=False).ngroup().to_numpy()
        order = np.argsort(group, kind="stable")
        table = table.take(order).combine_chunks()
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        offsets, records = table["offset"].to_numpy(), []
        for start, end in zip(starts, [*starts[1:], len(order)], strict=True):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
                out.write_table(table.slice(start, end - start))
            records.append(sink.getvalue().to_pybytes())
        firsts = keys.iloc[order[starts]]
        return pa.RecordBatch.from_pydict({
            "topic": pa.array(firsts["topic"], pa.string()), "partition": pa.array(firsts["partition"], pa.int32()),
            "span": pa.array(firsts["span"], pa.int64()),
            "offsets": pa.array([o.tobytes() for o in np.split(offsets, starts[1:])], pa.binary()),
            "records": pa.array(records, pa.binary())})

    held, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= PACKED_TOGETHER:
            yield packed(held)
            held, rows = [], 0
    if held:
        yield packed(held)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for records, new in zip(batch["records"], batch["new"], strict=True):
            table = pa.ipc.open_stream(records.as_buffer()).read_all()
            yield from table.filter(pa.array(np.frombuffer(new.as_buffer(), bool))).to_batches()


def unseen_records(log: DataFrame) -> DataFrame:
    """The rows of a stream with topic, partition and offset, one for each record whenever its copies arrive.

    Records travel in compressed packs, so that sorting them by log partition takes little memory.
    """
    packs = log.mapInArrow(_pack, "topic string, partition int, span bigint, offsets binary, records binary")
    return packs.groupBy("topic", "partition", "span").transformWithStateInPandas(
        statefulProcessor=UnseenRecords(), outputStructType="records binary, new binary", outputMode="Append",
        timeMode="None").mapInArrow(_unpack, log.schema)
