"""Copies are removed from streams with a state that grows with gaps, not with records."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from goalline import session
from goalline.sources import logs
from goalline.streaming import apps
from goalline.streaming.seen import Ranges, _pack, _unpack
from tests.logs_builder import T, bet, bet_log


def test_ranges_equal_a_set():
    draw = random.Random(3)
    ranges, seen = Ranges(), set()
    for _ in range(200):
        values = np.array([draw.randrange(-40, 400) for _ in range(draw.randrange(1, 12))])
        assert ranges.holds(values).tolist() == [v in seen for v in values.tolist()]
        ranges.add(values[~ranges.holds(values)])
        seen |= set(values.tolist())
        ranges = Ranges(ranges.pack())
        assert [v for a, b in zip(ranges.starts, ranges.ends, strict=True) for v in range(a, b)] == sorted(seen)
        assert (ranges.starts[1:] > ranges.ends[:-1]).all()


def test_state_of_a_log_without_gaps_is_one_range(spark):
    work = session.work_dir(spark, "seen")
    log = bet_log(spark, [bet(f"u{i % 7}", "A-B", "H", 1, 2.0, T + i) for i in range(600)])
    for part in ("offset % 3 = 1", "offset < 300", "offset >= 200"):  # made-up overlapping deliveries
        log.where(part).coalesce(1).write.mode("append").parquet(f"{work}/in")
        source = logs.stream_log(spark, f"{work}/in", "*.parquet", max_files_per_trigger=1)
        apps.run(apps.table_app(source, f"{work}/topic", f"{work}/ck", "bettor"))
    totals = apps.read_table_topic(spark, f"{work}/topic")
    assert sum(int.from_bytes(bytes(r.value), "big") for r in totals.collect()) == 600
    stored = (spark.read.format("statestore").option("path", f"{work}/ck").option("operatorId", 1)
              .option("stateVarName", "seen-offsets").load().select(F.col("value.ranges").alias("r")).collect())
    assert [bytes(r.r) for r in stored] == [np.array([0, 600]).tobytes()]


def test_records_are_sorted_as_packs():
    rows = pa.table({"topic": ["bet"] * 900, "partition": pa.array([i % 3 for i in range(900)], pa.int32()),
                     "offset": list(range(900)), "bettor": [f"u{i}" for i in range(900)]})
    [packs] = _pack(iter(rows.to_batches(max_chunksize=100)))
    assert packs["partition"].to_pylist() == [0, 1, 2] and packs.nbytes < rows.nbytes
    new = pa.array([np.array([i % 2 == 0 for i in range(300)]).tobytes()] * 3)  # every other record is a copy
    left = pa.Table.from_batches(_unpack([pa.RecordBatch.from_arrays([packs["records"], new], ["records", "new"])]))
    assert sorted(left["offset"].to_pylist()) == [o for o in range(900) if o // 3 % 2 == 0]
    assert left.schema == rows.schema
