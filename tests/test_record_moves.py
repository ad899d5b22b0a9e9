"""Whole records move between tasks as seldom as a job allows."""

import pytest
from pyspark.sql import functions as F

from goalline import session
from goalline.operators import ordered
from goalline.plans import logs as jobs
from goalline.sources import logs, sinks
from tests.logs_builder import T, bet, bet_log


@pytest.fixture
def no_small_joins(spark, monkeypatch):
    """Joins as between large tables."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_rekeyed_records_are_numbered_where_they_are(spark, monkeypatch, capsys, no_small_joins):
    folder = session.work_dir(spark, "rekey")
    log = bet_log(spark, [bet(f"u{i % 5}", "A-B", "H", i, 2.0, T + i) for i in range(90)])
    log.union(log.where("offset < 40")).write.parquet(f"{folder}/bet_log.parquet")  # made-up copies
    write = sinks.write_log_folder

    def explained(spark, records, *args, **kw):
        records.explain()
        return write(spark, records, *args, **kw)

    monkeypatch.setattr(sinks, "write_log_folder", explained)
    found = jobs.rekey_bets_by_bettor(spark, folder, 3).orderBy("source_offset").collect()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert [r.source_offset for r in found] == list(range(90))
    for p in range(3):
        assert [r.offset for r in found if r.partition == p] == list(range(sum(r.partition == p for r in found)))


def test_scans_in_blocks_join_nothing(spark, capsys, no_small_joins):
    rows = spark.range(60).select((F.col("id") % 2).alias("k"), "id", F.floor(F.col("id") / 7).alias("b"))
    sums = ordered.blocked_scan(rows, ["k"], ["b"], ["id"], F.col("id"), "sum", "total")
    sums.explain()
    assert "Join" not in capsys.readouterr().out
    assert {r.id: r.total for r in sums.collect()} == {i: sum(range(i % 2, i + 1, 2)) for i in range(60)}


def test_distinct_records_take_more_tasks_for_more_splits(spark):
    log = bet_log(spark, [bet("u", "A-B", "H", i) for i in range(50)])
    large = log.union(log).repartition(40)
    found = logs.distinct_records(large)
    assert found.rdd.getNumPartitions() == 80 and found.count() == 50


def test_inspected_records_take_more_tasks_for_more_splits(spark):
    log = bet_log(spark, [bet("u", "A-B", "H", i) for i in range(50)])
    seen = logs.inspect_records(log.union(log).repartition(40))
    assert seen.rdd.getNumPartitions() == 80 and seen.count() == 50


def test_inspected_records_take_more_tasks_for_larger_files(spark, monkeypatch):
    folder = session.work_dir(spark, "inspect")
    bet_log(spark, [bet(f"u{i}", "A-B", "H", i) for i in range(300)]).coalesce(1).write.parquet(f"{folder}/bet_log.parquet")
    tasks = []
    for size in (1 << 30, 200, 100):
        monkeypatch.setattr(logs, "TASK_BYTES", size)
        seen = jobs.inspect_bet_log(spark, folder)
        tasks.append(seen.rdd.getNumPartitions())
        assert seen.count() == 300
    assert tasks[0] < tasks[1] < tasks[2]
