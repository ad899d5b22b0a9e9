"""Applications lose no record when a log arrives partition by partition, and
decoders accept one JSON object and nothing more."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from goalline import session
from goalline.plans import betting, inputs, matches
from goalline.sources import logs, sinks
from goalline.streaming import apps
from tests.helpers import rows
from tests.logs_builder import T, make_log


@pytest.fixture(scope="module")
def by_partition(spark, data_root):
    """Both logs of the odd table as files of one partition each, copies in a last file."""
    data = os.path.join(data_root, "odd")
    work = session.work_dir(spark, "by-partition")
    for name in ("bet_log", "score_log"):
        log = spark.read.parquet(f"{data}/{name}.parquet")
        for p in sorted(r[0] for r in log.select("partition").distinct().collect()):
            log.where(F.col("partition") == p).coalesce(1).write.mode("append").parquet(f"{work}/{name}")
        log.where("offset % 50 = 0").coalesce(1).write.mode("append").parquet(f"{work}/{name}")
    return data, work


def _stream(spark, work, name):
    return logs.stream_log(spark, f"{work}/{name}", "*.parquet", max_files_per_trigger=1)


def test_table_app_is_complete(spark, by_partition):
    data, work = by_partition
    apps.run(apps.table_app(_stream(spark, work, "bet_log"), f"{work}/topic", f"{work}/ck-table", "bettor"))
    got = apps.read_table_topic(spark, f"{work}/topic")
    totals = sinks.decode_totals(got, "binary").select("name", "total")
    want = betting.bettor_amounts(spark, data)
    assert rows(totals) == rows(want.select(*want.columns[:2]))


def test_fraud_app_is_complete(spark, by_partition):
    data, work = by_partition
    apps.run(apps.fraud_topic_app(_stream(spark, work, "bet_log"), _stream(spark, work, "score_log"),
                                  f"{work}/frauds", f"{work}/ck-frauds"))
    want = sinks.fraud_records(matches.possible_frauds(spark, data))
    assert rows(spark.read.parquet(f"{work}/frauds").select("key", "value")) == rows(want)


@pytest.mark.parametrize("batches", [1, 4])
def test_running_totals_do_not_depend_on_batches(spark, data_root, batches):
    data = os.path.join(data_root, "odd")
    work = session.work_dir(spark, "log-time")
    log = spark.read.parquet(f"{data}/bet_log.parquet").withColumn(
        "_batch", F.ntile(batches).over(Window.orderBy("timestamp", "partition", "offset")))
    for i in range(1, batches + 1):
        log.where(F.col("_batch") == i).drop("_batch").coalesce(1).write.mode("append").parquet(f"{work}/bet_log")
    apps.run(apps.totalling_app(_stream(spark, work, "bet_log"), f"{work}/out", f"{work}/ck"))
    want = betting.running_gain_total(spark, data)
    assert rows(apps.read_running_totals(spark, f"{work}/out")) == rows(want)
    stored = apps.read_stored_totals(spark, f"{work}/ck")
    assert rows(stored) == rows(want.groupBy("key").agg(F.sum("gain")))


@pytest.mark.parametrize("change, reason", [
    ("{}", None), ("{}  ", None), ("{} xyz", "bad_json"), ("{}{}", "bad_json"), ("{}] [{}", "bad_json"),
    ("{}, \"x\": {}", "bad_json"), ("{}}} x", "bad_json"), ("{}\0", "bad_json"), ("single", "bad_json")])
def test_value_is_one_object(spark, change, reason):
    # Deliberately corrupted text, made up for the test.
    one = '{"bettor":"x","match":"A-B","outcome":"H","amount":1,"odds":2.0,"timestamp":%d}' % T
    text = one.replace('"', "'") if change == "single" else change.replace("{}", one)
    log = make_log(spark, [text.encode()])
    assert [r.reason for r in logs.classify_bets(log).select("reason").collect()] == [reason]


def test_log_partition_is_written_by_several_tasks(spark, data_root):
    bets = inputs.bets(spark, os.path.join(data_root, "sf0.001"))
    path = session.work_dir(spark, "several-files")
    written = sinks.write_log_folder(spark, sinks.bet_records(bets.withColumn("partition", F.lit(1))), "bet", path)
    assert written.select(F.input_file_name()).distinct().count() > 1
