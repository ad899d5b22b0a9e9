"""The betting service as a process of its own: started, stopped and started again."""

import os
import signal
import subprocess
import sys
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from goalline import session
from goalline.plans import apps as jobs
from goalline.sources import logs as sources
from goalline.streaming.service import Endpoint, Service, read_topics
from tests.helpers import duck_rows, rows

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _process(work, *more):
    command = [sys.executable, "-m", "goalline.streaming.service", "--master", "local[4]", "--bets", f"{work}/bets", "--scores",
               f"{work}/scores", "--target", f"{work}/topics", "--checkpoint", f"{work}/checkpoint", "--target-format", "json",
               "--source-option", "maxFilesPerTrigger=1", *more]
    return subprocess.Popen(command, cwd=ROOT, stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)


def _appear(paths, seconds=240):
    end = time.monotonic() + seconds
    while not all(map(os.path.exists, paths)):
        assert time.monotonic() < end, "the service wrote nothing"
        time.sleep(0.5)


def test_process_is_stopped_and_started_again(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    work = session.work_dir(spark, "service")
    bets, scores = (spark.read.parquet(f"{data}/{n}.parquet") for n in ("bet_log", "score_log"))
    bets.where("partition < 5").coalesce(1).write.parquet(f"{work}/bets")
    scores.where("partition % 2 = 1").coalesce(1).write.parquet(f"{work}/scores")
    service = _process(work, "--every", "1 second")
    _appear([f"{work}/topics/{t}/batch_id=0/_SUCCESS" for t in ("bettor-amounts", "team-amounts", "possible-frauds")])
    service.send_signal(signal.SIGTERM)
    assert service.wait(60) == 0
    bets.where("partition >= 4").coalesce(1).write.mode("append").parquet(f"{work}/bets")  # partition 4 comes again
    scores.where("partition % 2 = 0").coalesce(1).write.mode("append").parquet(f"{work}/scores")
    assert _process(work).wait(300) == 0
    got = read_topics(spark, Endpoint(f"{work}/topics", "json"))
    assert rows(got) == duck_rows(data, jobs.BETTING_SERVICE_SQL, got.columns)


def test_failing_query_is_started_again_and_then_ends_the_service(spark, data_root, monkeypatch):
    work = session.work_dir(spark, "failing-service")
    data = os.path.join(data_root, "sf0.001")
    logs = [Endpoint(data, options={"pathGlobFilter": f"{n}.parquet"}) for n in ("bet_log", "score_log")]
    service = Service(*logs, Endpoint(f"{work}/topics"), f"{work}/ck", restarts=1)
    starts = []

    def broken(session):
        starts.append(1)
        rows = logs[0].stream(session).select(F.raise_error(F.lit("made-up failure")).alias("value"))
        return service._start(session, rows, "frauds", "append", lambda batch: {"possible-frauds": batch})

    monkeypatch.setattr(service, "frauds", broken)
    with pytest.raises(PySparkException, match="made-up failure"):
        service.run(spark)
    assert len(starts) == 2 and not spark.streams.active


def test_bets_are_decoded_once_for_all_topics(spark, data_root, monkeypatch):
    decode, decoded = sources.classify_bets, []

    def counted(log):
        decoded.append(log)
        return decode(log)

    monkeypatch.setattr(sources, "classify_bets", counted)
    data = os.path.join(data_root, "sf0.001")
    got = jobs.betting_service(spark, data)
    assert len(decoded) == 1
    assert rows(got) == duck_rows(data, jobs.BETTING_SERVICE_SQL, got.columns)
