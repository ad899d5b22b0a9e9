"""The betting application as a program: two logs in, three topics out, until it is stopped.

    python -m goalline.streaming.service --bets LOCATION --scores LOCATION --target LOCATION --checkpoint FOLDER

Bets and scores are read as streams.  ``bettor-amounts`` and ``team-amounts`` get
each changed total as 8 bytes, ``possible-frauds`` an alert for each suspicious
bet.  Source and target are folders of files or brokers, as their formats say
(any that Spark can stream from and write to).  Bets are decoded once, by a query
that keeps them beside the checkpoints for the others.  A query that fails is started
again from its checkpoint; if it keeps failing, the program stops the others and
ends with an error.  SIGTERM and SIGINT stop it after the batches in progress are cut
off; a later start with the same checkpoint continues there.
"""

from __future__ import annotations

import argparse
import logging
import signal
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline import schemas
from goalline.functions.columns import backed_team, bytes_to_long
from goalline.session import build_session
from goalline.sources import sinks
from goalline.streaming import apps

LOG = logging.getLogger(__name__)
BETTORS, TEAMS, FRAUDS = "bettor-amounts", "team-amounts", "possible-frauds"
BROKER = "kafka"
RECORD = "key binary, value binary"
ALERT = "bettor string, match string, outcome string, amount bigint, odds double, lag bigint"


@dataclass
class Endpoint:
    """Where a topic is read or written: a location in a format, with that format's options."""

    location: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """The records of one log as a stream; the location is a path, or a topic of a broker."""
        reader = spark.readStream.format(self.format).options(**self.options)
        if self.format == BROKER:
            return reader.option("subscribe", self.location).option("startingOffsets", "earliest").load()
        return reader.schema(schemas.ENVELOPE).load(self.location)

    def writer(self, topic: Callable[[DataFrame], dict[str, DataFrame]]) -> Callable[[DataFrame, int], None]:
        """A batch function that writes records to topics; ``topic`` splits a batch among them.

        Files of a batch lie in a folder of its own, which a repeated batch writes again.
        """
        def write(batch: DataFrame, batch_id: int) -> None:
            parts = topic(batch)
            if len(parts) > 1:
                batch.persist()
            try:
                for name, records in parts.items():
                    out = records.write.format(self.format).options(**self.options)
                    if self.format == BROKER:
                        out.option("topic", name).save()
                    else:
                        out.mode("overwrite").save(f"{self.location}/{name}/batch_id={batch_id}")
            finally:
                batch.unpersist()
        return write


@dataclass
class Service:
    """The streaming queries of the application and what they share."""

    bets: Endpoint
    scores: Endpoint
    target: Endpoint
    checkpoint: str
    every: str | None = None
    """Time between batches; without it, everything present is processed and the service ends."""
    lateness: str | None = None
    """How far payload times may lag before bets and goals leave the state of the fraud query; never by default."""
    restarts: int = 3
    """How often a query may fail in a row."""
    steady_seconds: float = 600
    """A query that ran for so long starts a new count of failures."""
    stopping: threading.Event = field(default_factory=threading.Event)

    def _start(self, spark: SparkSession, rows: DataFrame, name: str, mode: str, topics: Callable) -> object:
        writer = (rows.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", f"{self.checkpoint}/{name}")
                  .foreachBatch(self.target.writer(topics)))
        return self._triggered(spark, writer)

    def _triggered(self, spark: SparkSession, writer: object, path: str | None = None) -> object:
        return apps.start(spark, writer.trigger(processingTime=self.every) if self.every else writer.trigger(availableNow=True), path)

    @property
    def decoded(self) -> str:
        """Folder of the decoded bets."""
        return f"{self.checkpoint}/decoded-bets"

    def decoding(self, spark: SparkSession) -> object:
        """The valid bets, each record once, for the other queries."""
        writer = (apps.stream_bets(self.bets.stream(spark)).select(*schemas.BET_COLUMNS).writeStream.queryName("bets")
                  .format("parquet").option("checkpointLocation", f"{self.checkpoint}/bets"))
        return self._triggered(spark, writer, self.decoded)

    def totals(self, spark: SparkSession) -> object:
        """Both total topics from one pass over the bets: each bet counts for its bettor and for the team it backs."""
        bets = apps.stream_bets(apps.decoded_bets(spark, self.decoded))
        owners = F.array(F.struct(F.lit(BETTORS).alias("topic"), F.col("bettor").alias("name")),
                         F.struct(F.lit(TEAMS).alias("topic"), backed_team().alias("name")))
        sums = (bets.select(F.explode(owners).alias("o"), "amount").where("o.name is not null")
                .groupBy("o.topic", "o.name").agg(F.sum("amount").alias("total")))
        return self._start(spark, sums, "totals", "update", lambda batch: {
            t: sinks.total_records(batch.where(F.col("topic") == t), "name") for t in (BETTORS, TEAMS)})

    def frauds(self, spark: SparkSession) -> object:
        alerts = sinks.fraud_records(apps.fraud_stream(
            apps.decoded_bets(spark, self.decoded), self.scores.stream(spark), lateness=self.lateness))
        return self._start(spark, alerts, "frauds", "append", lambda batch: {FRAUDS: batch})

    def run(self, spark: SparkSession) -> None:
        """Keep the queries running until they end, :meth:`stop` is called, or one fails too often.

        If they end by themselves, the topics follow when all bets are decoded.
        """
        decoding, topics = {"bets": self.decoding}, {"totals": self.totals, "frauds": self.frauds}
        for starts in [decoding | topics] if self.every else [decoding, topics]:
            self._keep(spark, starts)

    def _keep(self, spark: SparkSession, starts: dict[str, Callable]) -> None:
        if self.stopping.is_set():
            return
        running, since, failures = {}, {}, dict.fromkeys(starts, 0)
        try:
            for name, start in starts.items():
                running[name], since[name] = start(spark), time.monotonic()
            while running and not self.stopping.wait(0.2):
                for name, query in list(running.items()):
                    if query.isActive:
                        continue
                    if query.exception() is None:
                        del running[name]
                        continue
                    if time.monotonic() - since[name] > self.steady_seconds:
                        failures[name] = 0
                    failures[name] += 1
                    if failures[name] > self.restarts:
                        raise query.exception()
                    LOG.warning("query %s failed and is started again: %s", name, query.exception())
                    running[name], since[name] = starts[name](spark), time.monotonic()
        finally:
            for query in running.values():
                query.stop()

    def stop(self, *_: object) -> None:
        self.stopping.set()


def read_topics(spark: SparkSession, target: Endpoint) -> DataFrame:
    """The topics of a file target decoded: each total's last record, and every alert."""
    def records(topic: str) -> DataFrame:
        return spark.read.format(target.format).schema(f"{RECORD}, batch_id bigint").load(f"{target.location}/{topic}")

    def table(topic: str) -> DataFrame:
        last = apps.latest_by_batch(records(topic), "key", ["value"])
        return last.select(F.lit(topic).alias("topic"), F.col("key").cast("string").alias("key"), bytes_to_long("value").alias("amount"))

    alerts = records(FRAUDS).select(F.lit(FRAUDS).alias("topic"), F.col("key").cast("string").alias("key"),
                                    F.from_json(F.col("value").cast("string"), ALERT).alias("a")).select(
        "topic", "key", "a.amount", "a.match", "a.outcome", "a.odds", "a.lag")
    return table(BETTORS).unionByName(table(TEAMS)).unionByName(alerts, allowMissingColumns=True)


def _options(pairs: list[str]) -> dict[str, str]:
    return dict(p.split("=", 1) for p in pairs)


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m goalline.streaming.service", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--bets", required=True, help="bet log: a path, or a topic of a broker")
    parser.add_argument("--scores", required=True, help="score log, likewise")
    parser.add_argument("--target", default="", help="folder of the topics written (not for a broker)")
    parser.add_argument("--checkpoint", required=True, help="shared folder that holds the service's progress")
    parser.add_argument("--source-format", default="parquet")
    parser.add_argument("--target-format", default="parquet")
    parser.add_argument("--source-option", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--target-option", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--every", help="time between batches, such as '10 seconds'; without it, stop at the end of the logs")
    parser.add_argument("--lateness", help="see Service.lateness")
    parser.add_argument("--master", help="cluster to run on, unless spark-submit names it")
    a = parser.parse_args(arguments)
    options = _options(a.source_option)
    service = Service(Endpoint(a.bets, a.source_format, options), Endpoint(a.scores, a.source_format, options),
                      Endpoint(a.target, a.target_format, _options(a.target_option)), a.checkpoint, a.every, a.lateness)
    for number in (signal.SIGTERM, signal.SIGINT):
        signal.signal(number, service.stop)
    spark = build_session("betting-service", a.master)
    try:
        service.run(spark)
    except PySparkException:
        LOG.exception("the service ends, as a query keeps failing")
        raise SystemExit(1) from None
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
