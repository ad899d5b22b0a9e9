"""Laws of the writers: decoding what was published gives the bets back, a
re-keyed log keeps each bettor's order, totals survive encoding."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from goalline import session
from goalline.operators import tables
from goalline.plans import apps, betting, inputs, logs
from goalline.sources import logs as logsrc
from tests.helpers import rows
from tests.logs_builder import bet, bet_log

FIELDS = ["bettor", "match", "outcome", "amount", "odds", "timestamp"]


def test_publish_bets_round_trip(spark, data_dir):
    pub = logs.publish_bets(spark, data_dir)
    envelope = pub.select("key", "value", F.lit("bet").alias("topic"),
                          F.col("source_partition").alias("partition"),
                          F.col("source_offset").alias("offset"),
                          F.current_timestamp().alias("timestamp"))
    back = logsrc.decode_bets(envelope).select("partition", "offset", *FIELDS)
    orig = logs.read_bets(spark, data_dir).select("partition", "offset", *FIELDS)
    assert rows(back) == rows(orig)
    keys = pub.select(F.col("key").cast("string").alias("k"), "source_partition", "source_offset")
    want = orig.select(F.concat("match", F.lit(":"), "outcome").alias("k"),
                       F.col("partition").alias("source_partition"),
                       F.col("offset").alias("source_offset"))
    assert rows(keys) == rows(want)


def test_publish_scores_round_trip(spark, data_dir):
    pub = logs.publish_scores(spark, data_dir)
    envelope = pub.select("key", "value", F.lit("eventscore").alias("topic"),
                          F.col("source_partition").alias("partition"),
                          F.col("source_offset").alias("offset"),
                          F.current_timestamp().alias("timestamp"))
    cols = ["partition", "offset", "match", "home", "away", "timestamp"]
    back = logsrc.decode_scores(envelope).select(*cols)
    orig = logs.read_scores(spark, data_dir).select(*cols)
    assert rows(back) == rows(orig)


def test_rekey_keeps_bettor_order(spark, data_dir):
    r = logs.rekey_bets_by_bettor(spark, data_dir)
    bets = logs.read_bets(spark, data_dir)
    assert r.count() == bets.count()
    assert r.select("partition", "offset").distinct().count() == r.count()
    assert r.groupBy("key").agg(F.count_distinct("partition").alias("n")) \
        .where("n > 1").count() == 0
    j = r.join(bets.select(F.col("partition").alias("source_partition"),
                           F.col("offset").alias("source_offset"), "log_time"),
               ["source_partition", "source_offset"])
    w = Window.partitionBy("key").orderBy("log_time", "source_partition", "source_offset")
    bad = j.withColumn("prev", F.lag("offset").over(w)).where(F.col("prev") >= F.col("offset"))
    assert bad.count() == 0
    assert r.where(~F.col("partition").between(0, 9)).count() == 0


def test_read_back_totals(spark, data_dir):
    got = apps.read_back_totals(spark, data_dir)
    want = betting.bettor_amounts(spark, data_dir)
    for form in ("binary", "json"):
        g = got.where(F.col("form") == form).select("bettor", "total")
        assert rows(g) == rows(want)


def test_delivery_delay_quantiles_bounds(spark, data_dir):
    d = {}
    for r in logs.assign_event_time(spark, data_dir).select("partition", "delay_ms").collect():
        d.setdefault(r.partition, []).append(r.delay_ms)
    for r in logs.delivery_delay_quantiles(spark, data_dir).collect():
        xs = sorted(d[r.partition])
        n = len(xs)
        assert r.bets == n
        for q, v in ((0.5, r.p50_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_unread_bets_continues_where_it_stopped(spark, data_dir):
    folder = session.work_dir(spark, "commits")
    first = logs.unread_bets(spark, data_dir, commits_dir=folder)
    assert first.count()
    ends = inputs.bet_log(spark, data_dir).groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    assert rows(spark.read.parquet(folder).select("partition", "committed_offset")) == rows(ends)
    assert not logs.unread_bets(spark, data_dir, commits_dir=folder).count()


def test_unread_bets_passes_bad_records_at_the_end(spark):
    # Made-up log whose last records cannot be decoded.
    folder = session.work_dir(spark, "bad-end")
    bet_log(spark, [bet("x", "A-B", "H", 1), None, None]).write.parquet(f"{folder}/bet_log.parquet")
    spark.createDataFrame([], "group_id string, topic string, partition int, committed_offset long, "
                          "commit_time timestamp").write.parquet(f"{folder}/offset_commits.parquet")
    assert logs.unread_bets(spark, folder, commits_dir=f"{folder}/commits").count() == 1
    assert [r.committed_offset for r in spark.read.parquet(f"{folder}/commits").collect()] == [3]


def test_unread_positions_reach_the_scan(spark, data_dir, capsys):
    tables.unread_from(inputs.bet_log(spark, data_dir), {0: 5, 1: 7}).explain()
    pushed = capsys.readouterr().out.split("PushedFilters:")[1]
    assert "GreaterThanOrEqual(offset,5)" in pushed.splitlines()[0]
