"""The streaming applications of the betting domain.

Every app reads keyed logs as streams (a folder of dump files here; Spark's
Kafka source has the same envelope), decodes them with the batch decoders,
and writes a topic: per-record outputs through the exactly-once file sink,
tables as changelogs written batch by batch with ``foreachBatch``.  A rerun
with the same checkpoint resumes where the last one stopped.

Dump copies are removed by record identity, however far apart they arrive: the
offsets seen stay in the query's state as ranges, and no record counts as late.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goalline import schemas
from goalline.session import ship_package
from goalline.functions.columns import bet_gain, bet_key
from goalline.operators import betting, windows
from goalline.sources import logs, sinks
from goalline.streaming import state, stores
from goalline.streaming.packs import PACK_MS, packed_bets
from goalline.streaming.seen import unseen_records

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Prepare a session for keyed-state processors: transformWithState
    needs the RocksDB state store, and the workers need this package."""
    ship_package(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB:
        spark.conf.set(key, ROCKSDB)


def run(query, fail_fast: bool = False) -> None:
    """Wait for a started query (e.g. ``availableNow``) to finish; surface errors."""
    try:
        query.awaitTermination()
    except PySparkException as exc:
        if fail_fast:
            sinks.raise_if_invalid_record(exc)
        raise


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer


# Session setting naming the number of state partitions for new streaming
# queries; by default the cluster's parallelism.
STATE_PARTITIONS = "spark.goalline.statePartitions"

# Bytes of stored log that one state partition takes in at a query's first start.
STATE_PARTITION_BYTES = 32 << 20

# Groups over which keyed_transform_app deals its keys; a checkpoint relies on it.
KEY_SHARES = 1024


def start(spark: SparkSession, writer, path: str | None = None):
    """Start a query with its state split into as many partitions as the
    cluster runs tasks at once (or ``spark.goalline.statePartitions``).

    A stateful query fixes this number in its checkpoint at first start, so
    it only matters then; a restart keeps the checkpoint's number.
    """
    n = spark.conf.get(STATE_PARTITIONS, None) or str(spark.sparkContext.defaultParallelism)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, n)
    try:
        return writer.start(path) if path else writer.start()
    finally:
        spark.conf.set(key, before)


@contextmanager
def state_for(spark: SparkSession, stored: int) -> Iterator[None]:
    """Queries first started within split their state for a log of ``stored`` bytes.

    A task sorts what its state partition gets of a batch, so with a number of
    partitions that follows the log its memory does not grow.  A session that
    sets ``spark.goalline.statePartitions`` keeps its number.
    """
    if spark.conf.get(STATE_PARTITIONS, None):
        yield
        return
    spark.conf.set(STATE_PARTITIONS, max(spark.sparkContext.defaultParallelism, -(-stored // STATE_PARTITION_BYTES)))
    try:
        yield
    finally:
        spark.conf.unset(STATE_PARTITIONS)


# ---------------------------------------------------------------- decoding

def stream_bets(log: DataFrame, lateness: str | None = None) -> DataFrame:
    """Valid bets of a streaming log, copies removed, with ``event_time``.

    Bets that :func:`bets_app` decoded before are taken as they are.
    With ``lateness``, payload time carries a watermark for later steps that
    need one, such as timers or windows; removing copies needs none.
    """
    use_rocksdb(log.sparkSession)
    bets = log if "bettor" in log.columns else unseen_records(
        logs.classify_bets(log).where(F.col("reason").isNull()).select("topic", *schemas.BET_COLUMNS)).drop("topic")
    # Spark's first watermark counts rows at the epoch as late; a bet without
    # payload time (0) is kept by clamping only this column.
    bets = bets.withColumn("event_time",
                           F.timestamp_millis(F.greatest("timestamp", F.lit(1).cast("bigint"))))
    return bets.withWatermark("event_time", lateness) if lateness else bets


def stream_scores(log: DataFrame) -> DataFrame:
    """Valid cumulative scores of a streaming score log (copies kept; goal
    detection ignores records it has already applied)."""
    return logs.classify_scores(log).where(F.col("reason").isNull()).select(
        *schemas.SCORE_COLUMNS)


# ---------------------------------------------------------------- apps

def bets_app(log: DataFrame, folder: str, checkpoint: str, once: bool = True):
    """The valid bets of a log, each record once, in a folder from which several other apps can stream.

    Decoding takes most of the time of an app, so apps that run together share it
    by :func:`decoded_bets`.
    """
    bets = stream_bets(log).select(*schemas.BET_COLUMNS)
    w = bets.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return start(log.sparkSession, _trigger(w, once), folder)


def decoded_bets(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder of :func:`bets_app`, once that has started; every app on bets takes it as its log."""
    return spark.readStream.schema(schemas.BET).parquet(folder)


def gain_app(log: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Stateless app: each bet's potential payout to the gain topic as JSON
    number text, keyed by the input key; fails on the first bad record."""
    c = logs.classify_bets(log).select(
        "key", "topic", "partition", "offset", "log_time", "amount", "odds", "reason")
    use_rocksdb(log.sparkSession)
    rows = (unseen_records(logs.fail_on_invalid(c))
            .select("key", F.encode(bet_gain().cast("string"), "UTF-8").alias("value"),
                    F.col("partition").alias("input_partition"),
                    F.col("offset").alias("input_offset")))
    w = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return start(log.sparkSession, _trigger(w, once), out)


def totalling_app(log: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Counting app: each bet's total of payout so far per key and log
    partition, kept in the keyed state ``totalling-store``.

    :func:`read_running_totals` reads the totals per key from its output.
    """
    use_rocksdb(log.sparkSession)
    g = stream_bets(log).select("partition", "offset", bet_key().alias("key"),
                                bet_gain().alias("gain"))
    totals = g.groupBy("key", "partition").transformWithStateInPandas(
        statefulProcessor=state.RunningTotal(), outputStructType=state.RUNNING_TOTAL_OUT,
        outputMode="Append", timeMode="None")
    w = totals.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return start(log.sparkSession, _trigger(w, once), out)


def read_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The counting app's output with ``running_total``: the key's total up to
    each bet in (partition, offset) order.

    A key that occurs in several partitions adds what its lower ones hold, so
    the totals do not depend on the batches in which partitions arrived.
    """
    rows = spark.read.parquet(folder)
    below = Window.partitionBy("key").orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    held = (rows.groupBy("key", "partition").agg(F.sum("gain").alias("_held"))
            .select("key", "partition", F.sum("_held").over(below).alias("_below")).where("_below is not null"))
    return rows.join(held, ["key", "partition"], "left").select(
        "partition", "offset", "key", "gain",
        (F.col("partition_total") + F.coalesce("_below", F.lit(0))).alias("running_total"))


def read_stored_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The total of each key in the counting app's state."""
    stored = read_state(spark, checkpoint, state.TOTALLING_STORE)
    return stored.groupBy(F.col("key.key").alias("key")).agg(F.sum("value.total").alias("total"))


def changelog_writer(path: str, key_col: str, value: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing each batch's changed rows to
    ``path/batch_id=N``.  Overwriting its own folder makes a retried batch
    idempotent, and batch ids order the updates of a key."""
    def write(batch: DataFrame, batch_id: int) -> None:
        value(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_by_batch(changelog: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Replay a changelog folder: each key's last update by batch id."""
    last = F.max_by(F.struct(*cols), F.col("batch_id"))
    return (changelog.groupBy(key).agg(last.alias("_l"))
            .select(key, *[F.col(f"_l.{c}").alias(c) for c in cols]))


def table_app(log: DataFrame, topic_dir: str, checkpoint: str, by: str,
              once: bool = True):
    """Bettor or team totals as a table topic: a changelog of (key bytes,
    8-byte value) records per batch.  ``by`` is 'bettor' or 'team'."""
    bets = stream_bets(log)
    if by == "team":
        totals = betting.team_amounts(bets)
    else:
        totals = betting.bettor_amounts(bets).withColumnRenamed("bettor", by)
    encode = (lambda b: sinks.total_records(b, by, "binary"))
    w = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(changelog_writer(topic_dir, by, encode)))
    return start(log.sparkSession, _trigger(w, once))


def read_table_topic(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Final state of a table topic: the last record per key."""
    return latest_by_batch(spark.read.parquet(topic_dir), "key", ["value"])


def totals_changelog_app(log: DataFrame, folder: str, checkpoint: str, once: bool = True):
    """Bettor totals as an append-only folder of per-batch updates."""
    totals = betting.bettor_amounts(stream_bets(log))
    w = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(changelog_writer(folder, "bettor", lambda b: b)))
    return start(log.sparkSession, _trigger(w, once))


def callback_app(log: DataFrame, callback: Callable[[DataFrame, int], None],
                 checkpoint: str, once: bool = True):
    """Hand each batch of bet payouts to ``callback(rows, batch_id)``."""
    g = betting.gains(stream_bets(log))
    w = g.writeStream.option("checkpointLocation", checkpoint).foreachBatch(callback)
    return start(log.sparkSession, _trigger(w, once))


def goal_stream(scores: DataFrame) -> DataFrame:
    """Goals from a score stream, with the previous score per match as state."""
    use_rocksdb(scores.sparkSession)
    return scores.groupBy("match").transformWithStateInPandas(
        statefulProcessor=state.GoalDetector(), outputStructType=state.GOAL_OUT,
        outputMode="Append", timeMode="None")


def goal_events_app(score_log: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Goal detection as a restartable stream to a folder."""
    w = (goal_stream(stream_scores(score_log)).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint))
    return start(score_log.sparkSession, _trigger(w, once), out)


def fraud_stream(bet_log: DataFrame, score_log: DataFrame, window_ms: int = 1000,
                 lateness: str | None = None) -> DataFrame:
    """Stream-stream join of bets on a team with goals of that team scored
    0..window_ms after the bet (payload times), in any arrival order.

    Without ``lateness`` both sides stay in the join's state and every pair is
    found.  With it, payload time is watermarked and state behind it is dropped;
    bets without a payload time are then late.  Bets wait in packs, which take far
    fewer entries of state than single ones.
    """
    bets = packed_bets(betting.drop_draws(stream_bets(bet_log)).withColumn("bet_ms", F.col("timestamp")))
    goals = (goal_stream(stream_scores(score_log))
             .select(F.col("match").alias("g_match"), F.col("outcome").alias("g_outcome"),
                     F.col("timestamp").alias("goal_ms"),
                     F.timestamp_millis("timestamp").alias("goal_time"),
                     F.col("offset").alias("goal_offset")))
    cond = ((F.col("match") == F.col("g_match")) & (F.col("outcome") == F.col("g_outcome"))
            & (F.col("goal_ms") >= F.col("first_ms")) & (F.col("goal_ms") - window_ms <= F.col("last_ms")))
    if lateness:
        bets, goals = bets.withWatermark("last_time", lateness), goals.withWatermark("goal_time", lateness)
        # True of all pairs above; it tells Spark when packs and goals can leave the state.
        cond &= ((F.col("goal_time") >= F.col("last_time") - F.expr(f"INTERVAL {PACK_MS} MILLISECONDS"))
                 & (F.col("goal_time") <= F.col("last_time") + F.expr(f"INTERVAL {window_ms} MILLISECONDS")))
    pairs = bets.join(goals, cond, "inner").select("match", "outcome", "goal_ms", "goal_offset", F.inline("bets"))
    lag = F.col("goal_ms") - F.col("bet_ms")
    return pairs.where((lag >= 0) & (lag <= window_ms)).select(
        "bettor", "match", "outcome", "amount", "odds", lag.alias("lag"),
        F.col("partition").alias("bet_partition"), F.col("offset").alias("bet_offset"),
        "goal_offset")


def fraud_topic_app(bet_log: DataFrame, score_log: DataFrame, out: str, checkpoint: str,
                    keyed_by: str = "bettor", once: bool = True, lateness: str | None = None):
    """Suspicious bets as a topic of JSON alerts keyed by bettor (the betting
    app) or by match:outcome (the windowed-join app)."""
    f = fraud_stream(bet_log, score_log, lateness=lateness)
    recs = sinks.fraud_records(f, keyed_by)
    w = recs.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return start(bet_log.sparkSession, _trigger(w, once), out)


def match_table(bet_log: DataFrame, score_log: DataFrame) -> DataFrame:
    """Per match, the payout sum and bet count of each outcome and its latest score record.

    Spark cannot join two updating aggregates, so both streams are unioned
    and folded by one aggregate per match; the latest score record (a delete
    included) is the one with the greatest (partition, offset).
    """
    g = stream_bets(bet_log).select(
        "match", "outcome", bet_gain().alias("gain"),
        F.lit(None).cast("boolean").alias("is_delete"), F.lit(None).cast("int").alias("home"),
        F.lit(None).cast("int").alias("away"), F.lit(None).cast("int").alias("s_partition"),
        F.lit(None).cast("bigint").alias("s_offset"))
    s = logs.score_changes(score_log).select(
        "match", F.lit(None).cast("string").alias("outcome"),
        F.lit(None).cast("bigint").alias("gain"), "is_delete", "home", "away",
        F.col("partition").alias("s_partition"), F.col("offset").alias("s_offset"))
    aggs = []
    for o in ("H", "D", "A"):
        on = F.col("outcome") == o
        aggs += [F.sum(F.when(on, F.col("gain"))).alias(f"gain_{o}"),
                 F.count(F.when(on, F.lit(1))).alias(f"bets_{o}")]
    latest = F.max_by(F.struct("is_delete", "home", "away"),
                      F.when(F.col("s_offset").isNotNull(),
                             F.struct("s_partition", "s_offset")))
    return g.unionByName(s).groupBy("match").agg(*aggs, latest.alias("score"))


def match_outcomes(table: DataFrame) -> DataFrame:
    """``match, outcome, total_gain, score`` for each outcome with bets, from rows of :func:`match_table`."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(f"gain_{o}").alias("total_gain"),
                 F.col(f"bets_{o}").alias("bets")) for o in ("H", "D", "A")]))
    return table.select("match", "score", rows.alias("r")).where(F.col("r.bets") > 0).select(
        "match", "r.outcome", F.col("r.total_gain").cast("bigint").alias("total_gain"), "score")


def tables_app(bet_log: DataFrame, score_log: DataFrame, folder: str, checkpoint: str,
               once: bool = True):
    """Payout totals per (match, outcome) joined with the latest score of the
    match, both changing tables.

    Changed matches are written per batch; the joined table is the replay of
    that changelog.
    """
    w = (match_table(bet_log, score_log).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(changelog_writer(folder, "match", lambda b: b)))
    return start(bet_log.sparkSession, _trigger(w, once))


def read_tables_app(spark: SparkSession, folder: str, how: str = "inner") -> DataFrame:
    """The joined table from the tables app's changelog: ``inner`` keeps
    totals whose match has a current score, ``left`` keeps every total with
    null scores where the match has none (or was deleted)."""
    cols = [f"{k}_{o}" for o in ("H", "D", "A") for k in ("gain", "bets")] + ["score"]
    last = latest_by_batch(spark.read.parquet(folder), "match", cols)
    current = F.col("score").isNotNull() & ~F.coalesce(F.col("score.is_delete"), F.lit(False))
    if how == "inner":
        last = last.where(current)
    elif how != "left":
        raise ValueError(f"unknown join {how!r}")
    return match_outcomes(last).withColumn("score", F.when(current, F.col("score"))).select(
        "match", "outcome", "total_gain", "score.home", "score.away")


def payout_feed_app(bet_log: DataFrame, score_log: DataFrame, topic_dir: str, checkpoint: str, once: bool = True):
    """Payout totals with the score of the match as a keyed log of changes.

    When a match changes while it has a score, each of its outcomes with bets gets
    a record ``match:outcome`` with total and score; when its score is deleted, they
    get records without a value.
    """
    def records(changed: DataFrame) -> DataFrame:
        value = F.to_json(F.struct("total_gain", "score.home", "score.away"))
        return match_outcomes(changed.where("score is not null")).select(
            bet_key().cast("binary").alias("key"), F.when(~F.col("score.is_delete"), value).cast("binary").alias("value"))

    w = (match_table(bet_log, score_log).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(changelog_writer(topic_dir, "key", records)))
    return start(bet_log.sparkSession, _trigger(w, once))


def read_payout_feed(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The last record of each key of the payout feed; ``deleted`` where it has no value."""
    fields = F.from_json(F.col("value").cast("string"), "total_gain bigint, home int, away int")
    return read_table_topic(spark, topic_dir).select(
        F.col("key").cast("string").alias("key"), F.col("value").isNull().alias("deleted"), fields.alias("v")).select(
        "key", "deleted", "v.total_gain", "v.home", "v.away")


def stored_function_app(log: DataFrame, function: stores.StoredFunction, by: str, out: str, checkpoint: str,
                        once: bool = True):
    """Run a user function with a keyed store over the bets of each ``by``, to a folder of its rows."""
    rows = stream_bets(log).withColumn("log_micros", F.unix_micros("log_time")).drop("event_time", "log_time")
    res = rows.groupBy(by).transformWithStateInPandas(
        statefulProcessor=stores.StoredFunctionProcessor(function), outputStructType=function.output,
        outputMode="Append", timeMode="None")
    w = res.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return start(log.sparkSession, _trigger(w, once), out)


def keyed_transform_app(log: DataFrame, fn: Callable, key_cols: list[str],
                        state_schema: str, out: str, checkpoint: str,
                        order: tuple[str, ...] = ("partition", "offset"),
                        state_name: str = "user-state", once: bool = True):
    """Run a user function on each bet with typed state per key; its output
    may change both key and value."""
    use_rocksdb(log.sparkSession)
    bets = stream_bets(log)
    shares = bets.withColumn("_share", F.pmod(F.xxhash64(*key_cols), F.lit(KEY_SHARES)))
    res = shares.groupBy("_share").transformWithStateInPandas(
        statefulProcessor=state.KeyedTransform(fn, bets.select(*key_cols).schema, state_schema, list(order), state_name),
        outputStructType=state.KEYED_TRANSFORM_OUT, outputMode="Append", timeMode="None")
    w = res.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return start(log.sparkSession, _trigger(w, once), out)


def read_state(spark: SparkSession, checkpoint: str, state_name: str) -> DataFrame:
    """Keyed state of a finished streaming job, read from its checkpoint."""
    return (spark.read.format("statestore").option("path", checkpoint)
            .option("stateVarName", state_name).load())


def hourly_ticks_app(log: DataFrame, out: str, checkpoint: str,
                     lateness: str = "1 hour", once: bool = True):
    """Each match's bets and stake so far at every whole hour of payload time,
    reported by event-time timers that re-arm after each firing.

    A tick is reported once the watermark passes it, ``lateness`` behind the latest
    bet, and bets later than that are dropped.  A bounded stream therefore needs a
    later record (on any match) to release its last ticks, and a log that is not in
    order of time needs a lateness that spans it.
    """
    use_rocksdb(log.sparkSession)
    bets = stream_bets(log, lateness).select(
        "match", "amount", "timestamp", "event_time")
    ticks = bets.groupBy("match").transformWithStateInPandas(
        statefulProcessor=state.HourlyTicker(), outputStructType=state.TICK_OUT,
        outputMode="Append", timeMode="EventTime")
    w = (ticks.select("match", F.timestamp_millis("tick_ms").alias("tick"),
                      "bets_so_far", "stake_so_far")
         .writeStream.format("parquet").option("checkpointLocation", checkpoint))
    return start(log.sparkSession, _trigger(w, once), out)


def stake_windows_app(log: DataFrame, folder: str, checkpoint: str, size: str = "10 minutes",
                      time_source: str = "payload", once: bool = True):
    """Stake windows per match by a chosen clock (see :func:`windows.clock`), as a
    changelog of window totals.  No bet is late: a window takes bets whenever they come."""
    totals = windows.window_totals(stream_bets(log), size, time_source=time_source)
    w = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(changelog_writer(folder, "match", lambda b: b)))
    return start(log.sparkSession, _trigger(w, once))


def retained_windows_app(log: DataFrame, out: str, checkpoint: str, size: str = "10 minutes",
                         retention: str = "1 hour", once: bool = True):
    """Stake windows per match that accept late bets while the watermark
    (greatest payload time seen, minus ``retention``) has not passed the
    window end; later bets are dropped.  Windows are emitted once final
    (append mode).  Spark moves the watermark between micro-batches, so
    lateness is judged per batch; the query's progress reports the rows
    dropped (``numRowsDroppedByWatermark``)."""
    bets = stream_bets(log, retention)
    totals = (bets.groupBy("match", F.window("event_time", size).alias("w"))
              .agg(F.count(F.lit(1)).alias("bets"), F.sum("amount").alias("stake"))
              .select("match", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "bets", "stake"))
    w = totals.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return start(log.sparkSession, _trigger(w, once), out)


def asof_app(bet_log: DataFrame, score_log: DataFrame, out: str, checkpoint: str,
             lateness: str = "1 hour", once: bool = True):
    """Every bet enriched with the score of its match current at its time, as
    both streams arrive; later score changes never alter an emitted bet.

    Bets and score events (valid scores at payload time, deletes at record
    time) are unioned and folded per match by :class:`AsOfEnricher`; a bet
    is emitted once the watermark passes it.
    """
    use_rocksdb(bet_log.sparkSession)
    bets = stream_bets(bet_log, lateness).select(
        "match", F.lit(0).alias("kind"), F.col("timestamp").alias("t"), "partition", "offset",
        F.lit(None).cast("int").alias("home"), F.lit(None).cast("int").alias("away"),
        F.lit(False).alias("is_delete"), "bettor", "outcome", "amount", "event_time")
    ch = logs.score_changes(score_log)
    t = F.when(F.col("is_delete"), F.unix_millis("log_time")).otherwise(F.col("timestamp"))
    scores = (ch.select(
        "match", F.lit(1).alias("kind"), t.alias("t"), "partition", "offset", "home", "away",
        "is_delete", F.lit(None).cast("string").alias("bettor"),
        F.lit(None).cast("string").alias("outcome"), F.lit(None).cast("bigint").alias("amount"),
        F.timestamp_millis(F.greatest(t, F.lit(1).cast("bigint"))).alias("event_time"))
        .withWatermark("event_time", lateness))
    both = bets.unionByName(scores)
    res = both.groupBy("match").transformWithStateInPandas(
        statefulProcessor=state.AsOfEnricher(), outputStructType=state.ASOF_OUT,
        outputMode="Append", timeMode="EventTime")
    w = res.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return start(bet_log.sparkSession, _trigger(w, once), out)
