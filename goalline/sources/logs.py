"""Scanning keyed logs and decoding bets and scores.

A log is a DataFrame with the envelope ``key, value, topic, partition,
offset, timestamp``: a topic dump in Parquet, or Spark's Kafka source.  A
record is one (topic, partition, offset); an at-least-once dump may hold
identical copies of a record, which count once.

Decoding parses each value once (``from_json`` with a declared schema,
placed so the optimiser cannot copy the parse into filters) and checks the
fields with built-in expressions; no Python runs, and the scan reads only
the envelope columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline import schemas
from goalline.functions.columns import utf8_text

RECORD_ID = ["topic", "partition", "offset"]

#: Bytes of stored log whose records one task sorts.
TASK_BYTES = 8 << 20

_JSON_OPTS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": schemas.CORRUPT,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


class InvalidRecordError(ValueError):
    """A fail-fast job met a record it cannot decode."""


# ---------------------------------------------------------------- scanning

def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a log dump with the declared envelope schema.

    Decoding JSON is the costly step and runs where the scan's splits run.
    A large log has many splits; a small one written as a single row group
    has one, which would leave all but one core idle, so only then are the
    raw rows spread over the cluster's parallelism first, hashed on the
    record identity (deterministic on retry, and copies stay together).
    """
    log = spark.read.schema(schemas.ENVELOPE).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if log.rdd.getNumPartitions() < cores:
        log = log.repartition(cores, "partition", "offset")
    return log


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a table's files, of which only the names and lengths are read."""
    return spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0] or 0


def stream_log(spark: SparkSession, folder: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a folder of log files, oldest file first."""
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_path(data_dir: str, name: str) -> str:
    """Where to stream the ``<name>.parquet`` table of a data folder from, a file or a folder of files.

    Written as a pattern, since a file stream takes a plain path for a folder.
    """
    return f"{data_dir}/{{{name}}}.parquet"


def stream_table(spark: SparkSession, data_dir: str, name: str, **kw) -> DataFrame:
    """Stream one ``<name>.parquet`` table of a data folder."""
    return stream_log(spark, stream_path(data_dir, name), **kw)


def tasks_for(log: DataFrame, stored: int = 0) -> int:
    """Into how many tasks to deal whole records, so that what a task sorts does not grow with the log.

    As many as the session says, but at least two for each split and one for
    each ``TASK_BYTES`` of the ``stored`` files, since splits may grow too.
    """
    return max(int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * log.rdd.getNumPartitions(),
               -(-stored // TASK_BYTES))


def distinct_records(log: DataFrame, stored: int = 0) -> DataFrame:
    """One row per record: dump copies (same topic, partition, offset) removed.

    Rows are sorted only after they moved, not before as well.  ``stored`` is the
    size of the log's files, if known.
    """
    return log.repartition(tasks_for(log, stored), *RECORD_ID).dropDuplicates(RECORD_ID)


# ---------------------------------------------------------------- decoding

def _is_json_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def _text(value: Column) -> Column:
    return value.cast("string")


def _nothing_follows(text: Column) -> Column:
    """Whether a text that begins with a JSON object holds nothing else.

    Parsers stop at the end of the object.  If its only closing brace ends the
    text, nothing can follow; else the text must parse both as the one item of an
    array and as a member of an object, which no trailing text allows.
    """
    trimmed = F.rtrim(text)
    return F.when(F.instr(trimmed, "}") == F.length(trimmed), True).otherwise(F.coalesce(
        (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & F.json_object_keys(F.concat(F.lit('{"o":'), text, F.lit("}"))).isNotNull(), F.lit(False)))


def _parse_once(log: DataFrame, parsed: Column, name: str) -> DataFrame:
    """The envelope plus one parsed column, evaluated once per row.

    The parse sits in a one-element ``explode`` (a generator): filters on
    its fields cannot be pushed below a generator, so the optimiser cannot
    inline the parse into each condition and run it many times per row.
    """
    return log.select("key", "value", "topic", "partition", "offset",
                      F.col("timestamp").alias("log_time"),
                      F.explode(F.array(parsed)).alias(name))


def _reason(value: Column, parsed_ok: Column, fields_ok: Column) -> Column:
    """First rule a record breaks, or null when it decodes.

    ``bad_json`` means the text is not one JSON object; ``bad_field`` means
    an object whose fields break a rule.  The object test re-parses only
    rejected rows, because CASE evaluates a branch only when reached.
    """
    text = _text(value)
    is_object = F.coalesce(
        F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT"), F.lit(False))
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(F.octet_length(value) == 0, F.lit("empty"))
            .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
            .when(parsed_ok & fields_ok & _nothing_follows(text), F.lit(None).cast("string"))
            .when(~is_object | ~_nothing_follows(text), F.lit("bad_json"))
            .otherwise(F.lit("bad_field")))


def classify_bets(log: DataFrame) -> DataFrame:
    """Every log row with its decoded bet fields and a rejection ``reason``.

    A value decodes when it is UTF-8 text of one JSON object whose bettor,
    match and outcome are strings, outcome is exactly H, D or A, amount is an
    integral number within bigint, odds a number and timestamp an integral
    number.  Missing odds or timestamp read as 0; other fields are ignored.
    """
    parsed = _parse_once(
        log, F.from_json(_text(F.col("value")), schemas.BET_JSON, _JSON_OPTS), "b")
    outcome = F.col("b.outcome")
    fields_ok = F.coalesce(
        F.col(f"b.{schemas.CORRUPT}").isNull()
        & _is_json_string(F.col("b.bettor"))
        & _is_json_string(F.col("b.match"))
        & outcome.isin(*schemas.OUTCOMES)
        & F.col("b.amount").isNotNull(), F.lit(False))
    parsed_ok = F.col("b").isNotNull()
    return parsed.select(
        "key", "value", "topic", "partition", "offset", "log_time",
        F.variant_get("b.bettor", "$", "string").alias("bettor"),
        F.variant_get("b.match", "$", "string").alias("match"),
        outcome.alias("outcome"),
        F.col("b.amount").alias("amount"),
        F.coalesce(F.col("b.odds"), F.lit(0.0)).alias("odds"),
        F.coalesce(F.col("b.timestamp"), F.lit(0).cast("bigint")).alias("timestamp"),
        _reason(F.col("value"), parsed_ok, fields_ok).alias("reason"),
    )


def classify_scores(log: DataFrame) -> DataFrame:
    """Every score-log row with decoded fields and a ``reason``.

    A null value is a delete of the key, marked ``delete`` rather than a
    rejection.  A score decodes when the value is one JSON object whose event
    is a string, score an object of integral home and away within int, and
    timestamp an integral number; missing home, away or timestamp read as 0.
    """
    parsed = _parse_once(
        log, F.from_json(_text(F.col("value")), schemas.SCORE_JSON, _JSON_OPTS), "s")
    fields_ok = F.coalesce(
        F.col(f"s.{schemas.CORRUPT}").isNull()
        & _is_json_string(F.col("s.event"))
        & F.col("s.score").isNotNull(), F.lit(False))
    reason = _reason(F.col("value"), F.col("s").isNotNull(), fields_ok)
    return parsed.select(
        "key", "value", "topic", "partition", "offset", "log_time",
        F.variant_get("s.event", "$", "string").alias("match"),
        F.coalesce(F.col("s.score.home"), F.lit(0)).alias("home"),
        F.coalesce(F.col("s.score.away"), F.lit(0)).alias("away"),
        F.coalesce(F.col("s.timestamp"), F.lit(0).cast("bigint")).alias("timestamp"),
        F.when(reason == "null_value", F.lit("delete")).otherwise(reason).alias("reason"),
    )


def decode_bets(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed bets of the valid records, one row per record.

    Copies are removed after decoding and projecting, so the shuffle that
    removes them moves narrow typed rows instead of raw JSON.
    """
    bets = classify_bets(log).where(F.col("reason").isNull())
    if dedupe:
        bets = bets.select("topic", *schemas.BET_COLUMNS).dropDuplicates(RECORD_ID)
    return bets.select(*schemas.BET_COLUMNS)


def decode_scores(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed cumulative scores of the valid records, one row per record."""
    scores = classify_scores(log).where(F.col("reason").isNull())
    if dedupe:
        scores = scores.select("topic", *schemas.SCORE_COLUMNS).dropDuplicates(RECORD_ID)
    return scores.select(*schemas.SCORE_COLUMNS)


def score_changes(log: DataFrame) -> DataFrame:
    """Valid scores and deletes of a score log, keyed by the record key.

    Columns: match (key text), partition, offset, log_time, is_delete, home,
    away, timestamp.  Invalid records are left out; copies are kept (they
    never change a latest-by-offset choice).
    """
    c = classify_scores(log).where(F.col("key").isNotNull()
                                   & (F.col("reason").isNull() | (F.col("reason") == "delete")))
    is_delete = F.coalesce(F.col("reason") == "delete", F.lit(False))
    return c.select(
        F.col("key").cast("string").alias("match"), "partition", "offset", "log_time",
        is_delete.alias("is_delete"),
        F.when(~is_delete, F.col("home")).alias("home"),
        F.when(~is_delete, F.col("away")).alias("away"),
        F.when(~is_delete, F.col("timestamp")).alias("timestamp"))


def rejected_records(classified: DataFrame, include_deletes: bool = False) -> DataFrame:
    """Distinct rejected records with their reason, for a quarantine table."""
    bad = classified.where(F.col("reason").isNotNull())
    if not include_deletes:
        bad = bad.where(F.col("reason") != "delete")
    return (bad.dropDuplicates(RECORD_ID)
            .select("partition", "offset", "log_time",
                    F.col("key").cast("string").alias("key"), "value", "reason"))


def fail_on_invalid(classified: DataFrame) -> DataFrame:
    """The rows unchanged (without ``reason``); an invalid row stops the job.

    The error names the record's partition and offset.  The check guards the
    ``partition`` column itself, so no optimisation can prune it or push a
    filter below it; a task fails on its first bad row and a write of the
    result commits nothing.
    """
    guarded = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.format_string(
            "invalid record at partition %d offset %d (%s)",
            F.col("partition"), F.col("offset"), F.col("reason")))
    ).otherwise(F.col("partition")).cast("int")
    cols = [guarded.alias("partition") if c == "partition" else F.col(c)
            for c in classified.columns if c != "reason"]
    return classified.select(*cols)


def inspect_records(log: DataFrame, stored: int = 0) -> DataFrame:
    """Each distinct record as text, the way a command-line log viewer prints it."""
    return distinct_records(log.select("key", "value", "topic", "partition", "offset"), stored).select(
        utf8_text("key").alias("key_text"), "partition", "offset",
        utf8_text("value").alias("value_text"),
        F.octet_length("value").alias("value_bytes"))
