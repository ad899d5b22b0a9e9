"""A table of messages that are each sent once, whatever is run again.

The messages of a run lie in a folder of its own, which counts once Spark has marked it
as complete.  A run that breaks off leaves nothing that readers see, and a run that is
repeated, or started again, finds what was sent and adds only the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _complete_runs(spark: SparkSession, outbox: str) -> list[str]:
    """Folders of the runs that ended."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    pattern = hadoop.Path(f"{outbox}/run=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(s.getPath().getParent().toString() for s in found or [])


def sent(spark: SparkSession, outbox: str, schema: str) -> DataFrame:
    """Every message sent so far."""
    runs = _complete_runs(spark, outbox)
    return spark.read.schema(schema).parquet(*runs) if runs else spark.createDataFrame([], schema)


def send_once(messages: DataFrame, key: Sequence[str], outbox: str) -> DataFrame:
    """Send the messages whose ``key`` was not sent before, one for each key, and return them.

    Keys are columns without nulls.  One run at a time may send to an outbox.
    """
    spark = messages.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in messages.schema)
    before = sent(spark, outbox, schema).select(*key)
    run = f"{outbox}/run={uuid.uuid4().hex}"
    messages.join(before, list(key), "left_anti").select(*messages.columns).dropDuplicates(list(key)).write.parquet(run)
    return spark.read.schema(schema).parquet(run)
