"""Declared schemas of the logs and records.  Nothing is inferred."""

from pyspark.sql import types as T

# The envelope of a keyed log record, as a topic dump or Spark's Kafka
# source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

CORRUPT = "_corrupt"

# JSON layout of a bet.  bettor and match are read as variants so the
# decoder can insist they are JSON strings (a plain string field would turn
# a number into text silently).  outcome can be a plain string: no other
# JSON value renders as exactly H, D or A.
BET_JSON = T.StructType([
    T.StructField("bettor", T.VariantType()),
    T.StructField("match", T.VariantType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("odds", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField(CORRUPT, T.StringType()),
])

# JSON layout of a cumulative match score.
SCORE_JSON = T.StructType([
    T.StructField("event", T.VariantType()),
    T.StructField("score", T.StructType([
        T.StructField("home", T.IntegerType()),
        T.StructField("away", T.IntegerType()),
    ])),
    T.StructField("timestamp", T.LongType()),
    T.StructField(CORRUPT, T.StringType()),
])

# Typed rows produced by the decoders.
BET_COLUMNS = ["partition", "offset", "log_time", "bettor", "match", "outcome",
               "amount", "odds", "timestamp"]
BET = ("partition int, offset bigint, log_time timestamp, bettor string, match string, outcome string, "
       "amount bigint, odds double, timestamp bigint")
SCORE_COLUMNS = ["partition", "offset", "log_time", "match", "home", "away",
                 "timestamp"]

# Outcomes of a football bet: home win, draw, away win.
OUTCOMES = ("H", "D", "A")
