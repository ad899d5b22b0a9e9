"""goalline: keyed event-stream analytics for sports-betting logs on Spark.

Bets and match scores arrive as keyed logs (topic dumps with the columns
key, value, topic, partition, offset, timestamp).  The package decodes them,
computes payouts, totals and running totals, detects goals, flags bets placed
just before a goal, and offers the generic operators underneath: log
decoding with quarantine, latest-value tables, interval and as-of joins,
time windows, ordered scans that survive hot keys, and keyed streaming state.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
