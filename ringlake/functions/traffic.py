"""Metrics shared by the usage reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date, zeroifnull

COUNTERS = ("bytes_up", "bytes_down", "duration_seconds")


def total_event_bytes() -> Column:
    """Return an event's upload plus download bytes, treating nulls as 0."""
    return zeroifnull("bytes_up") + zeroifnull("bytes_down")


def usage_date() -> Column:
    """Return the date of `event_time` as `usage_date`."""
    return to_date("event_time").alias("usage_date")


def usage_aggregates() -> list[Column]:
    """Return the event count and each counter's sum. A sum is null if all its inputs are null."""
    return [
        count("*").alias("event_count"),
        *(F.sum(name).alias(name) for name in COUNTERS),
    ]


def usage_rollup_aggregates() -> list[Column]:
    """Return the same metrics as `usage_aggregates`, rolled up from pre-aggregated rows."""
    return [F.sum(name).alias(name) for name in ("event_count", *COUNTERS)]
