"""Event-time window aggregations.

Streaming queries emit each window once, when it closes; batch queries return all windows. A window
closes once the maximum `event_time` is one watermark delay past its end.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros, window

from ringlake.streaming.runs import WATERMARK_DELAY

# Spark's watermark starts at the Unix epoch and would drop events from devices with clocks set
# before 1970. Windows are therefore computed on timestamps shifted forward by exactly 2,000 years.
_WATERMARK_COLUMN = "_clock"
_WATERMARK_OFFSET = timedelta(days=730_485)


def window_totals(
    events: DataFrame,
    group_by: Sequence[str],
    aggs: Sequence[Column],
    duration: str,
    slide: str | None = None,
) -> DataFrame:
    """Aggregate by group and window, from `window_start` (inclusive) to `window_end` (exclusive)."""
    grouped = (
        _with_watermark(events)
        .groupBy(window(_WATERMARK_COLUMN, duration, slide), *group_by)
        .agg(*aggs)
    )
    bounds = [
        _shift_timestamp(col("window")[bound], -_WATERMARK_OFFSET).alias(
            f"window_{bound}"
        )
        for bound in ("start", "end")
    ]
    return grouped.select(*bounds, *grouped.drop("window").columns)


def _with_watermark(events: DataFrame) -> DataFrame:
    shifted = events.withColumn(
        _WATERMARK_COLUMN, _shift_timestamp(col("event_time"), _WATERMARK_OFFSET)
    )
    return shifted.withWatermark(
        _WATERMARK_COLUMN, f"{WATERMARK_DELAY.total_seconds()} seconds"
    )


def _shift_timestamp(timestamp: Column, offset: timedelta) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )
