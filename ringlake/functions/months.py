"""Calendar month helpers. A month is represented by the date of its first day."""

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, sequence, trunc, when


def month_of(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp, "month")


def first_month_from(timestamp: Column) -> Column:
    """Return the first month that starts at or after `timestamp`.

    A period contains the month starts from `first_month_from(start)` (inclusive) to
    `first_month_from(end)` (exclusive).
    """
    return add_months(month_of(timestamp - expr("INTERVAL 1 MICROSECOND")), 1)


def month_range(start: Column, end: Column) -> Column:
    """Return an array of months from `start` to `end` inclusive; null if the range is empty."""
    return when(start <= end, sequence(start, end, expr("INTERVAL 1 MONTH")))
