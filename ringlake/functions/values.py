"""Casts for raw values. Unparseable values become null so a data quality rule can catch them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, instr, lit, trim, upper, when

AMOUNT_TYPE = "decimal(18,2)"
AMOUNT_TOTAL_TYPE = "decimal(28,2)"


def instant(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp."""
    return when(_starts_with_year(text), text.try_cast("timestamp"))


def calendar_date(text: Column) -> Column:
    """Parse the leading ISO date, ignoring any time and UTC offset."""
    return when(_starts_with_year(text), text.try_cast("date"))


def cents(number: Column) -> Column:
    """Cast to a two-decimal amount, rounding half away from zero; null if too large or not finite."""
    return number.try_cast(AMOUNT_TYPE)


def code(text: Column, usual: Sequence[str] = ()) -> Column:
    """Trim and uppercase a status or type code. Values in `usual` skip normalization."""
    return when(text.isin(*usual), text).otherwise(upper(trim(text)))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Sum decimal amounts, returning 0 if there are none."""
    return sum_or_zero(amount).cast(AMOUNT_TOTAL_TYPE)


def _starts_with_year(text: Column) -> Column:
    """Check for a year prefix, as Spark would cast "10:15" to a time today and "202501" to a year."""
    return (instr(text, "-") == 5) | text.rlike(r"^\s+\d{4}-")
