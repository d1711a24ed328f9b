"""Column expressions for per-row text processing."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    split,
    transform,
    translate,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, even if a nested lambda uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, replacing any with the same names.

    The struct goes through a generator so that later filters and projections don't recompute it.
    """
    temp_col = temp_column_name()
    exploded = df.withColumn(temp_col, explode(array(struct)))
    fields = exploded.schema[temp_col].dataType.names
    return exploded.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def text_or_empty() -> Column:
    """Return the `text` column as a string, with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, separators: str) -> Column:
    """Split `text` on the regex character class `separators` and drop empty tokens."""
    return array_remove(split(text, f"{separators}+"), "")


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    """Sum `func` over the elements of an array, returning a long."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return total(spans, lambda span: span["end"] - span["start"])
