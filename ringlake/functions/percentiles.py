"""Approximate percentiles, which merge across tasks instead of collecting a whole group."""

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

# The relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 2_000


def percentiles(column: str, *percents: int) -> list[Column]:
    """Build aggregates named like `p50` from one sketch. Each result is a value in the column."""
    sketch = percentile_approx(
        column, [percent / 100 for percent in percents], _ACCURACY
    )
    return [
        sketch[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]
