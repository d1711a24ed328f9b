"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `rank_col`.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits at
    most `limit` rows per key, so a hot key cannot overload a reducer.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. `order` should break all ties between non-identical rows."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")
