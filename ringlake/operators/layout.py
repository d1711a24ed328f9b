"""Data clustering for partition pruning and data skipping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date, trunc

from ringlake.tables.table import DAY, MONTH


def cluster_by_day(
    df: DataFrame, time_col: Column | str, *sort_cols: str, under: Sequence[str] = ()
) -> DataFrame:
    """Add the `DAY` column, rebalance by it and sort within partitions before a write.

    AQE splits a large day into files of the advisory size, regardless of key skew, and coalesces
    small days into one task. `under` lists any parent partition columns.
    """
    dated_df = df.withColumn(DAY, to_date(time_col))
    return dated_df.hint("rebalance", DAY).sortWithinPartitions(*under, DAY, *sort_cols)


def cluster_by_month(
    df: DataFrame, time_col: Column | str, *sort_cols: str
) -> DataFrame:
    """Cluster rows for a write partitioned by `MONTH`, when daily partitions would be too small.

    A large day still gets its own files, so single-day reads can skip the rest by file statistics.
    """
    dated_df = df.withColumn(DAY, to_date(time_col)).withColumn(
        MONTH, trunc(DAY, "month")
    )
    return (
        dated_df.hint("rebalance", DAY)
        .sortWithinPartitions(MONTH, DAY, *sort_cols)
        .drop(DAY)
    )
