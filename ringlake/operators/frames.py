"""Helpers for building, combining, comparing and caching DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, when


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_rows(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Build a small DataFrame from literals, e.g. the groups a report must show even when empty."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return spark.tvf.inline(array(*structs))


def classify_changes(
    after: DataFrame, before: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `merge_effect` to `after`, marking each row NEW, SAME or CHANGED relative to `before`."""
    values = struct(*after.drop(*keys).columns)
    old_values = col("_before")
    effect = (
        when(old_values.isNull(), "NEW")
        .when(old_values == values, "SAME")
        .otherwise("CHANGED")
    )
    return after.join(
        before.select(*keys, values.alias("_before")), list(keys), "left"
    ).select(*after.columns, effect.alias("merge_effect"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context. Lineage is kept, so lost blocks can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
