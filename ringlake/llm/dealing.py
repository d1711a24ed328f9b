"""Hash keys that partition documents evenly, even if a third of them are duplicates of one row."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from ringlake.llm.expressions import temp_column_name
from ringlake.operators.joins import skew_join
from ringlake.scratch import materialize

_SLICE_BITS = 14


class Deal(NamedTuple):
    """`rows` with a hash in column `key`, and a materialized table of row `hash` and `bytes`."""

    rows: DataFrame
    key: str
    sizes: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, row_hash: Column, size: Column, max_bytes: int
    ) -> "Deal":
        """Hash the rows, salting any hash shared by multiple rows totalling over `max_bytes`.

        The n-th such row (1-based) gets `xxhash64(hash, n)`, so the hashes are independent of
        partitioning and task retries.
        """
        key = temp_column_name()

        def with_sizes(df: DataFrame) -> Deal:
            return cls(df, key, materialize(df.select(key, size).toDF("hash", "bytes")))

        unsalted = with_sizes(docs.withColumn(key, row_hash))
        is_hot = (count("*") > 1) & (F.sum("bytes") > max_bytes)
        hot_keys = (
            unsalted.sizes.groupBy("hash")
            .agg(is_hot.alias("is_crowd"))
            .filter("is_crowd")
        )
        if hot_keys.isEmpty():
            return unsalted
        hot_keys = materialize(hot_keys.select(col("hash").alias(key)))
        hot_df, other_df = (
            skew_join(unsalted.rows, hot_keys, key, how) for how in ("semi", "anti")
        )
        return with_sizes(other_df.union(_salt_keys(hot_df, key)))

    def parts(self, partition_bytes: int) -> int:
        """Return the number of partitions needed at about `partition_bytes` each."""
        return max(
            1,
            -(-(self.sizes.select(F.sum("bytes")).first()[0] or 0) // partition_bytes),
        )


def _salt_keys(df: DataFrame, key: str) -> DataFrame:
    """Salt each key with a per-key row number, computed over slices of bounded size."""
    id_col, slice_col, offset_col = (temp_column_name() for _ in range(3))
    with_ids = materialize(df.withColumn(id_col, monotonically_increasing_id()))
    sliced = with_ids.withColumn(slice_col, shiftright(id_col, _SLICE_BITS))
    offset = F.sum("count").over(Window.partitionBy(key).orderBy(slice_col)) - col(
        "count"
    )
    offsets = (
        sliced.groupBy(key, slice_col)
        .count()
        .select(key, slice_col, offset.alias(offset_col))
    )
    salt = col(offset_col) + row_number().over(
        Window.partitionBy(key, slice_col).orderBy(id_col)
    )
    salted = sliced.join(offsets, [key, slice_col]).withColumn(key, xxhash64(key, salt))
    return salted.drop(id_col, slice_col, offset_col)
