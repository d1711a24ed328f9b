"""Helpers for reading corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from ringlake.operators.sizing import estimated_bytes
from ringlake.session import configure
from ringlake.sources.extracts import extract_path

_TASK_BYTES = 2**19
_SMALL_BYTES_PER_CORE = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return configure(spark).read.parquet(extract_path(data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across the cores, since it may be a single row group.

    Large tables, and those too small to fill two tasks, are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    if 2 * _TASK_BYTES <= size_bytes <= cores * _SMALL_BYTES_PER_CORE:
        return df.repartition(min(cores, size_bytes // _TASK_BYTES))
    return df
