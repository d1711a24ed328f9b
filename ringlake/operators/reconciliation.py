"""Reconciliation of actual counts against expected counts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from ringlake.operators.frames import stack


def count_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Return a single-row DataFrame with the row count of `df` in `output_col`."""
    return df.agg(count("*").alias(output_col))


def reconcile(actual: Iterable[DataFrame], expected: Iterable[DataFrame]) -> DataFrame:
    """Return one row per check, with both counts and a `result` of PASS or FAIL.

    Each input DataFrame has a single row with one column per check. A check missing from one side
    defaults to 0 there, which suits counts of records that should not exist.
    """
    check_counts = stack(
        df.unpivot([], None, "check_name", side)
        for side, dfs in {"actual": actual, "expected": expected}.items()
        for df in dfs
    )
    result = when(col("actual") == col("expected"), "PASS").otherwise("FAIL")
    return (
        check_counts.groupBy("check_name")
        .agg(*(zeroifnull(F.max(side)).alias(side) for side in ("actual", "expected")))
        .withColumn("result", result)
    )
