"""DataFrame size estimates that do not trigger a Spark job."""

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, based on input file sizes and very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold
