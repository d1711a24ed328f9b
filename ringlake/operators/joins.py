"""Joins that stay parallel when join keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from ringlake.operators.ordered import SkewAwareWindow, previous
from ringlake.scratch import materialize

_NOOP_COALESCE_PARTITIONS = 2**24


def skew_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join `facts` to `lookup`, splitting the facts of hot keys across several tasks.

    Adaptive query execution (AQE) broadcasts `lookup` if its runtime size allows, and otherwise
    splits skewed partitions. This requires that both sides come directly from a shuffle and that
    no downstream operator relies on the join's output partitioning; this function ensures both.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return _erase_output_partitioning(
        facts.join(_erase_output_partitioning(lookup), join_keys, how)
    )


def _erase_output_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner with a no-op `coalesce` that moves no data."""
    return df.coalesce(_NOOP_COALESCE_PARTITIONS)


def as_of_join(
    events: DataFrame, timeline: DataFrame, key: str, time: str, event_id: str
) -> DataFrame:
    """Add the `state` in effect for each event's key at its `time`, or null if there is none.

    `timeline` has one row per key and `since`, the time at which its `state` takes effect. Both
    sides are unioned and sorted, and the state is forward-filled, which avoids a join explosion
    for keys with many events and states.
    """
    # Materialize because it is read for sampling, for the slice summaries and for the result.
    states = materialize(timeline.select(key, "since", "state")).select(
        key,
        col("since").alias(time),
        struct("state").alias("_change"),
        xxhash64(key, "since").alias("_identity"),
    )
    hashed_events = events.withColumn("_identity", xxhash64(event_id))
    combined = hashed_events.unionByName(states, allowMissingColumns=True)
    # State rows have a null event id, so they sort before events with the same timestamp.
    window = SkewAwareWindow(combined, [key], [time, event_id], sample_by=["_identity"])
    return (
        window.annotate(combined, _latest=previous(col("_change")))
        .filter(col("_change").isNull())
        .select(*events.columns, "_latest.state")
    )
