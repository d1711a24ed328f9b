"""Sessionize the stream of app and web events.

Spark's built-in session windows use a millisecond-precision watermark, which can delay emitting
a session that has ended. Open sessions are therefore stored in a state table and closed using
exact timestamps.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, window

from ringlake.jobs.bronze import ingest
from ringlake.jobs.flows import refine_feed
from ringlake.operators.frames import stack
from ringlake.plans.feeds import DIGITAL, Feed
from ringlake.scratch import materialize
from ringlake.streaming.runs import WATERMARK_DELAY, run_available_now
from ringlake.tables.lake import Lake, writing_to
from ringlake.tables.table import Batch

SESSION_GAP = timedelta(minutes=30)


def digital_sessions(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Return closed sessions with their entry and exit events and whether they led to an order."""
    with writing_to(spark, lake_dir) as lake:
        ingest(lake, DIGITAL.bronze, data_dir)
        refine_feed(lake, DIGITAL, then=[track_sessions])
    return lake.read("digital_sessions")


def track_sessions(lake: Lake, feed: Feed) -> None:
    """Merge new events into the open sessions, and append the sessions closed by the watermark."""
    target_table = lake.table("digital_sessions")
    state_table = target_table.side_table("open_sessions")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        state_dfs = [state_table.read()] if state_table.exists() else []
        sessions_df = materialize(
            _merge_partial_sessions(
                stack([_build_partial_sessions(batch_df), *state_dfs])
            )
        )
        watermark = sessions_df.agg(F.max("last.event_time")).scalar() - WATERMARK_DELAY
        is_closed = col("last.event_time") + SESSION_GAP <= watermark
        target_table.append(_format_sessions(sessions_df.filter(is_closed)), batch)
        # Write state last so that a batch replayed before this point reads the same open sessions.
        state_table.replace(sessions_df.filter(~is_closed), batch)

    run_available_now(lake.stream(feed.silver), target_table, write_batch)


def _build_partial_sessions(events_df: DataFrame) -> DataFrame:
    """Pre-aggregate events into partial sessions by customer and tumbling window.

    Each window is as long as the session gap, so it cannot contain a session boundary. The number
    of partial sessions per customer is bounded by the time range, regardless of event volume.
    """
    event = struct("event_time", "event_id", "event_name")
    single_event_sessions_df = events_df.select(
        "customer_id",
        window("event_time", f"{SESSION_GAP.total_seconds()} seconds").alias("part"),
        event.alias("first"),
        event.alias("last"),
        lit(1).alias("event_count"),
        (col("event_name") == "order_done").alias("has_order"),
    )
    return _aggregate_by_part(single_event_sessions_df)


def _merge_partial_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Merge each customer's consecutive partial sessions that are at most `SESSION_GAP` apart."""
    window_spec = Window.partitionBy("customer_id").orderBy("first")
    previous_end = F.max("last.event_time").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_sessions_df.withColumn(
        "opens", col("first.event_time") > previous_end + SESSION_GAP
    )
    return _aggregate_by_part(
        flagged_df.withColumn("part", count_if("opens").over(window_spec))
    )


def _aggregate_by_part(partial_sessions_df: DataFrame) -> DataFrame:
    return (
        partial_sessions_df.groupBy("customer_id", "part")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("event_count").alias("event_count"),
            bool_or("has_order").alias("has_order"),
        )
        .drop("part")
    )


def _format_sessions(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.select(
        "customer_id",
        col("first.event_time").alias("session_start"),
        col("last.event_time").alias("session_end"),
        "event_count",
        col("first.event_name").alias("entry_event"),
        col("last.event_name").alias("exit_event"),
        "has_order",
    )
