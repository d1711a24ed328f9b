"""Realtime pipeline from broker messages to bronze, silver, quarantine and windowed aggregates.

Messages are read from the broker configured on the session (see `sources.broker`). If none is
configured, the `usage_messages` extract in `data_dir` is used instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, window

from ringlake.functions.traffic import (
    total_event_bytes,
    usage_rollup_aggregates,
    usage_aggregates,
)
from ringlake.functions.values import sum_or_zero
from ringlake.jobs.bronze import resolve_raw_source
from ringlake.jobs.flows import Flow, closing, keep_rejects, refine_feed, track_current
from ringlake.plans.feeds import CUSTOMERS, MESSAGES, USAGE_FIELDS
from ringlake.plans.products import WINDOW_LENGTH, with_current_region
from ringlake.session import run_in_parallel
from ringlake.sources.broker import POSITION_COLUMNS, stream_messages
from ringlake.sources.extracts import has_extract
from ringlake.streaming.dedup import RUN
from ringlake.streaming.runs import append_stream, run_available_now
from ringlake.streaming.windows import window_totals
from ringlake.tables.lake import Lake, writing_to
from ringlake.tables.table import Batch

_TRACK = "realtime"


def ingest_messages(lake: Lake, archive_dir: str | None) -> None:
    """Append the new messages to bronze."""
    append_stream(stream_messages(lake.spark, archive_dir), lake.table(MESSAGES.bronze))


def process_messages(
    lake: Lake, archive_dir: str | None, then: Sequence[Flow] = ()
) -> None:
    """Load new messages into bronze, silver and quarantine, and run the downstream flows."""
    ingest_messages(lake, archive_dir)
    refine_feed(lake, MESSAGES, then=then)


def broker_raw_ingest(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Store and return every message's raw payload and broker position, for replay and tracing."""
    with writing_to(spark, lake_dir, _TRACK) as lake:
        ingest_messages(lake, data_dir)
    return lake.read(MESSAGES.bronze).select("json_payload", *POSITION_COLUMNS)


def usage_realtime_quarantine(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine and return messages that do not contain a valid usage event.

    The partition and offset identify each message's raw payload in bronze.
    """
    with writing_to(spark, lake_dir, _TRACK) as lake:
        ingest_messages(lake, data_dir)
        keep_rejects(lake, MESSAGES, resolve_raw_source(lake, MESSAGES.bronze))
    return lake.read(MESSAGES.quarantine).select(
        *USAGE_FIELDS, *POSITION_COLUMNS, "reject_reason"
    )


def usage_realtime_clean(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Return the first message for each usage event, if valid, with its partition and offset."""
    with writing_to(spark, lake_dir, _TRACK) as lake:
        process_messages(lake, data_dir)
    return lake.read(MESSAGES.silver).select(*USAGE_FIELDS, *POSITION_COLUMNS)


def usage_realtime_5m(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Run the full realtime job, and return usage per event type and closed five-minute window."""
    with writing_to(spark, lake_dir, _TRACK) as lake:
        process_messages(lake, data_dir, then=[closing("usage_realtime_5m")])
    return lake.read("usage_realtime_5m").drop(RUN)


def tower_load_sliding(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate events, bytes and call seconds per tower (15-minute window, five-minute slide)."""
    with writing_to(spark, lake_dir, _TRACK) as lake:
        process_messages(
            lake, data_dir, then=[closing("tower_load", _aggregate_tower_load)]
        )
    return lake.read("tower_load").drop(RUN)


def _aggregate_tower_load(usage: DataFrame) -> DataFrame:
    call_seconds = when(col("event_type") == "VOICE", col("duration_seconds"))
    aggregates = [
        count("*").alias("event_count"),
        F.sum(total_event_bytes()).alias("total_bytes"),
        sum_or_zero(call_seconds).alias("voice_seconds"),
    ]
    return window_totals(
        usage, ["tower_id"], aggregates, "15 minutes", slide="5 minutes"
    )


def realtime_usage_by_region(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate live usage by closed five-minute window, event type and current customer region.

    Regions come from the lake's customer table, which is first updated with new changes from
    `data_dir`. If that feed is absent, the table is used as last written by the file-based jobs.
    """

    def refresh_customers() -> None:
        if has_extract(spark, data_dir, CUSTOMERS.bronze) or not lake.has(
            CUSTOMERS.current
        ):
            with writing_to(spark, lake.root.path):
                refine_feed(lake, CUSTOMERS, data_dir, then=[track_current])

    with writing_to(spark, lake_dir, _TRACK) as lake:
        run_in_parallel(
            spark, refresh_customers, lambda: process_messages(lake, data_dir)
        )
        _aggregate_regional_windows(lake)
    return lake.read("realtime_usage_by_region")


def _aggregate_regional_windows(lake: Lake) -> None:
    """Join regions and pre-aggregate per micro-batch, then roll up subtotals in a second stream.

    Stateful streams run without adaptive query execution, so a join inside one could neither
    check the size of the customer table nor split partitions skewed by a high-volume customer.
    """
    target_table = lake.table("realtime_usage_by_region")
    group_columns = ("region", "event_type")
    subtotals_table = target_table.side_table("subtotals")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        enriched_df = with_current_region(batch_df, lake.read(CUSTOMERS.current))
        subtotals_df = enriched_df.groupBy(
            window("event_time", WINDOW_LENGTH), *group_columns
        ).agg(F.max("event_time").alias("event_time"), *usage_aggregates())
        subtotals_table.append(subtotals_df.drop("window"), batch)

    run_available_now(lake.stream(MESSAGES.silver), subtotals_table, write_batch)
    append_stream(
        window_totals(
            subtotals_table.read_stream(),
            group_columns,
            usage_rollup_aggregates(),
            WINDOW_LENGTH,
        ),
        target_table,
    )
