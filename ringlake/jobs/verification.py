"""Reconcile stored tables against expected results computed from their source data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    count,
    count_if,
    exists,
    inline,
    sort_array,
    struct,
    when,
)

from ringlake.functions.values import sum_or_zero
from ringlake.jobs.flows import refine_feed, track_current, track_customer_history
from ringlake.jobs.realtime import usage_realtime_5m
from ringlake.jobs.upkeep import was_released
from ringlake.operators.joins import skew_join
from ringlake.operators.ordered import SkewAwareWindow, next_value
from ringlake.operators.ranking import first_per_key
from ringlake.operators.reconciliation import count_rows, reconcile
from ringlake.plans.audits import is_late
from ringlake.plans.datasets import Datasets
from ringlake.plans.feeds import CUSTOMERS, MESSAGES
from ringlake.plans.products import WINDOW_LENGTH
from ringlake.scratch import materialize
from ringlake.sources.broker import raw_messages
from ringlake.sources.extracts import read_extract
from ringlake.streaming.records import with_run
from ringlake.streaming.runs import WATERMARK_DELAY
from ringlake.streaming.windows import window_totals
from ringlake.tables.lake import Lake, writing_to


def realtime_reconciliation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the realtime job on archived messages, and reconcile its tables against them."""
    lake = Lake(spark, lake_dir)
    usage_realtime_5m(spark, data_dir, lake.root.path)
    return check_realtime_tables(
        lake, raw_messages(read_extract(spark, data_dir, MESSAGES.bronze))
    )


def check_realtime_tables(lake: Lake, messages_df: DataFrame) -> DataFrame:
    """Compare the actual counts in a lake's realtime tables with those expected from its runs."""
    actual = [
        count_rows(lake.read(MESSAGES.bronze), "bronze_rows"),
        _count_silver_rows(lake.read(MESSAGES.silver)),
        count_rows(lake.read(MESSAGES.quarantine), "quarantine_rows"),
        _count_closed_windows(lake.read("usage_realtime_5m")),
    ]

    clean_df = materialize(
        _get_expected_silver_events(
            MESSAGES.typed(_with_run_metadata(lake, messages_df))
        )
    )
    aggregates = [count("*").alias("event_count")]
    windows_df = window_totals(clean_df, ["event_type"], aggregates, WINDOW_LENGTH)
    watermark = clean_df.agg(F.max("event_time") - WATERMARK_DELAY).scalar()
    expected = [
        count_rows(messages_df, "bronze_rows"),
        _count_silver_rows(clean_df),
        count_rows(MESSAGES.rejected(messages_df), "quarantine_rows"),
        _count_closed_windows(windows_df.filter(col("window_end") <= watermark)),
    ]
    return reconcile(actual, expected)


def _with_run_metadata(lake: Lake, messages_df: DataFrame) -> DataFrame:
    """Add the `run_no` and `watermark` of the run that first ingested each partition and offset."""
    join_keys = ["kafka_partition", "kafka_offset"]
    ingested_df = with_run(
        lake.read(MESSAGES.bronze), MESSAGES.bronze, lake.table(MESSAGES.silver)
    )
    first_runs_df = ingested_df.groupBy(*join_keys).agg(
        F.min(struct("run_no", "watermark")).alias("run")
    )
    return skew_join(messages_df, first_runs_df.select(*join_keys, "run.*"), join_keys)


def _get_expected_silver_events(events_df: DataFrame) -> DataFrame:
    """Return the first on-time event per ID and run, if it is valid.

    An event is dropped if its ID is still in the deduplication state from an earlier run.
    """
    on_time_df = events_df.filter(~is_late() & col("event_id").isNotNull())

    def append_unless_duplicate(acc: Column, event: Column) -> Column:
        is_duplicate = exists(
            acc, lambda prev: event["watermark"] < prev["event_time"] + WATERMARK_DELAY
        )
        return when(is_duplicate, acc).otherwise(array_append(acc, event))

    # Each ID has at most one first event per run, so the run count bounds the collected arrays.
    is_valid = MESSAGES.rule.holds().alias("valid")
    event_struct = struct("run_no", "watermark", "event_time", "event_type", is_valid)
    return (
        first_per_key(on_time_df, ["event_id", "run_no"], MESSAGES.order())
        .groupBy("event_id")
        .agg(sort_array(collect_list(event_struct)).alias("firsts"))
        .select(
            "event_id",
            inline(
                aggregate("firsts", F.slice("firsts", 1, 0), append_unless_duplicate)
            ),
        )
        .filter("valid")
    )


def _count_silver_rows(events_df: DataFrame) -> DataFrame:
    id_counts_df = events_df.groupBy("event_id").count()
    return id_counts_df.agg(
        sum_or_zero("count").alias("silver_rows"),
        count_if(col("count") > 1).alias("repeated_silver_ids"),
    )


def _count_closed_windows(windows_df: DataFrame) -> DataFrame:
    return windows_df.agg(
        count("*").alias("closed_windows"),
        sum_or_zero("event_count").alias("closed_window_events"),
    )


def customer_cdc_reconciliation(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Update the customer tables, and reconcile them against the full change log.

    Each incremental merge sees only part of the log, so this checks that the result matches a full
    rebuild. Changes that were released from quarantine count as valid.
    """
    with writing_to(spark, lake_dir) as lake:
        refine_feed(
            lake, CUSTOMERS, data_dir, then=[track_current, track_customer_history]
        )
    return check_customer_tables(
        lake, Datasets(spark, lake.root.path)[CUSTOMERS.bronze]
    )


def check_customer_tables(lake: Lake, raw_changes_df: DataFrame) -> DataFrame:
    """Check that no changes are lost, the current state is correct, and the history matches it."""
    current_df = lake.read(CUSTOMERS.current)
    history_df = lake.read("customer_history")
    changes_df = CUSTOMERS.typed(
        with_run(raw_changes_df, CUSTOMERS.bronze, lake.table(CUSTOMERS.silver))
    )
    is_valid = CUSTOMERS.rule.holds() | was_released(lake, CUSTOMERS)
    rebuilt_df = materialize(CUSTOMERS.log.current(changes_df.filter(is_valid)))
    open_versions_df = history_df.filter("end_sequence IS NULL").select(
        *current_df.columns
    )
    overlapping_df = (
        SkewAwareWindow(history_df, ["customer_id"], ["start_sequence"])
        .annotate(history_df, next_start=next_value(col("start_sequence")))
        .filter(
            "next_start IS NOT NULL AND (end_sequence IS NULL OR end_sequence > next_start)"
        )
    )
    actual = [
        count_rows(lake.read(CUSTOMERS.silver), "valid_changes"),
        count_rows(lake.read(CUSTOMERS.quarantine), "quarantined_changes"),
        count_rows(current_df, "current_customers"),
        count_rows(rebuilt_df.subtract(current_df), "missing_or_stale_customers"),
        count_rows(open_versions_df, "open_versions"),
        count_rows(
            rebuilt_df.subtract(open_versions_df), "missing_or_stale_open_versions"
        ),
        count_rows(overlapping_df, "overlapping_versions"),
    ]
    expected = [
        changes_df.agg(
            count_if(is_valid).alias("valid_changes"),
            count_if(~is_valid).alias("quarantined_changes"),
        ),
        rebuilt_df.agg(
            count("*").alias("current_customers"), count("*").alias("open_versions")
        ),
    ]
    return reconcile(actual, expected)
