"""Jobs that maintain the silver or quarantine tables of individual file-based feeds."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, lit, to_json, when

from ringlake.jobs.bronze import ingest, resolve_raw_source
from ringlake.jobs.flows import (
    keep_rejects,
    append_valid_rows,
    refine_feed,
    track_current,
    track_customer_history,
)
from ringlake.operators.frames import stack
from ringlake.plans.digital import has_payload
from ringlake.plans.feeds import (
    CUSTOMERS,
    DIGITAL,
    DIGITAL_FIELDS,
    INVOICES,
    PAYMENTS,
    SUBSCRIPTIONS,
    USAGE,
    USAGE_FIELDS,
    Feed,
)
from ringlake.streaming.dedup import RUN
from ringlake.streaming.runs import append_stream
from ringlake.tables.lake import Lake, writing_to
from ringlake.tables.table import FOLDER_COLUMNS


def customer_changes_valid(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Load customer changes with a valid CDC envelope and, except for deletes, a full payload."""
    return _load_valid_rows(spark, CUSTOMERS, data_dir, lake_dir)


def customer_quarantine(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected customer changes with their source metadata for investigation."""
    return _load_quarantined_rows(spark, CUSTOMERS, data_dir, lake_dir)


def subscription_changes_valid(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Load subscription changes with a valid CDC envelope, a plan and a status.

    Deletes require only a valid envelope.
    """
    return _load_valid_rows(spark, SUBSCRIPTIONS, data_dir, lake_dir)


def subscription_quarantine(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected subscription changes with their source metadata for investigation."""
    return _load_quarantined_rows(spark, SUBSCRIPTIONS, data_dir, lake_dir)


def invoices_valid(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Load invoices with IDs, a date, a status and a non-negative amount, including duplicates."""
    return _load_valid_rows(spark, INVOICES, data_dir, lake_dir)


def payments_valid(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Load payment attempts with IDs, a timestamp, a known status and a non-negative amount."""
    return _load_valid_rows(spark, PAYMENTS, data_dir, lake_dir)


def billing_quarantine(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid invoices and payments so that no amounts are silently dropped.

    `reject_reason` lists the columns that failed validation.
    """

    def get_rejected_rows(lake: Lake, feed: Feed) -> DataFrame:
        failed_columns = array_join(feed.rule.failed_columns(), ", ")
        rejected_df = feed.rejected(
            resolve_raw_source(lake, feed.bronze, data_dir)(in_steps=True)
        )
        reason = concat_ws(": ", "reject_reason", failed_columns)
        return rejected_df.withColumns(
            {"feed": lit(feed.bronze), "reject_reason": reason}
        )

    leading_columns = (
        "feed",
        "invoice_id",
        "payment_id",
        "customer_id",
        "invoice_date",
        "payment_time",
    )
    with writing_to(spark, lake_dir) as lake:
        quarantine_df = stack(
            get_rejected_rows(lake, feed) for feed in (INVOICES, PAYMENTS)
        )
        reordered_df = quarantine_df.select(
            *leading_columns, *quarantine_df.drop(*leading_columns).columns
        )
        append_stream(reordered_df, lake.table("billing_quarantine"))
    return lake.read("billing_quarantine")


def usage_quarantine(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine all invalid file-based usage events with their source metadata.

    Late events and duplicates are included.
    """
    return _load_quarantined_rows(spark, USAGE, data_dir, lake_dir)


def digital_quarantine(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine app and web events that are malformed JSON or lack a field, with source metadata.

    The stored table also contains the raw line, the parsed event and its payload.
    """
    return _load_quarantined_rows(spark, DIGITAL, data_dir, lake_dir).select(
        *DIGITAL_FIELDS,
        col("raw_event").isNotNull().alias("is_json"),
        "_source_file",
        "_ingested_at",
        "reject_reason",
    )


def customer_current(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Return each non-deleted customer's latest state by sequence, regardless of arrival order."""
    with writing_to(spark, lake_dir) as lake:
        refine_feed(lake, CUSTOMERS, data_dir, then=[track_current])
    return lake.read("customer_current")


def customer_history(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Return the SCD Type 2 history of each customer's region and segment by sequence range."""
    with writing_to(spark, lake_dir) as lake:
        refine_feed(lake, CUSTOMERS, data_dir, then=[track_customer_history])
    return lake.read("customer_history")


def subscription_current(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Return each subscription's latest owner, plan and status.

    Cancelled subscriptions are included; deleted ones are excluded.
    """
    with writing_to(spark, lake_dir) as lake:
        refine_feed(lake, SUBSCRIPTIONS, data_dir, then=[track_current])
    return lake.read("subscription_current")


def usage_events_clean(
    spark: SparkSession,
    data_dir: str | None = None,
    lake_dir: str | None = None,
    validate_first: bool = False,
) -> DataFrame:
    """Deduplicate usage events, keeping the first occurrence of each if it is valid.

    The watermark advances only between runs. A later run drops events ten minutes or more older
    than the latest one previously seen, and duplicates of events still in the deduplication state.
    With `validate_first`, an invalid first occurrence does not suppress a corrected one.
    """
    with writing_to(spark, lake_dir) as lake:
        refine_feed(lake, replace(USAGE, validate_first=validate_first), data_dir)
    return lake.read("usage_events_clean").select(*USAGE_FIELDS)


def usage_events_by_run(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return a lake's clean usage events, each with the `run_no` that accepted it."""
    events_df = Lake(spark, lake_dir).read("usage_events_clean")
    return events_df.select(col(RUN).alias("run_no"), *USAGE_FIELDS)


def digital_events_clean(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate app and web events, keeping the first occurrence of each if it is valid.

    The payload is returned as a JSON string. It is stored as a variant, so new attributes need no
    schema change.
    """
    with writing_to(spark, lake_dir) as lake:
        ingest(lake, DIGITAL.bronze, data_dir)
        refine_feed(lake, DIGITAL)
    return lake.read("digital_events_clean").select(
        *DIGITAL_FIELDS,
        has_payload().alias("has_payload"),
        when(has_payload(), to_json("payload")).alias("payload_json"),
    )


def _load_valid_rows(
    spark: SparkSession, feed: Feed, data_dir: str | None, lake_dir: str | None
) -> DataFrame:
    with writing_to(spark, lake_dir) as lake:
        append_valid_rows(lake, feed, resolve_raw_source(lake, feed.bronze, data_dir))
    return lake.read(feed.silver).drop(*FOLDER_COLUMNS)


def _load_quarantined_rows(
    spark: SparkSession, feed: Feed, data_dir: str | None, lake_dir: str | None
) -> DataFrame:
    with writing_to(spark, lake_dir) as lake:
        keep_rejects(lake, feed, resolve_raw_source(lake, feed.bronze, data_dir))
    return lake.read(feed.quarantine)
