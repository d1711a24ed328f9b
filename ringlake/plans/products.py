"""Transformations that build gold tables from silver tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ringlake.functions.traffic import (
    usage_rollup_aggregates,
    usage_date,
    usage_aggregates,
)
from ringlake.functions.values import AMOUNT_TOTAL_TYPE, sum_amounts
from ringlake.operators.joins import skew_join
from ringlake.operators.privacy import require_no_pii, tag_pii
from ringlake.streaming.windows import window_totals

WINDOW_LENGTH = "5 minutes"

_CUSTOMER_COLUMNS = ("customer_id", "customer_name", "email", "region", "segment")
_PLAN_COLUMNS = ("plan_id", "plan_name", "monthly_fee", "data_gb")

# Customer view columns shared with external recipients.
SHARED_COLUMNS = (
    "customer_id",
    "customer_name",
    "region",
    "segment",
    "subscription_status",
    "plan_name",
    "monthly_fee",
    "data_gb",
)


def customer_view(
    customers: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    """Return one row per current customer, subscription and matching plan record.

    A customer without subscriptions keeps one row. All plan columns, including `plan_id`, are null
    if the plan is missing from `plans`.
    """
    profiles = customers.select(*_CUSTOMER_COLUMNS)
    subs = subscriptions.select(
        "customer_id",
        "subscription_id",
        col("status").alias("subscription_status"),
        col("plan_id").alias("_plan"),
    )
    # Fleet accounts skew subscriptions, and Spark cannot split skewed partitions on the right side
    # of a left join. Use an inner join instead, then union the customers without subscriptions.
    matched = skew_join(subs, profiles, "customer_id", "inner")
    with_plans = skew_join(matched, plans.withColumn("_plan", col("plan_id")), "_plan")
    unmatched = profiles.join(
        subs.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    view = with_plans.select(
        *_CUSTOMER_COLUMNS, "subscription_id", "subscription_status", *_PLAN_COLUMNS
    ).unionByName(unmatched, allowMissingColumns=True)
    return tag_pii(view, "email")


def shared_view(view: DataFrame, columns: Sequence[str] = SHARED_COLUMNS) -> DataFrame:
    """Select customer view columns for external recipients, raising if any is tagged as PII."""
    return require_no_pii(view.select(*columns))


def billing_by_date(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate invoiced, collected and outstanding amounts by invoice date.

    Records are not deduplicated: a duplicate invoice adds its amount and its payments again,
    and a duplicate payment counts again. `billing.settlements` deduplicates both.
    """
    invoice_totals = invoices.groupBy("invoice_id", "invoice_date").agg(
        F.sum("amount").alias("invoiced"), count("*").alias("copies")
    )
    payment_totals = (
        payments.filter(col("status") == "SUCCESS")
        .groupBy("invoice_id")
        .agg(F.sum("amount").alias("paid"))
    )
    invoiced = sum_amounts("invoiced")
    collected = sum_amounts((col("paid") * col("copies")).cast(AMOUNT_TOTAL_TYPE))
    return (
        invoice_totals.join(payment_totals, "invoice_id", "left")
        .groupBy("invoice_date")
        .agg(
            count("*").alias("invoice_count"),
            invoiced.alias("invoiced_amount"),
            collected.cast("decimal(38,2)").alias("collected_amount"),
            (invoiced - collected).cast("decimal(38,2)").alias("outstanding_amount"),
        )
    )


def with_current_region(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's current `region`, or null for unknown and deleted customers."""
    return skew_join(df, customers.select("customer_id", "region"), "customer_id")


def daily_usage_by_customer(usage: DataFrame) -> DataFrame:
    """Aggregate usage by day, customer and event type."""
    return usage.groupBy(usage_date(), "customer_id", "event_type").agg(
        *usage_aggregates()
    )


def daily_usage_by_region(
    customer_totals: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate usage by day, event type and the customer's current region.

    The input is pre-aggregated by customer, so high-volume accounts do not skew the join.
    """
    with_region = with_current_region(customer_totals, customers)
    return with_region.groupBy("usage_date", "region", "event_type").agg(
        *usage_rollup_aggregates()
    )


def five_minute_usage(usage: DataFrame) -> DataFrame:
    """Aggregate usage by event type in five-minute event-time windows."""
    return window_totals(usage, ["event_type"], usage_aggregates(), WINDOW_LENGTH)
