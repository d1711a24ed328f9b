"""Governed customer measures and dashboard queries over the customer 360 view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc_nulls_last, xxhash64

from ringlake.operators.metrics import MetricView
from ringlake.operators.privacy import mask_pii
from ringlake.plans.datasets import Datasets

# A subscriber is a customer with at least one active subscription. Revenue and average fee
# include every active row in the view with a non-null fee.
CUSTOMER_METRICS = MetricView(
    entity="customer_id",
    dimensions=("region", "segment", "plan_name"),
    facts={
        "is_active": "bool_or(subscription_status = 'ACTIVE')",
        "active_fees": "sum(monthly_fee) FILTER (WHERE subscription_status = 'ACTIVE')",
        "active_fee_count": "count(monthly_fee) FILTER (WHERE subscription_status = 'ACTIVE')",
    },
    measures={
        "customer_count": "count(customer_id)",
        "active_subscribers": "count_if(is_active)",
        "monthly_recurring_revenue": "sum(active_fees)",
        "avg_monthly_fee": "try_divide(sum(active_fees), sum(active_fee_count))",
    },
)

_DASHBOARD_LABELS = {
    "customer_count": "customers",
    "monthly_recurring_revenue": "monthly_revenue",
}


def customer_measures(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the given measures (all by default) by any of region, segment and plan_name."""
    return CUSTOMER_METRICS.query(
        Datasets(spark, data_dir)["customer_360"], measures, by
    )


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of KPIs: customers, active subscribers, MRR and average active fee."""
    return customer_measures(spark, data_dir).withColumnsRenamed(_DASHBOARD_LABELS)


def subscribers_and_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active subscriber count and monthly recurring revenue."""
    return customer_measures(
        spark, data_dir, ["active_subscribers", "monthly_recurring_revenue"]
    )


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and recurring revenue per region, sorted by descending revenue."""
    measures = ["customer_count", "monthly_recurring_revenue"]
    return (
        customer_measures(spark, data_dir, measures, by=["region"])
        .withColumnsRenamed(_DASHBOARD_LABELS)
        .orderBy(desc_nulls_last("monthly_revenue"))
    )


def customer_metrics_by_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all measures for every combination of region, segment and plan, for drill-downs.

    Customer counts are not additive across plans, so each grain is computed from the view.
    """
    customer_360 = Datasets(spark, data_dir)["customer_360"]
    return CUSTOMER_METRICS.cube(customer_360, by=CUSTOMER_METRICS.dimensions)


def customer_detail_masked(
    spark: SparkSession, data_dir: str, entitled: bool = False
) -> DataFrame:
    """Return customer details sorted by ID, with PII masked unless the viewer is entitled."""
    detail = Datasets(spark, data_dir)["customer_360"].drop(
        "subscription_id", "plan_id"
    )
    # Sorting by the hash lets Spark split a hot customer's rows across range partitions.
    return mask_pii(detail, entitled).orderBy(
        "customer_id", xxhash64("subscription_id")
    )


def active_customers_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active customers on each plan, using the shareable customer view."""
    return (
        Datasets(spark, data_dir)["customer_360_safe"]
        .filter(col("subscription_status") == "ACTIVE")
        .groupBy("plan_name", "customer_id", "customer_name")
        .agg(count("*").alias("active_rows"))
    )
