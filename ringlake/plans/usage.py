"""Customer usage reports: point-in-time attribution, overage, leakage and usage distributions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ringlake.functions.months import first_month_from, month_of
from ringlake.functions.percentiles import percentiles
from ringlake.functions.traffic import total_event_bytes, usage_date, usage_aggregates
from ringlake.functions.values import sum_or_zero
from ringlake.operators.joins import as_of_join
from ringlake.operators.ordered import SkewAwareWindow, sum_before
from ringlake.operators.ranking import top_per_key
from ringlake.operators.series import explode_months
from ringlake.plans.datasets import Datasets
from ringlake.plans.feeds import CUSTOMERS, TRACKED_CUSTOMER_COLUMNS
from ringlake.plans.lists import with_plan_terms
from ringlake.plans.products import with_current_region
from ringlake.plans.subscriptions import is_active, period_boundaries, build_periods
from ringlake.scratch import materialize

_ACTIVITY_DAYS = (1, 7, 30)
# 2^14 registers give a standard error below 1%, using at most 16 kB per day and event type.
_SKETCH_BITS = 14


def monthly_data_use(usage: DataFrame) -> DataFrame:
    """Aggregate DATA events into `used_bytes` per customer and month."""
    return (
        usage.filter(col("event_type") == "DATA")
        .groupBy("customer_id", month_of("event_time").alias("month_start"))
        .agg(F.sum(total_event_bytes()).alias("used_bytes"))
    )


def null_if_uncapped(allowance_agg: Column) -> Column:
    """Return the aggregate, or null (uncapped) if any `allowance` in the group is null."""
    return when(bool_and(col("allowance").isNotNull()), allowance_agg)


def usage_by_region_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily usage by the customer's region and segment as of the event time.

    Unlike the gold table by current region, past totals do not change when a customer moves.
    """
    datasets = Datasets(spark, data_dir)
    timeline = CUSTOMERS.log.timeline(
        datasets["customer_changes_valid"],
        col("effective_at"),
        TRACKED_CUSTOMER_COLUMNS,
    )
    return (
        as_of_join(
            datasets["usage_events_clean"],
            timeline,
            "customer_id",
            "event_time",
            "event_id",
        )
        .select("*", "state.*")
        .groupBy(usage_date(), *TRACKED_CUSTOMER_COLUMNS, "event_type")
        .agg(*usage_aggregates())
    )


def data_allowance_overage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's monthly data usage with their pooled subscription allowance.

    A subscription active at any point in the month contributes its highest allowance for that
    month, without proration. A single uncapped plan makes the whole pool uncapped.
    """
    datasets = Datasets(spark, data_dir)
    monthly_usage = monthly_data_use(datasets["usage_events_clean"])
    active_periods = build_periods(datasets["subscription_changes_valid"]).filter(
        is_active()
    )
    start = month_of("valid_from")
    end = first_month_from(col("valid_to"))
    pooled_allowances = (
        explode_months(
            with_plan_terms(active_periods, datasets["ref_plans"]),
            monthly_usage,
            start,
            end,
        )
        .groupBy("customer_id", "month_start", "subscription_id")
        .agg(null_if_uncapped(F.max("allowance")).alias("allowance"))
        .groupBy("customer_id", "month_start")
        .agg(
            null_if_uncapped(F.sum("allowance")).alias("pool"),
            lit(True).alias("subscribed"),
        )
    )
    allowance = when(col("subscribed"), col("pool")).otherwise(0)
    return monthly_usage.join(
        pooled_allowances, ["customer_id", "month_start"], "left"
    ).select(
        *monthly_usage.columns,
        allowance.alias("allowance_bytes"),
        greatest(col("used_bytes") - allowance, lit(0)).alias("overage_bytes"),
    )


def usage_without_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue leakage: usage recorded while the customer had no active subscription.

    The reason is SUSPENDED, ENDED (the customer previously had a subscription) or NEVER_STARTED.
    """
    datasets = Datasets(spark, data_dir)
    timeline = _customer_status_timeline(
        build_periods(datasets["subscription_changes_valid"])
    )
    return (
        as_of_join(
            datasets["usage_events_clean"],
            timeline,
            "customer_id",
            "event_time",
            "event_id",
        )
        .withColumn("reason", coalesce("state", lit("NEVER_STARTED")))
        .filter(col("reason") != "ACTIVE")
        .groupBy("customer_id", "reason")
        .agg(
            F.count("*").alias("event_count"),
            F.sum(total_event_bytes()).alias("total_bytes"),
            sum_or_zero("duration_seconds").alias("duration_seconds"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def _customer_status_timeline(periods: DataFrame) -> DataFrame:
    """Build each customer's status timeline, with precedence ACTIVE > SUSPENDED > ENDED."""
    statuses = ("ACTIVE", "SUSPENDED")
    deltas = materialize(
        period_boundaries(periods)
        .groupBy("customer_id", col("moment").alias("since"))
        .agg(
            *(
                sum_or_zero(when(col("status") == s, col("step"))).alias(s)
                for s in statuses
            )
        )
    )
    running_counts = SkewAwareWindow(deltas, ["customer_id"], ["since"]).annotate(
        deltas, **{f"{status}_before": sum_before(col(status)) for status in statuses}
    )
    cases = [
        when(col(f"{status}_before") + col(status) > 0, status) for status in statuses
    ]
    return running_counts.select(
        "customer_id", "since", coalesce(*cases, lit("ENDED")).alias("state")
    )


def top_data_users(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top data users per month and current region, with their share of its traffic."""
    datasets = Datasets(spark, data_dir)
    monthly_usage = monthly_data_use(datasets["usage_events_clean"])
    # A struct join key is null-safe, so unknown customers (null region) still match.
    users = with_current_region(monthly_usage, datasets["customer_current"]).select(
        struct("month_start", "region").alias("market"),
        "customer_id",
        col("used_bytes").alias("total_bytes"),
    )
    market_totals = users.groupBy("market").agg(
        F.sum("total_bytes").alias("market_bytes")
    )
    order_by = [desc("total_bytes"), asc("customer_id")]
    return (
        top_per_key(users, ["market"], order_by, count, "usage_rank")
        .join(market_totals, "market")
        .select(
            "market.*",
            "usage_rank",
            "customer_id",
            "total_bytes",
            try_divide("total_bytes", "market_bytes").alias("traffic_share"),
        )
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day and event type over trailing 1, 7 and 30-day windows.

    Events are scanned once into daily HyperLogLog sketches, which are merged for longer windows.
    """
    daily_sketches = (
        Datasets(spark, data_dir)["usage_events_clean"]
        .groupBy(usage_date(), "event_type")
        .agg(
            F.count("*").alias("events"),
            # Hash first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("age", explode(sequence(lit(0), lit(max(_ACTIVITY_DAYS) - 1))))
    )

    def estimate_users(days: int) -> Column:
        merged_sketch = hll_union_agg(when(col("age") < days, col("sketch")))
        return hll_sketch_estimate(merged_sketch).alias(f"users_{days}d")

    return (
        daily_sketches.groupBy(
            date_add("usage_date", "age").alias("usage_date"), "event_type"
        )
        .agg(
            F.max(when(col("age") == 0, col("events"))).alias("event_count"),
            *map(estimate_users, _ACTIVITY_DAYS),
        )
        .filter(col("event_count").isNotNull())
    )


def usage_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of data session size and call duration per month and current region."""
    datasets = Datasets(spark, data_dir)
    event_type = col("event_type")
    size = when(event_type == "DATA", total_event_bytes()).when(
        event_type == "VOICE", col("duration_seconds")
    )
    events = (
        datasets["usage_events_clean"]
        .withColumn("size", size)
        .filter(col("size").isNotNull())
    )
    return (
        with_current_region(events, datasets["customer_current"])
        .groupBy(month_of("event_time").alias("month_start"), "region", "event_type")
        .agg(
            F.count("*").alias("value_count"),
            F.max("size").alias("max_value"),
            *percentiles("size", 50, 90, 99),
        )
    )
