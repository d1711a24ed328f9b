"""Subscription reports by effective time: periods, MRR movements, retention and plan migrations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    months_between,
    struct,
    when,
)

from ringlake.functions.months import first_month_from, month_of
from ringlake.functions.values import AMOUNT_TOTAL_TYPE, sum_amounts
from ringlake.operators.series import monthly_window, forward_fill_months
from ringlake.plans.datasets import Datasets
from ringlake.plans.feeds import SUBSCRIPTIONS
from ringlake.plans.lists import plan_terms, with_plan_terms


def is_active() -> Column:
    """Return whether a subscription or subscription period has status ACTIVE."""
    return col("status") == "ACTIVE"


def build_periods(changes: DataFrame) -> DataFrame:
    """Collapse subscription changes into periods with an unchanged customer, plan and status."""
    attributes = ["customer_id", "plan_id", "status"]
    return (
        SUBSCRIPTIONS.log.timeline(changes, col("effective_at"), attributes)
        .filter(col("state").isNotNull())
        .select(
            "subscription_id",
            col("since").alias("valid_from"),
            col("until").alias("valid_to"),
            "state.*",
        )
    )


def period_boundaries(periods: DataFrame) -> DataFrame:
    """Explode periods into start (`step` 1) and end (`step` -1) rows, timestamped by `moment`.

    Running sums over these boundaries give the state at any time without a range join.
    """
    boundaries = array(
        struct(col("valid_from").alias("moment"), lit(1).alias("step")),
        struct(col("valid_to").alias("moment"), lit(-1).alias("step")),
    )
    return periods.select("*", inline(boundaries)).filter(col("moment").isNotNull())


def customer_mrr(periods: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute monthly recurring revenue (`mrr`) per customer at month starts where it may change.

    `change` is the difference from the previous month start. `first_moment` and `last_moment` are
    the earliest and latest period boundaries between the two.
    """
    mrr_delta = when(is_active(), col("fee") * col("step"))
    return (
        period_boundaries(with_plan_terms(periods, plans))
        .groupBy("customer_id", first_month_from(col("moment")).alias("month_start"))
        .agg(
            sum_amounts(mrr_delta).alias("change"),
            F.min("moment").alias("first_moment"),
            F.max("moment").alias("last_moment"),
        )
        .withColumn(
            "mrr",
            F.sum("change").over(monthly_window("customer_id")).cast(AMOUNT_TOTAL_TYPE),
        )
    )


def subscription_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription change feed: inserts, update before and after images, and deletes."""
    return SUBSCRIPTIONS.log.change_feed(
        Datasets(spark, data_dir)["subscription_changes_valid"]
    )


def subscription_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's customer, plan and status history.

    Periods cover [`valid_from`, `valid_to`), with a null `valid_to` for open periods.
    """
    return build_periods(Datasets(spark, data_dir)["subscription_changes_valid"])


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change from each month's opening MRR to its closing MRR.

    Each customer's MRR is compared at consecutive month starts. A change from 0 is new MRR,
    a change to 0 is churn, and any other change is expansion or contraction.
    """
    datasets = Datasets(spark, data_dir)
    mrr, change = col("mrr"), col("change")
    is_new, has_churned = mrr == change, mrr == 0
    is_retained = ~is_new & ~has_churned
    movements = {
        "new_mrr": when(is_new, change),
        "expansion_mrr": when(is_retained & (change > 0), change),
        "contraction_mrr": when(is_retained & (change < 0), -change),
        "churned_mrr": when(has_churned, -change),
    }
    global_window = Window.partitionBy()
    monthly_totals = (
        customer_mrr(
            build_periods(datasets["subscription_changes_valid"]), datasets["ref_plans"]
        )
        .groupBy(add_months("month_start", -1).alias("month_start"))
        .agg(
            *(sum_amounts(amount).alias(name) for name, amount in movements.items()),
            sum_amounts(change).alias("net"),
            month_of(F.min(F.min("first_moment")).over(global_window)).alias(
                "first_month"
            ),
            month_of(F.max(F.max("last_moment")).over(global_window)).alias(
                "last_month"
            ),
        )
        .withColumn(
            "closing_mrr", F.sum("net").over(monthly_window()).cast(AMOUNT_TOTAL_TYPE)
        )
    )
    opening_mrr = (col("closing_mrr") - col("net")).cast(AMOUNT_TOTAL_TYPE)
    return (
        forward_fill_months(
            monthly_totals, [], col("last_month"), flows=[*movements, "net"]
        )
        .filter(col("month_start") >= col("first_month"))
        .select(
            "month_start", opening_mrr.alias("opening_mrr"), *movements, "closing_mrr"
        )
    )


def subscription_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end retention for subscription cohorts grouped by first activation month."""
    periods = build_periods(Datasets(spark, data_dir)["subscription_changes_valid"])
    reporting_month = add_months(first_month_from(col("moment")), -1)
    active_deltas = (
        period_boundaries(periods)
        .groupBy("subscription_id", reporting_month.alias("month_start"))
        .agg(
            F.sum(when(is_active(), col("step")).otherwise(0)).alias("step"),
            F.min(when(is_active(), col("moment"))).alias("active_at"),
            F.max("moment").alias("last_moment"),
        )
        .withColumn(
            "activated_at",
            F.min("active_at").over(Window.partitionBy("subscription_id")),
        )
        .withColumn("cohort_month", month_of("activated_at"))
    )
    month = greatest("month_start", "cohort_month").alias("month_start")
    cohorts = (
        active_deltas.groupBy("cohort_month", month)
        .agg(
            count_if(col("active_at") == col("activated_at")).alias("joined"),
            F.sum("step").alias("step"),
            month_of(F.max(F.max("last_moment")).over(Window.partitionBy())).alias(
                "last_month"
            ),
        )
        .filter(col("cohort_month").isNotNull())
        .withColumn("cohort_size", F.sum("joined").over(monthly_window("cohort_month")))
        .withColumn("retained", F.sum("step").over(monthly_window("cohort_month")))
    )
    return forward_fill_months(cohorts, ["cohort_month"], col("last_month")).select(
        "cohort_month",
        months_between("month_start", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "retained",
        (col("retained") / col("cohort_size")).alias("retention"),
    )


def plan_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct plan-to-plan migrations per month, with the list fee change for each pair."""
    datasets = Datasets(spark, data_dir)
    plan_fees = plan_terms(datasets["ref_plans"]).select("plan_id", "fee")
    changes = datasets["subscription_changes_valid"]
    migrations = (
        SUBSCRIPTIONS.log.timeline(changes, col("effective_at"), ["plan_id"])
        .filter(col("state").isNotNull() & col("state_before").isNotNull())
        .groupBy(
            month_of("since").alias("month_start"),
            col("state_before.plan_id").alias("from_plan_id"),
            col("state.plan_id").alias("to_plan_id"),
        )
        .agg(
            count("*").alias("move_count"),
            count_distinct("subscription_id").alias("subscription_count"),
        )
    )
    fee_change = (col("to_fee") - col("from_fee")).cast(AMOUNT_TOTAL_TYPE)
    return (
        migrations.join(
            plan_fees.toDF("from_plan_id", "from_fee"), "from_plan_id", "left"
        )
        .join(plan_fees.toDF("to_plan_id", "to_fee"), "to_plan_id", "left")
        .select(*migrations.columns, fee_change.alias("fee_change"))
    )
