"""Predict 30-day churn for active customers."""

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from ringlake.models.scoring import score_unlabelled, smoothed_share
from ringlake.plans.datasets import Datasets
from ringlake.plans.subscriptions import is_active, build_periods

HORIZON = timedelta(days=30)

_SNAPSHOT_KEYS = ["customer_id", "as_of"]


def churn_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict the probability that each customer active at the cutoff is inactive 30 days later.

    The model is trained on customer snapshots from 30 days before the cutoff, whose labels are
    known by the cutoff. `churned` is the actual outcome and is never used as a model input.
    """
    datasets = Datasets(spark, data_dir)

    def read_to_cutoff(name: str, time_col: str) -> DataFrame:
        return datasets[name].filter(col(time_col) <= cutoff)

    snapshots = reduce(
        lambda acc, df: acc.join(df, _SNAPSHOT_KEYS, "left"),
        [
            _build_subscription_features(
                build_periods(
                    read_to_cutoff("subscription_changes_valid", "effective_at")
                ),
                cutoff,
            ),
            _build_payment_features(
                read_to_cutoff("payments_valid", "payment_time"), cutoff
            ),
            _build_usage_features(
                read_to_cutoff("usage_events_clean", "event_time"), cutoff
            ),
            _build_digital_features(
                read_to_cutoff("digital_events_clean", "event_time"), cutoff
            ),
        ],
    )
    features = [
        log("active_subscriptions"),
        log1p("tenure_days"),
        smoothed_share("suspensions", "periods", 0.05),
        smoothed_share("failed_payments", "payments", 0.1),
        log1p("recent_failures"),
        log1p("usage_events"),
        smoothed_share("late_usage_events", "usage_events", 0.5),
        *(log1p(name) for name in ("digital_events", "support_chats", "cancel_views")),
    ]
    outcomes = (
        build_periods(datasets["subscription_changes_valid"])
        .groupBy("customer_id")
        .agg((~bool_or(_is_active_at(lit(cutoff + HORIZON)))).alias("churned"))
    )
    return (
        score_unlabelled(snapshots, features)
        .select(
            "customer_id", "active_subscriptions", col("score").alias("churn_score")
        )
        .join(outcomes, "customer_id")
    )


def _is_active_at(timestamp: Column) -> Column:
    still_open = coalesce(col("valid_to") > timestamp, lit(True))
    return is_active() & (col("valid_from") <= timestamp) & still_open


def _expand_to_snapshots(df: DataFrame, time_col: str, cutoff: datetime) -> DataFrame:
    """Expand rows to the training and scoring snapshots, adding `as_of` and `age`.

    Each snapshot excludes rows later than its `as_of` time.
    """
    return (
        df.withColumn("as_of", explode(lit([cutoff - HORIZON, cutoff])))
        .withColumn("age", col("as_of") - col(time_col))
        .filter(col("age") >= timedelta(0))
    )


def _build_subscription_features(periods: DataFrame, cutoff: datetime) -> DataFrame:
    as_of = col("as_of")
    churned = ~bool_or(_is_active_at(as_of + HORIZON))
    started = col("valid_from") <= as_of
    return (
        periods.withColumn("as_of", explode(lit([cutoff - HORIZON, cutoff])))
        .groupBy(*_SNAPSHOT_KEYS)
        .agg(
            count_if(_is_active_at(as_of)).alias("active_subscriptions"),
            count_if(started).alias("periods"),
            count_if(started & (col("status") == "SUSPENDED")).alias("suspensions"),
            datediff(as_of, F.min("valid_from")).alias("tenure_days"),
            when(as_of + HORIZON <= cutoff, churned).alias("label"),
        )
        .filter(col("active_subscriptions") > 0)
    )


def _build_payment_features(payments: DataFrame, cutoff: datetime) -> DataFrame:
    failed = col("status") == "FAILED"
    return (
        _expand_to_snapshots(payments, "payment_time", cutoff)
        .groupBy(*_SNAPSHOT_KEYS)
        .agg(
            count("*").alias("payments"),
            count_if(failed).alias("failed_payments"),
            count_if(failed & (col("age") < 2 * HORIZON)).alias("recent_failures"),
        )
    )


def _build_usage_features(usage: DataFrame, cutoff: datetime) -> DataFrame:
    """Count events in the last 30 and 15 days to capture declining usage."""
    return (
        _expand_to_snapshots(usage, "event_time", cutoff)
        .filter(col("age") < HORIZON)
        .groupBy(*_SNAPSHOT_KEYS)
        .agg(
            count("*").alias("usage_events"),
            count_if(col("age") < HORIZON / 2).alias("late_usage_events"),
        )
    )


def _build_digital_features(digital_events: DataFrame, cutoff: datetime) -> DataFrame:
    return (
        _expand_to_snapshots(digital_events, "event_time", cutoff)
        .filter(col("age") < HORIZON)
        .groupBy(*_SNAPSHOT_KEYS)
        .agg(
            count("*").alias("digital_events"),
            count_if(col("event_name") == "support_chat").alias("support_chats"),
            count_if(col("event_name") == "cancel_view").alias("cancel_views"),
        )
    )
