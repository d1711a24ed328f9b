"""Customer change history, cross-source profiles and identity resolution."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    posexplode,
    struct,
    zeroifnull,
)

from ringlake.functions.months import month_of
from ringlake.functions.traffic import total_event_bytes
from ringlake.functions.values import sum_amounts
from ringlake.operators.components import component_roots
from ringlake.operators.frames import stack
from ringlake.operators.joins import skew_join
from ringlake.operators.ranking import top_per_key
from ringlake.operators.series import monthly_window, forward_fill_months
from ringlake.plans.billing import invoice_balances
from ringlake.plans.datasets import Datasets
from ringlake.plans.digital import extract_payload_attributes
from ringlake.plans.feeds import CUSTOMERS, TRACKED_CUSTOMER_COLUMNS
from ringlake.plans.subscriptions import is_active

# An email address or device ID shared by more customers than this is treated as a placeholder.
MAX_CUSTOMERS_PER_IDENTIFIER = 20


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer change data feed: inserts, update pre- and post-images, and deletes.

    Replaying it in `commit_version` order reproduces the current customer table exactly.
    """
    return CUSTOMERS.log.change_feed(
        Datasets(spark, data_dir)["customer_changes_valid"]
    )


def customer_base_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end customer counts, entries and exits per region and segment.

    Counts are a running sum of transitions, so a customer who never changes costs only one row.
    """
    changes = Datasets(spark, data_dir)["customer_changes_valid"]
    group_cols = TRACKED_CUSTOMER_COLUMNS
    flow_cols = ["entered_count", "left_count"]
    net_change = col("entered_count") - col("left_count")
    monthly_counts = (
        CUSTOMERS.log.timeline(changes, month_of("effective_at"), group_cols)
        .select(
            "since", posexplode(array("state_before", "state")).alias("enters", "place")
        )
        .filter(col("place").isNotNull())
        .select(col("since").alias("month_start"), "place.*", "enters")
        .groupBy("month_start", *group_cols)
        .agg(
            count_if(col("enters") == 1).alias("entered_count"),
            count_if(col("enters") == 0).alias("left_count"),
        )
        .withColumn(
            "customer_count", F.sum(net_change).over(monthly_window(*group_cols))
        )
    )
    last_month = changes.agg(month_of(F.max("effective_at"))).scalar()
    return (
        forward_fill_months(monthly_counts, group_cols, last_month, flow_cols)
        .filter((col("customer_count") > 0) | (col("left_count") > 0))
        .select("month_start", *group_cols, "customer_count", *flow_cols)
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per current customer with subscription, billing, usage and digital metrics.

    Each source is aggregated to one row per customer first to avoid join fan-out.
    """
    data = Datasets(spark, data_dir)
    # Sum the fees of duplicate plan rows, consistent with the customer 360 view.
    fees = (
        data["ref_plans"]
        .groupBy("plan_id")
        .agg(F.sum("monthly_fee").alias("listed_fees"))
    )
    subscriptions = (
        skew_join(data["subscription_current"].filter(is_active()), fees, "plan_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("active_subscriptions"),
            F.sum("listed_fees").alias("monthly_revenue"),
        )
    )
    billing = (
        invoice_balances(data["invoices_valid"], data["payments_valid"])
        .groupBy("customer_id")
        .agg(count("*").alias("invoice_count"), sum_amounts("balance").alias("balance"))
    )
    usage = (
        data["usage_events_clean"]
        .groupBy("customer_id")
        .agg(
            count("*").alias("usage_event_count"),
            F.sum(total_event_bytes()).alias("total_bytes"),
            F.max("event_time").alias("last_usage_at"),
        )
    )
    digital = (
        data["digital_events_clean"]
        .groupBy("customer_id")
        .agg(
            count("*").alias("digital_event_count"),
            max_by("event_name", struct("event_time", "event_id")).alias(
                "last_digital_event"
            ),
        )
    )
    return reduce(
        lambda acc, df: acc.join(df, "customer_id", "left"),
        [subscriptions, billing, usage, digital],
        data["customer_current"].select("customer_id", "region", "segment"),
    ).fillna(0)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group current customers linked by shared email addresses or devices.

    Links are transitive: each group is a connected component, identified by its lowest customer ID.
    """
    data = Datasets(spark, data_dir)
    customers = data["customer_current"].select("customer_id")
    emails = data["customer_changes_valid"].filter(col("op") == "U")
    devices = extract_payload_attributes(data["digital_events_clean"]).filter(
        col("device_id") != ""
    )
    identifiers = stack(
        df.select("customer_id", lit(kind).alias("kind"), col(kind).alias("value"))
        for kind, df in {"email": emails, "device_id": devices}.items()
    )
    customer_identifiers = identifiers.distinct().join(
        customers, "customer_id", "left_semi"
    )

    # One customer over the limit is enough to detect a placeholder, so avoid shuffling the rest.
    identifier_window = Window.partitionBy("kind", "value")
    edges = (
        top_per_key(
            customer_identifiers,
            ["kind", "value"],
            ["customer_id"],
            MAX_CUSTOMERS_PER_IDENTIFIER + 1,
            "holder_no",
        )
        .select(
            "customer_id",
            F.min("customer_id").over(identifier_window).alias("first_holder"),
            F.max("holder_no").over(identifier_window).alias("holders"),
        )
        .filter(col("holders") <= MAX_CUSTOMERS_PER_IDENTIFIER)
    )
    roots = component_roots(edges.drop("holders")).toDF("customer_id", "group_id")
    members = customers.join(roots, "customer_id", "left").withColumn(
        "group_id", coalesce("group_id", "customer_id")
    )
    return skew_join(members, roots.groupBy("group_id").count(), "group_id").select(
        "customer_id", "group_id", (zeroifnull("count") + 1).alias("group_size")
    )
