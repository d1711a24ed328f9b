"""Jobs that each build and publish one gold table from its raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from ringlake.jobs.bronze import load_list
from ringlake.jobs.flows import (
    closing,
    publish,
    refine_feed,
    track_current,
    track_daily_usage,
)
from ringlake.plans.feeds import CUSTOMERS, INVOICES, PAYMENTS, SUBSCRIPTIONS, USAGE
from ringlake.session import run_in_parallel
from ringlake.streaming.dedup import RUN
from ringlake.tables.lake import Lake, writing_to


def customer_360(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Publish current customers with their subscriptions and plans. `email` is tagged as PII."""
    with writing_to(spark, lake_dir) as lake:
        run_in_parallel(
            spark,
            lambda: refine_feed(lake, CUSTOMERS, data_dir, then=[track_current]),
            lambda: refine_feed(lake, SUBSCRIPTIONS, data_dir, then=[track_current]),
            lambda: load_list(lake, "ref_plans", data_dir),
        )
        publish(lake, "customer_360")
    return lake.read("customer_360")


def billing_summary(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Publish invoiced, collected and outstanding amounts per invoice date, exact to the cent."""
    with writing_to(spark, lake_dir) as lake:
        run_in_parallel(
            spark,
            lambda: refine_feed(lake, INVOICES, data_dir),
            lambda: refine_feed(lake, PAYMENTS, data_dir),
        )
        publish(lake, "billing_summary")
    return lake.read("billing_summary")


def usage_by_region(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Publish daily usage by event type and the customer's current region."""
    with writing_to(spark, lake_dir) as lake:
        run_in_parallel(
            spark,
            lambda: refine_feed(lake, USAGE, data_dir, then=[track_daily_usage]),
            lambda: refine_feed(lake, CUSTOMERS, data_dir, then=[track_current]),
        )
        publish(lake, "usage_by_region")
    return lake.read("usage_by_region")


def usage_5m(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Publish usage by event type in five-minute windows, each emitted once after it closes."""
    with writing_to(spark, lake_dir) as lake:
        refine_feed(lake, USAGE, data_dir, then=[closing("usage_5m")])
    return lake.read("usage_5m").drop(RUN)


def usage_5m_by_run(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return a lake's closed five-minute windows, with the run number in `emitted_in_run`."""
    return (
        Lake(spark, lake_dir).read("usage_5m").withColumnRenamed(RUN, "emitted_in_run")
    )
