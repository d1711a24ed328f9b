"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from ringlake.cli import discover_commands
from ringlake.operators.joins import skew_join
from ringlake.operators.ranking import first_per_key
from ringlake.operators.sizing import estimated_bytes
from ringlake.plans import audits, inspection
from ringlake.plans.customers import customer_change_feed
from ringlake.plans.datasets import Datasets
from ringlake.plans.products import customer_view
from ringlake.sources.extracts import read_extract, stream_extract
from ringlake.streaming.runs import run_available_now
from ringlake.tables.lake import Lake
from tests.compare import get_physical_plan

REPORTS = [
    function
    for function in discover_commands().values()
    if function.__module__.startswith("ringlake.plans")
    and function.__module__ not in (audits.__name__, inspection.__name__)
]


@pytest.fixture(scope="module")
def skew_prone(session_with):
    """Return a session with AQE thresholds low enough for small partitions to count as skewed."""
    return session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        }
    )


def make_skewed_facts(session) -> DataFrame:
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000).alias("customer_id")
    return session.range(0, 60_000, 1, 16).select(
        key, md5(F.hex("id")).alias("subscription_id")
    )


@pytest.mark.parametrize("report", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, awkward, report):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_physical_plan(report(spark, awkward))
    )


def test_deduplication_starts_before_single_shuffle(spark, awkward):
    plan = get_physical_plan(
        Datasets(spark, awkward)["usage_events_clean"].select("customer_id")
    )
    operators = re.findall(r"^\(\d+\) (WindowGroupLimit|Exchange)", plan, re.MULTILINE)
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]
    assert "_source_file" not in plan


def test_raw_column_filters_are_pushed_down(spark, awkward):
    plan = get_physical_plan(Datasets(spark, awkward)["customer_current"])
    assert re.search(
        r"PushedFilters: .*IsNull\(_rescued_data\).*GreaterThan\(sequence,0\)", plan
    )


def test_report_windows_are_sliced_only_for_hot_keys(spark, cramped, awkward):
    assert "_slice" not in get_physical_plan(customer_change_feed(spark, awkward))
    assert "_slice" in get_physical_plan(customer_change_feed(cramped, awkward))


def test_skew_join_with_aggregated_side_splits_hot_key(skew_prone):
    facts_df = make_skewed_facts(skew_prone)
    joined_df = skew_join(
        facts_df, facts_df.groupBy("customer_id").count(), "customer_id"
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_deduplication_after_skew_join_does_not_reintroduce_skew(skew_prone):
    facts_df = make_skewed_facts(skew_prone)
    joined_df = skew_join(
        facts_df, skew_prone.range(10).toDF("customer_id"), "customer_id", "inner"
    )
    deduped_df = first_per_key(
        joined_df, ["customer_id", "subscription_id"], ["subscription_id"]
    )
    assert re.search(
        r"hashpartitioning\(customer_id\S+ subscription_id",
        get_physical_plan(deduped_df),
    )


def test_customer_view_uses_skew_join_for_hot_customer_key(skew_prone, awkward):
    blank_columns = dict.fromkeys(
        ["customer_name", "email", "region", "segment"], lit("")
    )
    customers = skew_prone.range(6_000).toDF("customer_id").withColumns(blank_columns)
    subscription_columns = {"status": lit("ACTIVE"), "plan_id": col("subscription_id")}
    subscriptions = make_skewed_facts(skew_prone).withColumns(subscription_columns)
    view = customer_view(
        customers, subscriptions, read_extract(skew_prone, awkward, "ref_plans")
    )
    assert len(view.collect()) == 61_000
    assert "SortMergeJoin(skew=true) Inner" in get_physical_plan(view)


def test_micro_batches_have_aqe_enabled_and_size_estimates(spark, samples, lake_dir):
    data_dir = str(samples / "sf0.01")
    table = Lake(spark, lake_dir).table("invoices")
    observed = []

    def write_batch(batch_df, batch):
        aqe_enabled = batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        observed.append((aqe_enabled, estimated_bytes(batch_df)))
        table.append(batch_df, batch)

    run_available_now(stream_extract(spark, data_dir, "invoices"), table, write_batch)
    assert observed == [
        ("true", estimated_bytes(read_extract(spark, data_dir, "invoices")))
    ]
