"""Tests for quarantine replay, erasure, clustering and source merging. Each job is run twice."""

from pathlib import Path

from pyspark.sql.functions import count_distinct, input_file_name

from ringlake.jobs import silver, upkeep
from ringlake.jobs.governance import deleted_customer_erasure
from ringlake.tables.lake import Lake
from tests.compare import values
from tests.rows import (
    customer,
    deliver,
    invoice,
    to_kafka_messages,
    usage,
    digital_event,
)

RESCUED_FIELDS = {"_rescued_data": '{"loyalty":"gold"}'}


def test_quarantine_replay_releases_only_otherwise_valid_changes(
    spark, inbox, lake_dir
):
    changes = [
        customer("moved", 1),
        customer("moved", 2, "SOUTH", **RESCUED_FIELDS),
        customer("removed", 1),
        customer("removed", 2, op="D", **RESCUED_FIELDS),
        customer("gone", 1, **RESCUED_FIELDS),
        customer("gone", 2, op="D"),
        customer("broken", 0, **RESCUED_FIELDS),
    ]
    deliver(inbox, customers_cdc=changes)
    for from_replay in (True, False):
        current_df = upkeep.customer_quarantine_replay(spark, inbox, lake_dir)
        assert values(current_df, "region", "from_replay") == [("SOUTH", from_replay)]
        quarantined_df = silver.customer_quarantine(spark, inbox, lake_dir)
        assert values(quarantined_df, "customer_id") == ["broken"]
        assert silver.customer_changes_valid(spark, inbox, lake_dir).count() == 6


def test_erasure_purges_all_rows_of_deleted_customers_only(spark, inbox, lake_dir):
    recreated_customer_changes = [customer("C2", 1, op="D"), customer("C2", 2)]
    deliver(
        inbox,
        customers_cdc=[
            customer("C1", 1),
            customer("C1", 2, op="D"),
            customer("C1", 0),
            *recreated_customer_changes,
        ],
        invoices=[
            invoice("I1", 1, customer_id=cid) for cid in ("C1", "c1", "C2", "C2", None)
        ],
        digital_lines=[digital_event("D1", "10:00"), {"raw_line": "{"}],
    )
    files_before = {file: file.read_bytes() for file in Path(inbox).glob("*/*")}
    lake = Lake(spark, lake_dir)
    for _ in range(2):
        report_df = deleted_customer_erasure(spark, inbox, lake_dir)
        assert values(report_df.filter("table_name = 'invoices'")) == [
            ("invoices", 5, 1, 4, 1)
        ]
        assert values(lake.read("invoices_purged"), "customer_id") == [
            "C2",
            "C2",
            "c1",
            None,
        ]
        assert values(lake.read("customers_cdc_purged"), "customer_id") == ["C2", "C2"]
        assert values(lake.read("digital_lines_purged"), "raw_line") == ["{"]
        assert values(lake.read("erased_customers")) == [("C1", 2)]
    assert {file: file.read_bytes() for file in Path(inbox).glob("*/*")} == files_before


def test_clustering_splits_skewed_customer_and_colocates_others(
    session_with, inbox, lake_dir
):
    spark = session_with(
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    customer_ids = ["fleet" if i % 3 == 0 else f"C{i % 100}" for i in range(6_000)]
    events = [
        usage(f"U{i}", "10:00", customer_id=cid) for i, cid in enumerate(customer_ids)
    ]
    deliver(inbox, usage_events=events)
    for _ in range(2):
        totals_df = upkeep.usage_table_clustering(spark, inbox, lake_dir)
        assert values(totals_df, "event_count") == [6_000]

    stored_df = (
        Lake(spark, lake_dir)
        .read("usage_clustered")
        .withColumn("file", input_file_name())
    )
    rows_per_file = dict(values(stored_df.groupBy("file").count()))
    files_per_customer = dict(
        values(stored_df.groupBy("customer_id").agg(count_distinct("file")))
    )
    assert all("/usage_date=2025-03-01/" in file for file in rows_per_file)
    assert max(rows_per_file.values()) < 1_200
    assert files_per_customer.pop("fleet") >= 3
    assert max(files_per_customer.values()) <= 2


def test_file_events_take_precedence_over_realtime_events(spark, inbox, lake_dir):
    file_events = [
        usage("same", "10:00", bytes_up=None),
        usage("other", "10:00", bytes_up=1),
    ]
    realtime_events = [
        usage("same", "10:00"),
        usage("other", "10:00", bytes_up=9),
        usage("live", "10:00"),
    ]
    deliver(
        inbox,
        usage_events=file_events,
        usage_messages=to_kafka_messages(realtime_events),
    )
    for _ in range(2):
        merged_df = upkeep.usage_sources_merge(spark, inbox, lake_dir)
        assert values(merged_df, "event_id", "bytes_up", "seen_in", "differs") == [
            ("live", 0, "REALTIME", False),
            ("other", 1, "BOTH", True),
            ("same", 0, "BOTH", False),
        ]
