"""Tests for partition pruning, file layout and incremental processing."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, collect_list, hour, input_file_name

from ringlake.jobs import bronze, lakehouse, silver
from ringlake.jobs.matching import invoice_payment_stream_match
from ringlake.jobs.realtime import usage_realtime_clean
from ringlake.jobs.upkeep import usage_sources_merge
from ringlake.operators.cdc import ChangeLog
from ringlake.sources.files import STEP_BYTES_SETTING
from ringlake.tables.lake import Lake
from ringlake.tables.table import DAY, MONTH, Table
from tests.compare import values
from tests.rows import (
    customer,
    deliver,
    invoice,
    write_landing_files,
    to_kafka_messages,
    payment,
    usage,
    digital_event,
)

NEXT_DAY = "2025-03-02"
NEXT_MORNING = {"event_time": f"{NEXT_DAY}T10:00:00Z"}


def corrupt_files(base_dir: str, pattern: str) -> None:
    """Overwrite the matching Parquet files with zeros so that any read of them fails."""
    files = list(Path(base_dir).glob(f"{pattern}/**/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


def test_day_filter_prunes_other_partitions(spark, inbox, lake_dir):
    events = [usage("U1", "10:00"), usage("U2", "10:00", **NEXT_MORNING)]
    deliver(
        inbox,
        usage_events=events,
        usage_messages=to_kafka_messages(events),
        digital_lines=[
            digital_event("D1", "10:00"),
            digital_event("D2", "10:00", **NEXT_MORNING),
        ],
    )
    dataset_names = ["usage_events_clean", "digital_events_clean"]
    lake = lakehouse.refresh(spark, lake_dir, inbox, datasets=dataset_names)
    usage_realtime_clean(spark, inbox, lake_dir)
    corrupt_files(lake_dir, f"silver/*/*/{DAY}=2025-03-01")
    for name in (*dataset_names, "usage_realtime_clean"):
        assert values(lake.read(name).filter(col(DAY) == NEXT_DAY), "customer_id") == [
            "C1"
        ]


def test_billing_month_filter_prunes_other_partitions(spark, inbox, lake_dir):
    days = ["2025-03-31", "2025-04-01"]
    deliver(inbox, invoices=[invoice(day, 1, day) for day in days])
    deliver(inbox, payments=[payment("Y1", day, 1, day) for day in days])
    lake = lakehouse.refresh(spark, lake_dir, inbox, datasets=["billing_summary"])
    corrupt_files(lake_dir, f"silver/*/*/{MONTH}=2025-03-01")
    for name in ("invoices_valid", "payments_valid"):
        assert (
            values(lake.read(name).filter(col(MONTH) == days[1]), "invoice_id")
            == days[1:]
        )


def test_customer_skew_does_not_produce_oversized_files(session_with, inbox, lake_dir):
    spark = session_with(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32KB",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
        }
    )
    customer_ids = ["fleet" if i % 3 == 0 else f"C{i % 100}" for i in range(12_000)]
    events = [
        usage(f"U{i}", "10:00", customer_id=cid) for i, cid in enumerate(customer_ids)
    ]
    deliver(inbox, usage_events=events)
    silver.usage_events_clean(spark, inbox, lake_dir)
    clean_df = Lake(spark, lake_dir).read("usage_events_clean")
    stored_df = clean_df.withColumn("file", input_file_name())
    ids_per_file = values(
        stored_df.groupBy("file").agg(collect_list("customer_id")).drop("file")
    )
    assert max(map(len, ids_per_file)) < 3_000
    assert all(ids == sorted(ids) for ids in ids_per_file)


def test_incremental_run_does_not_reread_processed_usage(spark, lake_dir, landing):
    write_landing_files(landing, customers_cdc=[customer("C1", 1)])
    write_landing_files(landing, usage_events=[usage("U1", "10:00", bytes_up=1)])
    lakehouse.refresh(spark, lake_dir, landing_dir=landing)
    usage_sources_merge(spark, lake_dir, lake_dir)
    corrupt_files(lake_dir, "*/usage_events*/version=*")

    write_landing_files(landing, customers_cdc=[customer("C1", 2, "SOUTH")])
    write_landing_files(landing, usage_events=[usage("U2", "10:20", bytes_up=2)])
    regional_df = lakehouse.refresh(spark, lake_dir, landing_dir=landing).read(
        "usage_by_region"
    )
    assert values(regional_df, "region", "event_count", "bytes_up") == [("SOUTH", 2, 3)]
    assert values(usage_sources_merge(spark, lake_dir, lake_dir), "event_id") == [
        "U1",
        "U2",
    ]


def test_incremental_refresh_reports_row_counts_before_and_after(
    spark, lake_dir, landing
):
    write_landing_files(
        landing, customers_cdc=[customer("C1", 1)], usage_events=[usage("U1", "10:00")]
    )
    lakehouse.refresh(spark, lake_dir, landing_dir=landing)
    write_landing_files(
        landing,
        customers_cdc=[customer("C1", 2, "SOUTH")],
        usage_events=[usage("U2", "10:20")],
    )
    report_df = lakehouse.lakehouse_incremental_refresh(spark, landing, lake_dir)
    assert values(report_df.filter("dataset IN ('customer_history', 'usage_5m')")) == [
        ("customer_history", "silver", 1, 2),
        ("usage_5m", "gold", 0, 1),
    ]


@pytest.mark.parametrize("job", [silver.customer_current, silver.customer_history])
def test_incremental_run_ranks_only_changed_customers(
    cramped, inbox, lake_dir, monkeypatch, job
):
    deliver(inbox, customers_cdc=[customer(f"C{i}", 1) for i in range(300)])
    job(cramped, inbox, lake_dir)
    ranked_keys = set()
    original_winners = ChangeLog.winners

    def winners_spy(change_log, changes_df, *partition_cols):
        ranked_keys.update(values(changes_df, change_log.key))
        return original_winners(change_log, changes_df, *partition_cols)

    monkeypatch.setattr(ChangeLog, "winners", winners_spy)
    deliver(
        inbox, customers_cdc=[customer("C7", 2, "SOUTH"), customer("C211", 2, "SOUTH")]
    )
    result_df = job(cramped, inbox, lake_dir)
    assert (
        ranked_keys
        == {"C7", "C211"}
        == set(values(result_df.filter("region = 'SOUTH'"), "customer_id"))
    )
    assert len(set(values(result_df, "customer_id"))) == 300


def test_late_payment_reads_only_partitions_in_match_window(spark, inbox, lake_dir):
    deliver(
        inbox,
        invoices=[invoice(f"I{month}", 1, f"2025-0{month}-01") for month in (1, 5, 9)],
    )
    invoice_payment_stream_match(spark, inbox, lake_dir)
    corrupt_files(lake_dir, f"gold/*/_state/waiting/*/{DAY}=2025-05-01")
    deliver(
        inbox,
        payments=[
            payment("Y", f"I{month}", 1, f"2025-0{month}-30") for month in (1, 9)
        ],
    )
    matches_df = invoice_payment_stream_match(spark, inbox, lake_dir)
    assert values(matches_df, "invoice_date") == [date(2025, 1, 1), date(2025, 9, 1)]


def test_resumed_backlog_produces_same_silver_as_single_batch(
    spark, session_with, landing, tmp_path, monkeypatch
):
    events = [
        ("newest", "12:00"),
        ("twin", "11:00"),
        ("twin", "10:00"),
        ("old", "09:00"),
    ]
    for event_id, event_time in events:
        write_landing_files(landing, usage_events=[usage(event_id, event_time)])
    small_batch_spark = session_with({STEP_BYTES_SETTING: 1})
    original_commit = Table.commit

    def refresh(session, lake_name: str) -> Lake:
        return lakehouse.refresh(
            session, str(tmp_path / lake_name), None, landing, ["usage_events"]
        )

    def fail_on_third_commit(table, draft, version):
        assert version.number < 3
        original_commit(table, draft, version)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "commit", fail_on_third_commit)
        refresh(small_batch_spark, "in steps")
    assert Lake(spark, str(tmp_path / "in steps")).read("usage_events").count() == 2

    for lake in (refresh(small_batch_spark, "in steps"), refresh(spark, "at once")):
        assert values(
            lake.read("usage_events_clean"), "event_id", hour("event_time")
        ) == [
            ("newest", 12),
            ("old", 9),
            ("twin", 10),
        ]


def test_ingest_reports_file_stats_and_rescued_fields(spark, lake_dir, landing):
    # The last two lines are intentionally invalid.
    write_landing_files(
        landing,
        usage_events=[
            usage("U1", "10:00"),
            usage("U2", "10:00", bytes_up="1", x=1),
            "{",
        ],
    )
    file_stats_df = bronze.landing_ingest(spark, landing, lake_dir).drop("source_file")
    assert values(file_stats_df) == [("usage_events", 3, 2, 1, 9)]
    parsed_df = bronze.usage_files_ingest(spark, landing, lake_dir).filter(
        "NOT malformed"
    )
    assert values(parsed_df, "event_id", "rescued_fields") == [
        ("U1", None),
        ("U2", "bytes_up,x"),
    ]
