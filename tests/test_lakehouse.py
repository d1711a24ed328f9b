"""End-to-end lakehouse tests, from JSON landing files to the dashboard, on small synthetic data."""

import os
from datetime import date
from pathlib import Path

import pytest

from ringlake.jobs import bronze, gold, lakehouse, silver
from ringlake.jobs.governance import customer_360_safe
from ringlake.jobs.verification import (
    check_customer_tables,
    customer_cdc_reconciliation,
)
from ringlake.operators.privacy import MASK, PiiExposureError
from ringlake.plans import dashboard, inspection
from ringlake.plans.customers import customer_change_feed
from ringlake.plans.quality import reject_cause_breakdown
from ringlake.tables.lake import Lake, writing_to
from ringlake.tables.lease import RunInProgressError
from tests.compare import values
from tests.rows import (
    customer,
    deliver,
    invoice,
    write_landing_files,
    payment,
    plan,
    subscription,
    usage,
    digital_event,
)

CUSTOMER_CHANGES = [
    customer("C1", 1, email=" Ann@Mail.example "),
    customer("C1", 3, "SOUTH", email=" Ann@Mail.example "),
    customer("C1", 2, customer_name="Ann Renamed", op="u "),
    customer("C2", 2, None, op="D"),
    customer("C2", 1, "EAST"),
    customer("C3", 1, "WEST"),
    customer("C4", 1, "SOUTH"),
]
# Each record is intentionally invalid in a different way.
BAD_CUSTOMER_CHANGES = [
    customer("C5", 1, email="no address"),
    customer("C6", 0),
    customer("C7", 1, op="I"),
    customer("C8", 1, loyalty="gold"),
    customer("C9", "one"),
    "not json",
]
SUBSCRIPTION_CHANGES = [
    subscription("S1", 1, "C1", "P1", status=" active"),
    subscription("S3", 1, "C3", "P2"),
    subscription("S4", 1, "C4", "P1", status="SUSPENDED"),
    subscription("S4", 2, "C4", None, op="D"),
    subscription("S5", 1, "C1", "P1", status="PAUSED"),
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> tuple[Lake, str]:
    """Run the initial refresh and return the lake and its landing directory."""
    landing = str(tmp_path_factory.mktemp("landing"))
    write_landing_files(
        landing,
        customers_cdc=[*CUSTOMER_CHANGES, "", *BAD_CUSTOMER_CHANGES, " \t"],
        subscriptions_cdc=SUBSCRIPTION_CHANGES,
        ref_plans=[plan("P1", 699.0, 100), plan("P2", 999.0, 200)],
        usage_events=[
            usage("U1", "10:01", bytes_up=5),
            usage("U2", "10:02", customer_id="C2", bytes_up=None),
            usage("U3", "10:03", bytes_up="5"),
        ],
        digital_lines=[
            digital_event("D1", "10:00", payload={"geo": {"city": "Aby"}})["raw_line"],
            "{",
        ],
    )
    return (
        lakehouse.refresh(spark, str(tmp_path_factory.mktemp("lake")), None, landing),
        landing,
    )


@pytest.fixture
def lake(built) -> Lake:
    return built[0]


def test_dashboard_metrics(spark, lake):
    assert values(dashboard.customer_kpis(spark, lake.root.path)) == [
        (3, 2, 1698.0, 849.0)
    ]
    by_region = dashboard.revenue_by_region(spark, lake.root.path).collect()
    assert by_region == [("WEST", 1, 999.0), ("SOUTH", 2, 699.0)]


def test_every_non_blank_line_is_valid_or_quarantined(lake):
    rejected = values(lake.read("customer_quarantine"), "customer_id", "_rescued_data")
    assert lake.read("customer_changes_valid").count() == len(CUSTOMER_CHANGES)
    assert rejected == [
        ("C5", None),
        ("C6", None),
        ("C7", None),
        ("C8", '{"loyalty":"gold"}'),
        ("C9", '{"sequence":"one"}'),
        (None, "not json"),
    ]


def test_bronze_rows_record_source_file_and_ingestion_time(built):
    lake, landing = built
    (file,) = Path(landing, "customers_cdc").iterdir()
    provenance_df = (
        lake.read("customers_cdc").select("_source_file", "_ingested_at").distinct()
    )
    ((source_file, ingested_at),) = values(provenance_df)
    assert source_file.endswith(str(file))
    assert ingested_at is not None


def test_only_region_or_segment_changes_create_scd2_versions(lake):
    columns = (
        "customer_id",
        "start_sequence",
        "end_sequence",
        "region",
        "customer_name",
    )
    assert values(
        lake.read("customer_history").filter("customer_id < 'C3'"), *columns
    ) == [
        ("C1", 1, 3, "NORTH", "Ann Renamed"),
        ("C1", 3, None, "SOUTH", "Name of C1"),
        ("C2", 1, 2, "EAST", "Name of C2"),
    ]


def test_change_feed_contains_all_change_types(spark, lake):
    counts_df = (
        customer_change_feed(spark, lake.root.path).groupBy("change_type").count()
    )
    expected = {"insert": 4, "update_preimage": 2, "update_postimage": 2, "delete": 1}
    assert dict(values(counts_df)) == expected


def test_deleted_customer_usage_has_null_region_and_mistyped_usage_is_quarantined(lake):
    totals = values(lake.read("usage_by_region"), "region", "bytes_up")
    assert totals == [("SOUTH", 5), (None, None)]
    assert values(lake.read("usage_quarantine"), "event_id") == ["U3"]


def test_quality_reports_do_not_require_kafka(spark, lake):
    causes = reject_cause_breakdown(spark, lake.root.path).filter(
        "rule_name LIKE '%usage%'"
    )
    assert values(causes) == [("valid_usage_event", "_rescued_data", 1, 1)]


def test_stored_payloads_can_be_queried_by_path(spark, lake):
    query = (
        "SELECT variant_get(payload, '$.geo.city', 'string') FROM digital_events_clean"
    )
    assert values(inspection.sql(spark, lake.root.path, query)) == ["Aby"]
    assert values(lake.read("digital_quarantine"), "raw_line") == ["{"]


def test_emails_are_masked_unless_viewer_is_entitled(spark, lake):
    lake_dir = lake.root.path
    query = "SELECT min(email) FROM customer_history"
    assert (
        values(dashboard.customer_detail_masked(spark, lake_dir), "email") == [MASK] * 3
    )
    assert values(inspection.sql(spark, lake_dir, query)) == [MASK]
    assert (
        dashboard.customer_detail_masked(spark, lake_dir, True).first().email
        == "ann@mail.example"
    )
    assert values(inspection.sql(spark, lake_dir, query, entitled=True)) == [
        "ann@mail.example"
    ]


def test_customer_detail_is_sorted_by_customer_id(spark, samples):
    detail_df = dashboard.customer_detail_masked(spark, str(samples / "sf0.01"))
    ids = [row.customer_id for row in detail_df.collect()]
    assert len(ids) > 100 and ids == sorted(ids)


def test_every_stored_email_column_is_tagged_as_pii(spark, lake):
    inventory = inspection.inventory(spark, lake.root.path)
    pii_columns_by_dataset = dict(values(inventory, "dataset", "personal_columns"))
    assert pii_columns_by_dataset.keys() >= set(lakehouse.DATASETS)
    for name, columns in pii_columns_by_dataset.items():
        assert columns == [
            column for column in lake.read(name).columns if column == "email"
        ]


def test_pii_columns_cannot_be_shared(spark, lake, lake_dir):
    with pytest.raises(PiiExposureError):
        customer_360_safe(
            spark, lake.root.path, lake_dir, columns=["customer_id", "email"]
        )
    assert not Lake(spark, lake_dir).has("customer_360_safe")
    shared_df = customer_360_safe(spark, lake.root.path, lake_dir)
    assert (shared_df.count(), len(shared_df.columns)) == (3, 8)


def test_refresh_without_new_files_writes_nothing(spark, built):
    lake, landing = built
    before = {name: lake.table(name).latest() for name in lake.stored()}
    lakehouse.refresh(spark, lake.root.path, landing_dir=landing)
    assert {name: lake.table(name).latest() for name in lake.stored()} == before


def test_concurrent_run_is_rejected(spark, lake_dir, landing):
    with writing_to(spark, lake_dir), pytest.raises(RunInProgressError):
        lakehouse.refresh(spark, lake_dir, landing_dir=landing)


def test_late_arriving_change_splits_existing_scd2_version(spark, lake_dir, landing):
    write_landing_files(
        landing, customers_cdc=[customer("C1", 1), customer("C1", 5), customer("C2", 1)]
    )
    lakehouse.refresh(spark, lake_dir, None, landing, ["customer_history"])
    write_landing_files(landing, customers_cdc=[customer("C1", 3, "SOUTH")])
    merged_df = lakehouse.customer_history_files_merge(spark, landing, lake_dir)

    assert values(
        merged_df, "customer_id", "start_sequence", "end_sequence", "merge_effect"
    ) == [
        ("C1", 1, 3, "CHANGED"),
        ("C1", 3, 5, "NEW"),
        ("C1", 5, None, "NEW"),
        ("C2", 1, None, "SAME"),
    ]


def test_reconciliation_detects_stale_customer_and_duplicate_version(
    spark, lake_dir, landing
):
    write_landing_files(landing, customers_cdc=CUSTOMER_CHANGES)
    lake = lakehouse.refresh(spark, lake_dir, None, landing, ["customers_cdc"])
    assert set(
        values(customer_cdc_reconciliation(spark, None, lake_dir), "result")
    ) == {"PASS"}

    current = lake.table("customer_current")
    history = lake.table("customer_history")
    current.replace(current.read().replace("WEST", "EAST"))
    history.replace(history.read().union(history.read().filter("customer_id = 'C2'")))
    failed_df = check_customer_tables(lake, lake.read("customers_cdc")).filter(
        "result = 'FAIL'"
    )
    assert values(failed_df, "check_name") == [
        "missing_or_stale_customers",
        "overlapping_versions",
    ]


def test_new_billing_files_restate_earlier_dates(spark, lake_dir, landing):
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))
    invoices = [invoice("I1", 100), invoice("I2", 80, str(day2)), invoice("I4", -1)]
    payments = [payment("Y1", "I2", 90), payment("Y2", "I3", 10)]
    payments += [payment("Y3", "I1", 5, status="FAILED")]
    write_landing_files(landing, invoices=invoices, payments=payments)
    lakehouse.refresh(spark, lake_dir, None, landing, ["billing_summary"])
    late_invoices = [invoice("I1", 100), invoice("I3", 10, str(day3))]
    write_landing_files(
        landing,
        invoices=late_invoices,
        payments=[payment("Y4", "I1", 60, "2025-06-01")],
    )

    assert values(lakehouse.billing_files_refresh(spark, landing, lake_dir)) == [
        (day1, 1, 200, 120, 80, True),
        (day2, 1, 80, 90, -10, False),
        (day3, 1, 10, 10, 0, True),
    ]


def test_changed_reference_table_is_fully_overwritten(spark, lake_dir, landing):
    write_landing_files(landing, ref_plans=[plan("P1", 10.0), plan("P2", 20.0)])
    bronze.reference_tables_load(spark, landing, lake_dir)
    (file,) = Path(landing, "ref_plans").iterdir()
    file.write_text('{"plan_id": "P1", "monthly_fee": 12}\n')
    loaded_df = bronze.reference_tables_load(spark, landing, lake_dir)
    assert values(loaded_df, "ref_id", "monthly_fee") == [("P1", 12.0)]
    assert values(inspection.unused_folders(spark, lake_dir), "dataset") == [
        "ref_plans"
    ]


def test_probe_ingests_each_file_once_regardless_of_age(spark, lake_dir, landing):
    assert bronze.file_events_probe(spark, landing, lake_dir).isEmpty()
    write_landing_files(landing, probe=[{"event_id": "P1", "more": 1}])
    bronze.file_events_probe(spark, landing, lake_dir)
    restored_file = Path(landing, "probe", "restored.json")
    restored_file.write_text('{"event_id": 2}')
    os.utime(restored_file, (1_000_000_000, 1_000_000_000))
    assert values(bronze.file_events_probe(spark, landing, lake_dir), "event_id") == [
        "2",
        "P1",
    ]


def test_standalone_job_resumes_after_refresh(spark, inbox, lake_dir):
    deliver(inbox, invoices=[invoice("I1", 1)])
    lakehouse.refresh(spark, lake_dir, inbox, datasets=["invoices_valid"])
    deliver(inbox, invoices=[invoice("I2", 2)])
    assert values(gold.billing_summary(spark, inbox, lake_dir), "invoiced_amount") == [
        3
    ]


def test_bronze_ingestion_is_rejected_for_feed_already_read_in_place(
    spark, inbox, lake_dir
):
    silver.invoices_valid(spark, inbox, lake_dir)
    with pytest.raises(ValueError, match="would double rows"):
        lakehouse.refresh(spark, lake_dir, inbox, datasets=["invoices_valid"])


def test_missing_directories_and_unknown_datasets_raise(spark, lake_dir, landing):
    with pytest.raises(FileNotFoundError):
        lakehouse.refresh(spark, lake_dir, landing_dir=f"{landing}-typo")
    with pytest.raises(FileNotFoundError):
        silver.invoices_valid(spark, landing, lake_dir)
    with pytest.raises(ValueError, match="customer_306"):
        lakehouse.refresh(spark, lake_dir, datasets=["customer_306"])
