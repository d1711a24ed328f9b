"""Tests that audits and reconciliations reflect a lake's actual run history."""

from ringlake.jobs import lakehouse, silver
from ringlake.jobs.upkeep import customer_quarantine_replay
from ringlake.jobs.verification import (
    customer_cdc_reconciliation,
    realtime_reconciliation,
)
from ringlake.plans import audits
from tests.compare import values
from tests.rows import (
    at,
    customer,
    deliver,
    invoice,
    write_landing_files,
    to_kafka_messages,
    usage,
)

RESCUED_FIELDS = {"_rescued_data": '{"loyalty":"gold"}'}


def test_single_run_drops_no_late_events(spark, samples, lake_dir):
    clean_df = silver.usage_events_clean(spark, str(samples / "sf0.01"), lake_dir)
    assert audits.usage_lost_to_lateness(spark, lake_dir).isEmpty()
    counts = dict(
        values(
            audits.usage_row_disposition(spark, lake_dir), "disposition", "row_count"
        )
    )
    assert counts.keys() == {"ACCEPTED", "DUPLICATE", "REJECTED"}
    assert counts["ACCEPTED"] == clean_df.count()


def test_file_ingestion_audits_account_for_every_row_per_run(spark, lake_dir, landing):
    batches = [
        [usage("old", "09:00", bytes_up=1), usage("new", "10:30", bytes_up=2)],
        [usage("lost", "10:00", bytes_up=4)],
        [usage("old", "09:00"), usage("new", "10:30"), usage("bad", "10:31", "FAX")],
    ]
    for events in batches:
        write_landing_files(landing, usage_events=events)
        lakehouse.refresh(spark, lake_dir, None, landing, ["usage_events_clean"])

    late_df = audits.usage_lost_to_lateness(spark, lake_dir)
    assert values(late_df, "event_id", "run_no", "seconds_behind") == [
        ("lost", 2, 1200)
    ]
    assert values(audits.usage_row_disposition(spark, lake_dir)) == [
        (1, "ACCEPTED", 2, 3),
        (2, "LATE", 1, 4),
        (3, "DUPLICATE", 1, 0),
        (3, "LATE", 1, 0),
        (3, "REJECTED", 1, 0),
    ]
    report = audits.run_report(spark, lake_dir)
    assert values(report, "run_no", "watermark", "passed_rows", "failed_rows") == [
        (1, None, 2, 0),
        (2, at("10:20"), 1, 0),
        (3, at("10:20"), 2, 1),
    ]


def test_each_run_records_rule_pass_and_fail_counts(spark, inbox, lake_dir):
    for amounts in ([1, 2, -1], [-1], []):
        deliver(inbox, invoices=[invoice("I1", amount) for amount in amounts])
        silver.invoices_valid(spark, inbox, lake_dir)
    report = audits.run_report(spark, lake_dir)
    assert values(report, "rule_name", "run_no", "passed_rows", "failed_rows") == [
        ("valid_invoice", 1, 2, 1),
        ("valid_invoice", 2, 0, 1),
        ("valid_invoice", 3, 0, 0),
    ]


def test_realtime_reconciliation_passes_with_late_duplicate_and_reused_ids(
    spark, inbox, lake_dir
):
    first_batch = [usage("early", "10:00"), usage("held", "10:30")]
    second_batch = [
        usage("late", "10:01"),
        usage("held", "10:31"),
        usage("early", "10:50"),
    ]
    for messages in (
        to_kafka_messages(first_batch),
        to_kafka_messages(second_batch, 2),
    ):
        deliver(inbox, usage_messages=messages)
        checks = values(realtime_reconciliation(spark, inbox, lake_dir))
    assert checks == [
        ("bronze_rows", 5, 5, "PASS"),
        ("closed_window_events", 2, 2, "PASS"),
        ("closed_windows", 2, 2, "PASS"),
        ("quarantine_rows", 0, 0, "PASS"),
        ("repeated_silver_ids", 1, 1, "PASS"),
        ("silver_rows", 3, 3, "PASS"),
    ]


def test_customer_reconciliation_passes_after_replay_and_new_reject(
    spark, inbox, lake_dir
):
    deliver(
        inbox,
        customers_cdc=[customer("C1", 1), customer("C1", 2, "SOUTH", **RESCUED_FIELDS)],
    )
    customer_quarantine_replay(spark, inbox, lake_dir)
    deliver(inbox, customers_cdc=[customer("C2", 1, **RESCUED_FIELDS)])
    checks = values(customer_cdc_reconciliation(spark, inbox, lake_dir))
    assert {result for *_, result in checks} == {"PASS"}
    assert {
        ("valid_changes", 2, 2, "PASS"),
        ("quarantined_changes", 1, 1, "PASS"),
    } <= set(checks)
