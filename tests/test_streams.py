"""Tests for streaming state across runs: watermarks, deduplication IDs, open windows and totals."""

import logging
from datetime import datetime

import pytest

from ringlake import session
from ringlake.jobs import gold, realtime, silver
from ringlake.jobs.alerts import allowance_alerts_stream
from ringlake.jobs.matching import invoice_payment_stream_match
from ringlake.jobs.plan_revenue import plan_revenue_live
from ringlake.jobs.sessions import digital_sessions
from ringlake.jobs.upkeep import expectation_report
from ringlake.jobs.verification import check_realtime_tables
from ringlake.sources import broker
from ringlake.tables.lake import Lake
from tests.compare import values
from tests.rows import (
    at,
    customer,
    deliver,
    to_kafka_messages,
    plan,
    subscription,
    usage,
    digital_event,
)

MB = 1_000_000


def make_on_time_usage(subscriptions: list[dict]) -> list[dict]:
    """Build one high-volume usage event per subscription, out of order but within nine minutes."""
    return [
        usage(
            f"U{i}",
            f"10:0{i * 7 % 9}",
            customer_id=sub["customer_id"],
            bytes_up=i * 40 * MB,
        )
        for i, sub in enumerate(subscriptions)
    ]


def increase_plan_terms(plan_row: dict, increment: int) -> dict:
    """Return a copy of the plan with `increment` added to its fee and allowance, where non-null."""
    terms = ("monthly_fee", "data_gb")
    return plan_row | {
        name: plan_row[name] + increment for name in terms if plan_row[name] is not None
    }


@pytest.fixture
def run(spark, inbox, lake_dir):
    """Return a helper that writes input rows and runs a job, always against the same lake."""

    def deliver_and_run(job, **tables):
        deliver(inbox, **tables)
        return job(spark, inbox, lake_dir)

    return deliver_and_run


def test_advancing_watermark_closes_realtime_windows(spark, run, lake_dir):
    events = [
        usage("R1", "10:01:00", bytes_up=1000, bytes_down=5000),
        usage("R2", "10:01:05", "VOICE", duration_seconds=60),
        usage("R3", "10:01:10", "SMS"),
        usage("R3", "10:01:11", "SMS"),
        usage("R4", "10:01:15", bytes_up=2000, bytes_down=7000),
        usage("R5", "10:01:20", bytes_up=-1),
    ]
    assert run(
        realtime.usage_realtime_5m, usage_messages=to_kafka_messages(events)
    ).isEmpty()
    windows_df = run(
        realtime.usage_realtime_5m,
        usage_messages=to_kafka_messages([usage("R6", "10:21")], 6),
    )
    assert values(windows_df) == [
        (at("10:00"), at("10:05"), "DATA", 2, 3000, 12000, 0),
        (at("10:00"), at("10:05"), "SMS", 1, 0, 0, 0),
        (at("10:00"), at("10:05"), "VOICE", 1, 0, 0, 60),
    ]

    lake = Lake(spark, lake_dir)
    assert values(check_realtime_tables(lake, lake.read("usage_messages"))) == [
        ("bronze_rows", 7, 7, "PASS"),
        ("closed_window_events", 4, 4, "PASS"),
        ("closed_windows", 3, 3, "PASS"),
        ("quarantine_rows", 1, 1, "PASS"),
        ("repeated_silver_ids", 0, 0, "PASS"),
        ("silver_rows", 5, 5, "PASS"),
    ]

    clean_table = lake.table("usage_realtime_clean")
    clean_table.append(clean_table.read().filter("event_id = 'R3'"))
    failed_df = check_realtime_tables(lake, lake.read("usage_messages")).filter(
        "result = 'FAIL'"
    )
    assert values(failed_df, "check_name") == ["repeated_silver_ids", "silver_rows"]


def test_message_counter_with_wrong_type_defaults_to_zero(run):
    # The last two messages are intentionally malformed.
    messages = to_kafka_messages(
        [usage("R1", "10:00", bytes_up="7", bytes_down=None), '{"event_id"', None]
    )
    clean_df = run(realtime.usage_realtime_clean, usage_messages=messages)
    assert values(clean_df, "event_id", "bytes_up", "bytes_down") == [("R1", 0, 0)]
    assert values(run(realtime.usage_realtime_quarantine), "kafka_offset") == [1, 2]


def test_watermark_drops_late_events_and_evicts_dedup_state(spark, run, lake_dir):
    job = silver.usage_events_clean
    run(
        job,
        usage_events=[
            usage("old", "10:00"),
            usage("held", "10:01"),
            usage("new", "10:20"),
        ],
    )
    dedup_state = (
        Lake(spark, lake_dir).table("usage_events_clean").side_table("held_ids")
    )
    assert values(dedup_state.read(), "event_id") == ["held", "new"]

    second_batch = [
        usage("old", "10:15"),
        usage("held", "10:15"),
        usage("bad", "09:00", "FAX"),
    ]
    second_batch += [usage("late", "10:10"), usage("just in time", "10:10:00.000001")]
    run(job, usage_events=second_batch)
    assert values(
        silver.usage_events_by_run(spark, lake_dir), "run_no", "event_id"
    ) == [
        (1, "held"),
        (1, "new"),
        (1, "old"),
        (2, "just in time"),
        (2, "old"),
    ]
    assert values(run(silver.usage_quarantine), "event_id") == ["bad"]


def test_invalid_events_update_dedup_state_and_advance_watermark(run):
    job = silver.usage_events_clean
    run(job, usage_events=[usage(None, "10:30")])
    run(job, usage_events=[usage("twin", "10:25", bytes_up=-1), usage("late", "10:15")])
    clean_df = run(job, usage_events=[usage("twin", "10:25"), usage("fine", "10:25")])
    assert values(clean_df, "event_id") == ["fine"]


def test_validating_before_dedup_accepts_corrected_event(spark, inbox, lake_dir):
    for bytes_up in (-1, 1):
        deliver(inbox, usage_events=[usage("twin", "10:25", bytes_up=bytes_up)])
        clean_df = silver.usage_events_clean(
            spark, inbox, lake_dir, validate_first=True
        )
    assert values(clean_df, "event_id", "bytes_up") == [("twin", 1)]


def test_open_window_aggregates_across_runs_and_emits_once(spark, run, lake_dir):
    for i, event_time in enumerate(["10:04", "10:00", "10:15", "10:40"]):
        run(gold.usage_5m, usage_events=[usage(f"U{i}", event_time)])
    windows_df = gold.usage_5m_by_run(spark, lake_dir)
    assert values(windows_df, "window_start", "event_count", "emitted_in_run") == [
        (at("10:00"), 2, 3),
        (at("10:15"), 1, 4),
    ]


def test_open_windows_survive_restart_with_rocksdb_state_store(
    session_with, inbox, lake_dir, monkeypatch
):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    spark = session_with({})
    for i, event_time in enumerate(["10:04", "10:00", "10:15"]):
        deliver(inbox, usage_events=[usage(f"U{i}", event_time)])
        windows_df = gold.usage_5m(spark, inbox, lake_dir)
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert values(windows_df, "window_start", "event_count") == [(at("10:00"), 2)]


def test_run_without_input_files_creates_empty_tables(spark, tmp_path, lake_dir):
    (tmp_path / "usage_events.parquet").mkdir()
    assert gold.usage_5m(spark, str(tmp_path), lake_dir).isEmpty()
    deliver(tmp_path, usage_events=[usage("U1", "10:00"), usage("U2", "10:15")])
    gold.usage_5m(spark, str(tmp_path), lake_dir)
    assert values(gold.usage_5m_by_run(spark, lake_dir), "emitted_in_run") == [1]


def test_pre_epoch_event_is_assigned_to_correct_window(run):
    events = [
        usage("U1", "10:00", event_time="1969-12-31T23:59:59Z"),
        usage("U2", "10:00"),
    ]
    assert values(run(gold.usage_5m, usage_events=events), "window_end") == [
        datetime(1970, 1, 1)
    ]


def test_regional_windows_aggregate_across_runs(run):
    job = realtime.realtime_usage_by_region
    run(
        job,
        customers_cdc=[customer("C1", 1)],
        usage_messages=to_kafka_messages([usage("R1", "10:01")]),
    )
    new_events = [
        usage("R2", "10:02"),
        usage("R3", "10:03", customer_id="C9"),
        usage("R4", "10:15"),
    ]
    windows_df = run(job, usage_messages=to_kafka_messages(new_events, 1))
    assert values(windows_df, "region", "event_count") == [("NORTH", 2), (None, 1)]


def test_region_lookup_picks_up_updated_and_new_customers_on_next_run(run):
    job = realtime.realtime_usage_by_region
    run(
        job,
        customers_cdc=[customer("C1", 1)],
        usage_messages=to_kafka_messages([usage("R1", "10:01")]),
    )
    changes = [customer("C1", 2, "SOUTH"), customer("C2", 1, "WEST")]
    new_events = [
        usage("R2", "10:06"),
        usage("R3", "10:07", customer_id="C2"),
        usage("R4", "10:30"),
    ]
    windows_df = run(
        job, customers_cdc=changes, usage_messages=to_kafka_messages(new_events, 1)
    )
    assert values(windows_df, "region") == ["NORTH", "SOUTH", "WEST"]


def test_session_timeout_has_microsecond_precision(run):
    def collect_session_ends(*events):
        return values(run(digital_sessions, digital_lines=events), "session_end")

    pre_timeout_event = digital_event("D2", "10:40:00.000499", customer_id="C2")
    assert not collect_session_ends(
        digital_event("D1", "10:00:00.000500"), pre_timeout_event
    )
    assert collect_session_ends(
        digital_event("D3", "10:40:00.000500", customer_id="C2")
    ) == [at("10:00:00.000500")]


def test_session_continues_after_restart_and_gap_of_exactly_30_minutes(run):
    assert run(
        digital_sessions, digital_lines=[digital_event("D1", "10:00", "sign_in")]
    ).isEmpty()
    new_events = [
        digital_event("D2", "10:30", "order_done"),
        digital_event("D3", "11:00:01"),
        digital_event("D4", "11:40"),
    ]
    assert values(run(digital_sessions, digital_lines=new_events)) == [
        ("C1", at("10:00"), at("10:30"), 2, "sign_in", "order_done", True)
    ]


def test_out_of_order_usage_reassigns_alert_to_earlier_event(run, inbox):
    def collect_alerts(*events):
        alerts_df = run(allowance_alerts_stream, usage_events=events)
        return values(alerts_df, "threshold_pct", "event_id", "used_bytes")

    deliver(inbox, ref_plans=[plan("P1", 9.0, data_gb=1)])
    deliver(inbox, subscriptions_cdc=[subscription("S1", 1, "C1", "P1")])
    assert collect_alerts(usage("b", "10:02", bytes_up=700 * MB)) == []
    assert collect_alerts(usage("c", "10:03", bytes_up=100 * MB)) == [
        (80, "c", 800 * MB)
    ]
    revised_alerts = [(80, "b", 950 * MB), (100, "c", 1050 * MB)]
    assert collect_alerts(usage("a", "10:01", bytes_up=250 * MB)) == revised_alerts
    assert collect_alerts(usage("d", "10:04", bytes_up=500 * MB)) == revised_alerts


def test_allowance_change_recomputes_alerts_without_new_usage(run):
    def collect_alerts(**tables):
        return values(
            run(allowance_alerts_stream, **tables), "customer_id", "threshold_pct"
        )

    def make_subscriptions(sequence, c1_plan_id, c2_plan_id):
        plan_ids = {"C1": c1_plan_id, "C2": c2_plan_id}
        return [
            subscription(f"of {cid}", sequence, cid, plan_ids[cid]) for cid in plan_ids
        ]

    events = [usage("a", "10:00", bytes_up=900 * MB)]
    events += [usage("b", "10:00", bytes_up=1500 * MB, customer_id="C2")]
    plans = [plan("small", 9.0, data_gb=1), plan("large", 19.0, data_gb=10)]
    initial_tables = {
        "subscriptions_cdc": make_subscriptions(1, "small", "large"),
        "ref_plans": plans,
    }
    assert collect_alerts(usage_events=events, **initial_tables) == [("C1", 80)]
    assert collect_alerts(
        subscriptions_cdc=make_subscriptions(2, "large", "small")
    ) == [("C2", 80), ("C2", 100)]
    assert collect_alerts(ref_plans=[plan("small", 9.0, data_gb=2)]) == []


def test_fee_change_recomputes_revenue_without_new_subscriptions(run):
    initial_tables = {"subscriptions_cdc": [subscription("S1", 1, "C1", "P1")]}
    for fee, changes in ((10.0, initial_tables), (25.0, {})):
        summary_df = run(plan_revenue_live, ref_plans=[plan("P1", fee)], **changes)
        assert values(summary_df, "monthly_revenue") == [fee]


def test_run_logs_validation_pass_and_fail_counts(run, caplog):
    events = [usage("U1", "10:00"), usage("U1", "10:00"), usage("U2", "10:00", "FAX")]
    with caplog.at_level(logging.INFO, "ringlake"):
        run(silver.usage_events_clean, usage_events=events)
    assert "usage_events_clean, run 1: 2 rows passed and 1 failed" in caplog.text


def test_kafka_consumer_options_are_built_from_settings():
    settings = {
        broker.SERVERS_SETTING: "broker.example:9093",
        broker.TOPIC_SETTING: "usage",
        f"{broker.OPTION_PREFIX}kafka.security.protocol": "SSL",
    }
    assert broker.consumer_options(settings).items() >= {
        ("kafka.bootstrap.servers", "broker.example:9093"),
        ("subscribe", "usage"),
        ("startingOffsets", "earliest"),
        ("failOnDataLoss", "false"),
        ("kafka.security.protocol", "SSL"),
    }
    with pytest.raises(ValueError, match=broker.TOPIC_SETTING):
        broker.consumer_options({broker.SERVERS_SETTING: "broker.example:9093"})


def test_raw_messages_accepts_kafka_source_schema(spark):
    source_df = spark.createDataFrame(
        [(None, b"\xffok", "usage", 2, 7, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    raw_df = broker.raw_messages(source_df)
    assert values(raw_df, "json_payload", "kafka_partition", "kafka_offset") == [
        ("�ok", 2, 7)
    ]
