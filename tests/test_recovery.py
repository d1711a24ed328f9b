"""Jobs that crash before and after each commit recover to match an uninterrupted run."""

from collections import Counter
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, struct, to_json

from ringlake.jobs.alerts import allowance_alerts_stream
from ringlake.jobs.lakehouse import lakehouse_full_refresh
from ringlake.jobs.matching import invoice_payment_stream_match
from ringlake.jobs.plan_revenue import plan_revenue_live
from ringlake.jobs.realtime import realtime_usage_by_region
from ringlake.jobs.sessions import digital_sessions
from ringlake.jobs.upkeep import customer_quarantine_replay
from ringlake.operators.frames import stack
from ringlake.session import run_in_parallel
from ringlake.tables.lake import Lake
from ringlake.tables.table import Table
from tests.awkward import generate_edge_case_tables
from tests.compare import values
from tests.rows import deliver, to_kafka_messages, usage, digital_event, write_extracts

NEXT_YEAR = {"event_time": "2026-01-01T00:00:00Z"}


class SimulatedCrash(Exception):
    """Simulates a crash of the entire Spark application."""


def crash_around_each_commit(monkeypatch) -> Counter:
    """Crash before each table's first commit and after its second. Return attempts per table."""
    attempts = Counter()
    original_commit = Table.commit

    def flaky_commit(table, draft, version):
        attempts[table.location.path] += 1
        if attempts[table.location.path] > 1:
            original_commit(table, draft, version)
        if attempts[table.location.path] <= 2:
            raise SimulatedCrash

    monkeypatch.setattr(Table, "commit", flaky_commit)
    return attempts


def collect_lake_rows(lake: Lake) -> list[tuple]:
    def read_as_json(name: str):
        df = lake.read(name)
        # Kafka messages get a wall-clock ingestion timestamp, which differs between lakes.
        comparable_df = df.drop("_ingested_at") if "kafka_offset" in df.columns else df
        return comparable_df.select(
            lit(name).alias("dataset"), to_json(struct("*")).alias("row")
        )

    return values(stack(map(read_as_json, lake.stored())))


@pytest.mark.parametrize(
    "job",
    [
        lakehouse_full_refresh,
        realtime_usage_by_region,
        digital_sessions,
        allowance_alerts_stream,
        invoice_payment_stream_match,
        plan_revenue_live,
        customer_quarantine_replay,
    ],
)
def test_restarts_do_not_lose_or_duplicate_rows(spark, tmp_path, monkeypatch, job):
    baseline_dir = str(tmp_path / "steady")
    recovery_dir = str(tmp_path / "shaky")
    tables = generate_edge_case_tables(seed=3)
    inbox = write_extracts(
        tmp_path / "inbox", **{name: rows[::2] for name, rows in tables.items()}
    )
    run_in_parallel(
        spark,
        lambda: job(spark, inbox, baseline_dir),
        lambda: job(spark, inbox, recovery_dir),
    )

    deliver(inbox, **{name: rows[1::2] for name, rows in tables.items()})
    watermark_event = usage("closing", "00:00", bytes_up=10**12, **NEXT_YEAR)
    deliver(
        inbox,
        usage_events=[watermark_event],
        usage_messages=to_kafka_messages([watermark_event]),
        digital_lines=[digital_event("closing", "00:00", **NEXT_YEAR)],
    )
    job(spark, inbox, baseline_dir)
    attempts = crash_around_each_commit(monkeypatch)
    for _ in range(20):
        with suppress(SimulatedCrash, StreamingQueryException):
            job(spark, inbox, recovery_dir)
            break

    assert attempts and min(attempts.values()) >= 2
    assert collect_lake_rows(Lake(spark, recovery_dir)) == collect_lake_rows(
        Lake(spark, baseline_dir)
    )
