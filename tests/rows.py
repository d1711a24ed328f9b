"""Helpers to build valid raw rows and write them as input files. All people and IDs are fake."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ringlake.sources.schemas import EXTRACT_SCHEMAS

DAY = "2025-03-01"

_PROVENANCE = {
    "_source_file": "first.json",
    "_ingested_at": datetime(2025, 3, 2, tzinfo=UTC),
}


def at(time_of_day: str) -> datetime:
    """Return the datetime for the given time on `DAY`, the date of the test events."""
    return datetime.fromisoformat(f"{DAY}T{time_of_day}")


def customer(
    customer_id: str, sequence: int, region: str | None = "NORTH", **other
) -> dict:
    return {
        "event_id": f"{customer_id}-{sequence}",
        "customer_id": customer_id,
        "sequence": sequence,
        "effective_at": DAY,
        "customer_name": f"Name of {customer_id}",
        "email": f"{customer_id}@mail.example".lower(),
        "region": region,
        "segment": "Household",
        "op": "U",
    } | other


def subscription(
    subscription_id: str, sequence: int, owner_id: str, plan: str, **other
) -> dict:
    return {
        "event_id": f"{subscription_id}-{sequence}",
        "subscription_id": subscription_id,
        "customer_id": owner_id,
        "sequence": sequence,
        "effective_at": DAY,
        "plan_id": plan,
        "status": "ACTIVE",
        "op": "U",
    } | other


def plan(plan_id: str, monthly_fee: float | None, data_gb: int | None = None) -> dict:
    name = f"Plan {plan_id}"
    return {
        "plan_id": plan_id,
        "plan_name": name,
        "monthly_fee": monthly_fee,
        "data_gb": data_gb,
    }


def invoice(invoice_id: str, amount: float, day: str = DAY, **other) -> dict:
    return {
        "invoice_id": invoice_id,
        "customer_id": "C1",
        "invoice_date": day,
        "amount": amount,
        "status": "ISSUED",
    } | other


def payment(
    payment_id: str, invoice_id: str, amount: float, paid_at: str = DAY, **other
) -> dict:
    return {
        "payment_id": payment_id,
        "invoice_id": invoice_id,
        "customer_id": "C1",
        "payment_time": paid_at,
        "amount": amount,
        "status": "SUCCESS",
    } | other


def usage(
    event_id: str | None, time_of_day: str, event_type: str = "DATA", **other
) -> dict:
    return {
        "event_id": event_id,
        "event_time": f"{at(time_of_day).isoformat()}Z",
        "customer_id": "C1",
        "tower_id": "T1",
        "event_type": event_type,
        "bytes_up": 0,
        "bytes_down": 0,
        "duration_seconds": 0,
    } | other


def digital_event(
    event_id: str, time_of_day: str, event_name: str = "page_view", **other
) -> dict:
    """Build a row containing an app or web event as a raw JSON line."""
    event = {
        "event_id": event_id,
        "event_time": f"{at(time_of_day).isoformat()}Z",
        "customer_id": "C1",
        "event_name": event_name,
    }
    return {"raw_line": json.dumps(event | other)}


def to_kafka_messages(
    records: Iterable[dict | str | None], first_offset: int = 0
) -> list[dict]:
    """Convert records to Kafka messages with consecutive offsets in a single partition."""
    return [
        {
            "kafka_value": None if record is None else _to_json_line(record).encode(),
            "kafka_timestamp": _PROVENANCE["_ingested_at"],
            "kafka_partition": 0,
            "kafka_offset": offset,
        }
        for offset, record in enumerate(records, first_offset)
    ]


def deliver(folder: str | Path, **tables: Iterable[dict]) -> None:
    """Add one Parquet file to the extract of each named table."""
    for name, rows in tables.items():
        directory = Path(folder) / f"{name}.parquet"
        directory.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(EXTRACT_SCHEMAS[name])
        table = pa.Table.from_pylist([_PROVENANCE | row for row in rows], schema)
        pq.write_table(table, directory / f"{uuid4().hex}.parquet")


def write_extracts(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all extracts to `folder` and return its path. Unspecified tables are empty."""
    deliver(folder, **dict.fromkeys(EXTRACT_SCHEMAS, ()) | tables)
    return str(folder)


def write_landing_files(folder: str, **feeds: Iterable[dict | str]) -> None:
    """Add one JSON Lines file to the landing directory of each named feed."""
    for feed, records in feeds.items():
        directory = Path(folder) / feed
        directory.mkdir(exist_ok=True)
        text = "".join(f"{_to_json_line(record)}\n" for record in records)
        (directory / f"{uuid4().hex}.json").write_text(text, encoding="utf-8")


def _to_json_line(record: dict | str) -> str:
    return record if isinstance(record, str) else json.dumps(record)
