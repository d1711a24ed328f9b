"""Explicit schemas for all inputs. They are never inferred or evolved from source data."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ringlake.operators.privacy import PII_TAG

_TEXT = StringType()
_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()


def _fields(personal: tuple[str, ...] = (), **field_types: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, metadata=PII_TAG if name in personal else None)
            for name, data_type in field_types.items()
        ]
    )


# Source feed records. Business timestamps arrive as strings and are parsed in silver.
RECORD_SCHEMAS = {
    "customers_cdc": _fields(
        event_id=_TEXT,
        customer_id=_TEXT,
        sequence=_LONG,
        effective_at=_TEXT,
        customer_name=_TEXT,
        email=_TEXT,
        region=_TEXT,
        segment=_TEXT,
        op=_TEXT,
        personal=("email",),
    ),
    "subscriptions_cdc": _fields(
        event_id=_TEXT,
        subscription_id=_TEXT,
        customer_id=_TEXT,
        sequence=_LONG,
        effective_at=_TEXT,
        plan_id=_TEXT,
        status=_TEXT,
        op=_TEXT,
    ),
    "invoices": _fields(
        invoice_id=_TEXT,
        customer_id=_TEXT,
        invoice_date=_TEXT,
        amount=_DOUBLE,
        status=_TEXT,
    ),
    "payments": _fields(
        payment_id=_TEXT,
        invoice_id=_TEXT,
        customer_id=_TEXT,
        payment_time=_TEXT,
        amount=_DOUBLE,
        status=_TEXT,
    ),
    "usage_events": _fields(
        event_id=_TEXT,
        event_time=_TEXT,
        customer_id=_TEXT,
        tower_id=_TEXT,
        event_type=_TEXT,
        bytes_up=_LONG,
        bytes_down=_LONG,
        duration_seconds=_LONG,
    ),
}

# Lookup tables, delivered as full snapshots.
LOOKUP_SCHEMAS = {
    "ref_regions": _fields(region_id=_TEXT, region_name=_TEXT),
    "ref_plans": _fields(
        plan_id=_TEXT, plan_name=_TEXT, monthly_fee=_DOUBLE, data_gb=_INT
    ),
    "ref_cell_towers": _fields(
        tower_id=_TEXT, region_id=_TEXT, city=_TEXT, technology=_TEXT
    ),
}

PROBE_SCHEMA = _fields(event_id=_TEXT, message=_TEXT, created_at=_TEXT)

_PROVENANCE = _fields(_source_file=_TEXT, _ingested_at=TimestampType())

# Parquet extracts contain previously ingested data, so they already have ingestion metadata.
EXTRACT_SCHEMAS = {
    **{
        feed: StructType([*fields, *_fields(_rescued_data=_TEXT), *_PROVENANCE])
        for feed, fields in RECORD_SCHEMAS.items()
    },
    "digital_lines": StructType([*_fields(raw_line=_TEXT), *_PROVENANCE]),
    "usage_messages": _fields(
        kafka_value=BinaryType(),
        kafka_timestamp=TimestampType(),
        kafka_partition=_INT,
        kafka_offset=_LONG,
    ),
    **LOOKUP_SCHEMAS,
}
