"""Feed definitions: parsing, validation and deduplication rules."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lower, trim, try_variant_get

from ringlake.functions.json_text import (
    RESCUED_DATA_COLUMN,
    with_column_once,
    parse_records,
    extract_text,
)
from ringlake.functions.traffic import COUNTERS
from ringlake.functions.values import calendar_date, cents, code, instant
from ringlake.operators.cdc import DELETE, UPSERT, ChangeLog
from ringlake.operators.layout import cluster_by_month
from ringlake.operators.privacy import tag_pii
from ringlake.operators.quality import Rule, one_of, not_null, exempt_when
from ringlake.operators.ranking import first_per_key
from ringlake.sources.schemas import RECORD_SCHEMAS

# Accepted code values and email address format.
OPERATIONS = (UPSERT, DELETE)
SERVICES = ("DATA", "VOICE", "SMS")
SUBSCRIPTION_STATUSES = ("ACTIVE", "SUSPENDED", "CANCELLED")
PAYMENT_STATUSES = ("SUCCESS", "FAILED", "PENDING")
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"

USAGE_FIELDS = tuple(RECORD_SCHEMAS["usage_events"].names)
DIGITAL_FIELDS = ("event_id", "event_time", "customer_id", "event_name")
# SCD Type 2 columns: a change starts a new customer version. Other changes update the current one.
TRACKED_CUSTOMER_COLUMNS = ("region", "segment")


@dataclass(frozen=True, kw_only=True)
class Feed:
    """The transformation from a bronze table to its silver and quarantine tables.

    `time` names the event time column, and `arrival` the ingestion time column.
    """

    bronze: str
    silver: str
    typed: Callable[[DataFrame], DataFrame]
    rule: Rule
    quarantine: str | None = None
    time: str = "event_time"
    arrival: str = "_ingested_at"

    def arranged(self, silver_df: DataFrame) -> DataFrame:
        """Apply the silver storage layout: partitioned by month, sorted by day and customer."""
        return cluster_by_month(silver_df, self.time, "customer_id")

    def cleaned(self, bronze_df: DataFrame) -> DataFrame:
        """Parse bronze rows and return the valid ones for the silver table."""
        return self.rule.keep(self.typed(bronze_df))

    def rejected(self, bronze_df: DataFrame) -> DataFrame:
        """Parse bronze rows and return the invalid ones for the quarantine table."""
        return self.rule.rejects(self.typed(bronze_df))


@dataclass(frozen=True, kw_only=True)
class ChangeFeed(Feed):
    """A CDC feed that maintains the current-state table named by `current`."""

    log: ChangeLog
    current: str
    time: str = "effective_at"

    def arranged(self, silver_df: DataFrame) -> DataFrame:
        """Sort each partition by key and sequence, since the change log is read by key."""
        return silver_df.sortWithinPartitions(self.log.key, self.log.sequence)


@dataclass(frozen=True, kw_only=True)
class EventFeed(Feed):
    """An event feed that may contain duplicates.

    `precedence` lists the SQL expressions that rank duplicates, in ascending order. Deduplication
    runs before validation, so an event is dropped if its first-ranked row is invalid. With
    `validate_first`, only valid rows are ranked.
    """

    precedence: tuple[str, ...]
    validate_first: bool = False

    def order(self) -> list[Column]:
        """Return the deduplication sort order, with the row to keep first."""
        return [expr(sql).asc_nulls_last() for sql in self.precedence]

    def first_copies(self, events: DataFrame) -> DataFrame:
        """Deduplicate parsed events by id and drop `raw_line`, which is only used for ranking."""
        candidates = events.filter(
            self.rule.sql if self.validate_first else "event_id IS NOT NULL"
        )
        deduplicated = first_per_key(candidates, ["event_id"], self.order()).drop(
            "raw_line"
        )
        if "payload" not in deduplicated.columns:
            return deduplicated
        # Re-extract the payload from the raw event to avoid shuffling both columns.
        return deduplicated.withColumn("payload", _extract_payload("raw_event"))

    def cleaned(self, bronze_df: DataFrame) -> DataFrame:
        """Return deduplicated, valid silver rows, assuming one run processes all bronze rows."""
        return self.rule.keep(self.first_copies(self.typed(bronze_df)))


def _convert_columns(
    rows: DataFrame, **conversions: Callable[[Column], Column]
) -> DataFrame:
    return rows.withColumns(
        {name: convert(F.col(name)) for name, convert in conversions.items()}
    )


def _parse_cdc_envelope(changes: DataFrame) -> DataFrame:
    return _convert_columns(
        changes, effective_at=instant, op=partial(code, usual=OPERATIONS)
    )


def _parse_customer_changes(rows: DataFrame) -> DataFrame:
    parsed = _convert_columns(
        _parse_cdc_envelope(rows), email=lambda col: lower(trim(col))
    )
    return tag_pii(parsed, "email")


def _parse_subscription_changes(rows: DataFrame) -> DataFrame:
    return _convert_columns(
        _parse_cdc_envelope(rows), status=partial(code, usual=SUBSCRIPTION_STATUSES)
    )


def _parse_invoices(rows: DataFrame) -> DataFrame:
    return _convert_columns(rows, invoice_date=calendar_date, amount=cents, status=code)


def _parse_payments(rows: DataFrame) -> DataFrame:
    normalize_status = partial(code, usual=PAYMENT_STATUSES)
    return _convert_columns(
        rows, payment_time=instant, amount=cents, status=normalize_status
    )


def _parse_usage(rows: DataFrame) -> DataFrame:
    return _convert_columns(
        rows, event_time=instant, event_type=partial(code, usual=SERVICES)
    )


def _parse_messages(rows: DataFrame) -> DataFrame:
    """Parse usage messages without a rescued data column. Missing or mistyped counters become 0."""
    records = parse_records(
        rows, "json_payload", RECORD_SCHEMAS["usage_events"], rescue=False
    )
    return _parse_usage(records).fillna(0, list(COUNTERS))


def _extract_payload(event_col: str) -> Column:
    return try_variant_get(event_col, "$.payload", "variant")


def _parse_digital_lines(rows: DataFrame) -> DataFrame:
    fields = [
        extract_text("_event", f"$.{name}").alias(name) for name in DIGITAL_FIELDS
    ]
    events = with_column_once(rows, "_event", F.col("raw_event")).select(
        *fields,
        _extract_payload("_event").alias("payload"),
        F.col("_event").alias("raw_event"),
        *rows.drop("raw_event").columns,
    )
    return _convert_columns(events, event_time=instant)


def _state_columns(feed_name: str) -> tuple[str, ...]:
    return tuple(name for name in RECORD_SCHEMAS[feed_name].names if name != "op")


_WELL_FORMED = {RESCUED_DATA_COLUMN: f"{RESCUED_DATA_COLUMN} IS NULL"}
_IS_DELETE = f"op = '{DELETE}'"
_CDC_ENVELOPE_CHECKS = (
    _WELL_FORMED
    | not_null("event_id", "customer_id", "effective_at")
    | {"sequence": "sequence > 0"}
    | one_of("op", OPERATIONS)
)
_AMOUNT_CHECKS = {"amount": "amount >= 0"}
_USAGE_CHECKS = (
    not_null("event_id", "event_time", "customer_id", "tower_id")
    | one_of("event_type", SERVICES)
    | {name: f"{name} IS NULL OR {name} >= 0" for name in COUNTERS}
)

CUSTOMERS = ChangeFeed(
    bronze="customers_cdc",
    silver="customer_changes_valid",
    quarantine="customer_quarantine",
    current="customer_current",
    typed=_parse_customer_changes,
    rule=Rule(
        "valid_customer_cdc_envelope",
        "Invalid customer CDC envelope or payload",
        _CDC_ENVELOPE_CHECKS
        | exempt_when(_IS_DELETE, not_null("customer_name", "region", "segment"))
        | exempt_when(_IS_DELETE, {"email": f"email RLIKE r'{EMAIL_PATTERN}'"}),
    ),
    log=ChangeLog(
        key="customer_id",
        columns=_state_columns("customers_cdc"),
        ties=(
            "event_id",
            "effective_at",
            "op",
            "customer_name",
            "email",
            "region",
            "segment",
        ),
    ),
)

SUBSCRIPTIONS = ChangeFeed(
    bronze="subscriptions_cdc",
    silver="subscription_changes_valid",
    quarantine="subscription_quarantine",
    current="subscription_current",
    typed=_parse_subscription_changes,
    rule=Rule(
        "valid_subscription_cdc_envelope",
        "Invalid subscription CDC envelope or payload",
        _CDC_ENVELOPE_CHECKS
        | not_null("subscription_id")
        | exempt_when(
            _IS_DELETE, not_null("plan_id") | one_of("status", SUBSCRIPTION_STATUSES)
        ),
    ),
    log=ChangeLog(
        key="subscription_id",
        columns=_state_columns("subscriptions_cdc"),
        ties=("event_id", "effective_at", "op", "customer_id", "plan_id", "status"),
    ),
)

INVOICES = Feed(
    bronze="invoices",
    silver="invoices_valid",
    typed=_parse_invoices,
    time="invoice_date",
    rule=Rule(
        "valid_invoice",
        "Invalid invoice",
        not_null("invoice_id", "customer_id", "invoice_date", "status")
        | _AMOUNT_CHECKS,
    ),
)

PAYMENTS = Feed(
    bronze="payments",
    silver="payments_valid",
    typed=_parse_payments,
    time="payment_time",
    rule=Rule(
        "valid_payment",
        "Invalid payment",
        not_null("payment_id", "invoice_id", "customer_id", "payment_time")
        | _AMOUNT_CHECKS
        | one_of("status", PAYMENT_STATUSES),
    ),
)

_USAGE_RULE = Rule(
    "valid_usage_event", "Invalid telecom usage event", _WELL_FORMED | _USAGE_CHECKS
)

USAGE = EventFeed(
    bronze="usage_events",
    silver="usage_events_clean",
    quarantine="usage_quarantine",
    typed=_parse_usage,
    rule=_USAGE_RULE,
    precedence=(
        "_ingested_at",
        "event_time",
        f"({_USAGE_RULE.sql}) IS NOT TRUE",
        "customer_id",
        "tower_id",
        "event_type",
        *COUNTERS,
    ),
)

MESSAGES = EventFeed(
    bronze="usage_messages",
    silver="usage_realtime_clean",
    quarantine="usage_realtime_quarantine",
    typed=_parse_messages,
    rule=Rule(
        "valid_realtime_usage_event",
        "Invalid realtime telecom usage event",
        _USAGE_CHECKS,
    ),
    arrival="kafka_timestamp",
    precedence=("kafka_timestamp", "kafka_partition", "kafka_offset"),
)

DIGITAL = EventFeed(
    bronze="digital_lines",
    silver="digital_events_clean",
    quarantine="digital_quarantine",
    typed=_parse_digital_lines,
    rule=Rule(
        "valid_digital_event", "Invalid digital event", not_null(*DIGITAL_FIELDS)
    ),
    precedence=("_ingested_at", "event_time", "raw_line"),
)

FILE_FEEDS = (CUSTOMERS, SUBSCRIPTIONS, INVOICES, PAYMENTS, USAGE, DIGITAL)
FEEDS = (*FILE_FEEDS, MESSAGES)
