"""Generate small random tables with a high proportion of edge cases.

Values are sampled from short lists to produce duplicate IDs, tied sequence numbers and timestamps
on window, watermark and month boundaries. A third of each table is skewed to one hot key. All data
is synthetic, including the email addresses and the deliberately malformed JSON.
"""

import json
from datetime import UTC, datetime, timedelta, timezone
from random import Random

# The last two IDs sort differently by code point than by UTF-16 code unit.
_CUSTOMER_IDS = [
    *(f"C{number}" for number in range(1, 26)),
    "c1",
    " C1",
    "",
    "C～",
    "C\U0001f4de",
]
_INVALID_TIMESTAMPS = [
    "",
    "soon",
    "31.12.2025 10:15",
    "2025-02-30T00:00:00Z",
    "1764547200000",
]
_RESCUED = [
    '{"extra":null}',
    '{"amount":"x","Op":1}',
    '{"to":"a@b.example"}',
    "{cut",
    "[1]",
    "{}",
]
_MALFORMED_LINES = [
    "",
    "  ",
    "null",
    "[1]",
    '"text"',
    '{"event_id":',
    "{}",
    "{'event_id':'E1'}",
]
_PAYLOADS = [
    None,
    "text",
    [1, [2.5, None], {"a": True}],
    {},
    {"campaign": "plain", "geo": {"accuracy_m": "12.5", "city": None}},
    {"campaign": {"id": "K1", "source": 7}, "device": {"id": ""}},
    {"campaign": {"id": "K2"}, "geo": {"accuracy_m": 3, "region": ["R1"]}},
    {"campaign": {"id": ""}, "Channel": "web", "geo": {"accuracy_m": True}},
    {"trials": [{"name": "a"}, {"name": 1}], "geo": {"accuracy_m": "near"}},
    {
        "trials": {"name": "a"},
        'odd "name": 1': {"-2": -2},
        "note": 'write to "x@y.example": \\',
    },
]
_BASE_TIMESTAMPS = [
    datetime(2025, month, day, tzinfo=UTC)
    for month, day in [(7, 1), (10, 1), (10, 2), (10, 25), (11, 1), (12, 1), (12, 31)]
]
_MINUTE_OFFSETS = [-30, -20, -15, -10, -5, 0, 0, 0, 5, 10, 30, 40, 60]


class _RandomDataGenerator(Random):
    def one(self, *options):
        return self.choice(options)

    def rarely(self, edge_cases, usual, probability: float = 0.04):
        return self.choice(edge_cases) if self.random() < probability else usual

    def key(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{self.rarely([1], self.randint(1, cardinality), 1 / 3)}"

    def customer(self) -> str:
        return self.rarely(["C1"], self.choice(_CUSTOMER_IDS), 1 / 3)

    def code(self, *valid_codes: str) -> str:
        code = self.choice(valid_codes)
        return self.rarely([f" {code.lower()} ", f"{code}\t", "OTHER", ""], code, 0.1)

    def moment(self, anchor: datetime | None = None) -> datetime:
        offset = timedelta(
            minutes=self.choice(_MINUTE_OFFSETS),
            milliseconds=self.rarely([-1, 1], 0, 0.2),
        )
        return (anchor or self.choice(_BASE_TIMESTAMPS)) + offset

    def time_text(self, anchor: datetime | None = None) -> str:
        timestamp = self.moment(anchor)
        formatted = self.one(
            timestamp.isoformat().replace("+00:00", "Z"),
            str(timestamp.replace(tzinfo=None)),
            timestamp.astimezone(timezone(timedelta(hours=5, minutes=30))).isoformat(),
        )
        return self.rarely(_INVALID_TIMESTAMPS, formatted)

    def amount(self) -> float:
        edge_cases = [
            -0.004,
            -0.005,
            1.005,
            2.675,
            -3.0,
            1e17,
            float("inf"),
            float("nan"),
        ]
        return self.rarely(edge_cases, self.one(0.0, 5.0, 10.0, 10.0, 20.0, 30.0), 0.12)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    dice = _RandomDataGenerator(seed)
    return {
        "customers_cdc": _make_bronze_rows(dice, _make_customer_change, 240),
        "subscriptions_cdc": _make_bronze_rows(dice, _make_subscription_change, 300),
        "invoices": _make_bronze_rows(dice, _make_invoice, 150),
        "payments": _make_bronze_rows(dice, _make_payment, 300),
        "usage_events": _make_bronze_rows(dice, _make_usage_event, 900),
        "digital_lines": [_make_digital_line(dice) for _ in range(600)],
        "usage_messages": [
            _make_message(dice, offset) for offset in dice.sample(range(500), 400)
        ],
        "ref_plans": _make_lookup_rows(
            "plan_id plan_name monthly_fee data_gb",
            ("P1", "Small", 10.0, 1),
            ("P2", "Large", 20.0, 3),
            ("P2", "Large", 19.995, None),
            ("P3", "Large", 30.005, 2),
            ("P4", "Free", None, 0),
            ("P5", None, 0.0, None),
            (None, "Nameless", 5.0, 1),
        ),
        "ref_cell_towers": _make_lookup_rows(
            "tower_id region_id city technology",
            ("T1", "R1", "Aby", "4G"),
            ("T1", "R2", "Aby", "5G"),
            ("T2", "R1", None, None),
            ("T2", None, "Bex", None),
            ("T3", "R9", "Cal", "3G"),
            (None, "R1", "Dun", "4G"),
        ),
        "ref_regions": _make_lookup_rows(
            "region_id region_name",
            ("R1", "North"),
            ("R1", "Upland"),
            ("R2", None),
            (None, "None"),
        ),
    }


def _make_lookup_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def _inject_nulls(dice: _RandomDataGenerator, record: dict) -> dict:
    return {name: dice.rarely([None], value, 0.02) for name, value in record.items()}


def _make_bronze_rows(
    dice: _RandomDataGenerator, make_record, num_rows: int
) -> list[dict]:
    rows = []
    for _ in range(num_rows):
        anchor = dice.choice(_BASE_TIMESTAMPS)
        ingestion_metadata = {
            "_rescued_data": dice.rarely(_RESCUED, None, 0.06),
            "_source_file": dice.key("file", 4),
            "_ingested_at": dice.moment(
                dice.rarely(_BASE_TIMESTAMPS[-2:], anchor, 0.1)
            ),
        }
        if ingestion_metadata["_ingested_at"] < anchor - timedelta(days=1):
            ingestion_metadata["_ingested_at"] = anchor
        rows.append(_inject_nulls(dice, make_record(dice, anchor)) | ingestion_metadata)
    return rows + dice.sample(rows, num_rows // 10)


def _make_cdc_envelope(dice: _RandomDataGenerator, anchor: datetime) -> dict:
    return {
        "event_id": dice.one("E1", "E2", "", "E～", "E\U0001f4de"),
        "sequence": dice.rarely([0, -1, 2**40], dice.randint(1, 30)),
        "effective_at": dice.time_text(anchor),
        "op": dice.code("U", "U", "U", "U", "D"),
    }


def _make_customer_change(dice: _RandomDataGenerator, anchor: datetime) -> dict:
    edge_case_emails = [
        " ÄB@Mail.example ",
        "a@b",
        "a b@c.example",
        "a@b.example\n",
        "a@@b.example",
        "",
    ]
    return _make_cdc_envelope(dice, anchor) | {
        "customer_id": dice.customer(),
        "customer_name": dice.one("Ann", "Bo", "", "名前"),
        "email": dice.rarely(
            edge_case_emails, f"m{dice.randint(1, 600)}@mail.example", 0.1
        ),
        "region": dice.one("R1", "R1", "R1", "R2", "r1", ""),
        "segment": dice.one("Household", "Household", "Corporate"),
    }


def _make_subscription_change(dice: _RandomDataGenerator, anchor: datetime) -> dict:
    subscription_id = dice.key("S", 40)
    default_customer_id = _CUSTOMER_IDS[int(subscription_id[1:]) % 14]
    return _make_cdc_envelope(dice, anchor) | {
        "subscription_id": subscription_id,
        "customer_id": dice.rarely(_CUSTOMER_IDS, default_customer_id, 0.2),
        "plan_id": dice.rarely(
            ["P4", "P5", "P9", "p1"], dice.one("P1", "P2", "P3"), 0.15
        ),
        "status": dice.code("ACTIVE", "ACTIVE", "ACTIVE", "SUSPENDED", "CANCELLED"),
    }


def _make_invoice(dice: _RandomDataGenerator, anchor: datetime) -> dict:
    return {
        "invoice_id": dice.key("I", 60),
        "customer_id": dice.customer(),
        "invoice_date": dice.one(str(anchor.date()), dice.time_text(anchor)),
        "amount": dice.amount(),
        "status": dice.code("ISSUED", "DISPUTED"),
    }


def _make_payment(dice: _RandomDataGenerator, anchor: datetime) -> dict:
    return {
        "payment_id": f"Y{dice.randint(1, 400)}",
        "invoice_id": dice.key("I", 70),
        "customer_id": dice.customer(),
        "payment_time": dice.time_text(anchor),
        "amount": dice.amount(),
        "status": dice.code("SUCCESS", "SUCCESS", "SUCCESS", "FAILED", "PENDING"),
    }


def _make_usage_event(dice: _RandomDataGenerator, anchor: datetime) -> dict:
    return {
        "event_id": dice.key("U", 500),
        "event_time": dice.time_text(anchor),
        "customer_id": dice.customer(),
        "tower_id": dice.key("T", 4),
        "event_type": dice.code("DATA", "DATA", "VOICE", "SMS"),
        "bytes_up": dice.rarely([-1], dice.one(None, 0, 200_000_000, 400_000_000)),
        "bytes_down": dice.one(None, 0, 400_000_000, 5_000_000_000),
        "duration_seconds": dice.one(None, 0, 60, 61),
    }


def _make_digital_line(dice: _RandomDataGenerator) -> dict:
    device_payload = {"device": {"id": f"dv{dice.randint(1, 200)}"}, "channel": "app"}
    event = {
        "event_id": dice.rarely([7, "7", True], dice.key("D", 500)),
        "event_time": dice.time_text(),
        "customer_id": dice.customer(),
        "event_name": dice.one("sign_in", "page_view", "order_done", "Order_Done", ""),
        "payload": dice.rarely([device_payload], dice.choice(_PAYLOADS), 0.15),
    }
    line = json.dumps(
        {name: value for name, value in event.items() if dice.random() > 0.02}
    )
    duplicate_key_line = line.replace("{", '{"x":1,"x":2,', 1)
    return {
        "raw_line": dice.rarely([*_MALFORMED_LINES, duplicate_key_line], line, 0.06),
        "_source_file": dice.key("file", 4),
        "_ingested_at": dice.choice(_BASE_TIMESTAMPS[-2:]),
    }


def _make_message(dice: _RandomDataGenerator, offset: int) -> dict:
    anchor = _BASE_TIMESTAMPS[-1]
    event = _inject_nulls(dice, _make_usage_event(dice, anchor))
    event |= dice.rarely(
        [{"bytes_up": value} for value in ("7", 7.0, True, [7], 2**64)], {}, 0.1
    )
    line = json.dumps(event | dice.rarely([{"Event_Id": "U2"}, {"customer_id": 7}], {}))
    duplicate_key_lines = [
        line.replace("}", f',"bytes_down":{value}}}') for value in ('"x"', "3", "null")
    ]
    text = dice.rarely([*_MALFORMED_LINES, *duplicate_key_lines], line, 0.1)
    return {
        "kafka_value": dice.rarely([None], text.encode(), 0.01),
        "kafka_timestamp": dice.moment(anchor),
        "kafka_partition": dice.one(0, 0, 0, 1),
        "kafka_offset": offset + 2**33,
    }
