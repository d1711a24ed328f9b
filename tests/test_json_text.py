"""Tests comparing fixed-schema parsing with Python's JSON parser. Malformed lines are synthetic."""

import json
from random import Random

from pyspark.sql.functions import parse_json
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from ringlake.functions.json_text import (
    json_shape,
    extract_number,
    parse_records,
    extract_text,
)
from tests.compare import values

SCHEMA = (
    StructType()
    .add("name", StringType())
    .add("count", LongType())
    .add("price", DoubleType())
)

FIELD_NAMES = [
    "name",
    "count",
    "price",
    "count",
    "price",
    "Count",
    "extra",
    "_failed",
    "\\u006eame",
    "",
]
JSON_VALUES = [
    "7",
    "-0",
    "7.5",
    '"7"',
    '""',
    '"NaN"',
    '"\\u00e4"',
    "true",
    "null",
    "[1]",
    '{"a":1}',
]
JSON_VALUES += [str(2**63 - 1), str(2**63)]
NON_OBJECT_LINES = [
    "",
    " ",
    "null",
    "7",
    '"x"',
    "[]",
    '[{"name":"a"}]',
    "{'name':'a'}",
    "{name:1}",
]
NON_OBJECT_LINES += [
    '{"name":"a",',
    '{"name":"a","count":1',
    '{"count":"x","name":',
    '{"count":01}',
]


def parse_in_python(line: str) -> tuple:
    try:
        record = json.loads(line)
    except json.JSONDecodeError:
        record = None
    if not isinstance(record, dict):
        return None, None, None, line
    name = record.pop("name", None)
    fields = [
        (
            name
            if isinstance(name, str | None)
            else json.dumps(name, separators=(",", ":"))
        )
    ]
    for field, types in (("count", [int]), ("price", [int, float])):
        value = record.get(field)
        is_valid = value is None or (
            type(value) in types and (float in types or value < 2**63)
        )
        record = {k: v for k, v in record.items() if not (is_valid and k == field)}
        fields.append(types[-1](value) if is_valid and value is not None else None)
    return *fields, sorted(record) or None


def test_parsed_and_rescued_fields_match_python_parser(spark):
    rng = Random(5)

    def generate_json_object() -> str:
        names = rng.choices(FIELD_NAMES, k=rng.randint(0, 4))
        members = (f'"{name}": {rng.choice(JSON_VALUES)}' for name in names)
        return f"{{{', '.join(members)}}}"

    lines = {*NON_OBJECT_LINES, *(generate_json_object() for _ in range(3_000))}
    df = spark.createDataFrame(
        [(line, line) for line in lines], "line string, sent string"
    )
    parsed = values(parse_records(df, "line", SCHEMA))

    assert len(parsed) == len(lines)
    for *fields, rescued, line in parsed:
        names = (
            rescued
            if rescued is None or line in NON_OBJECT_LINES
            else sorted(json.loads(rescued))
        )
        assert (*fields, names) == parse_in_python(line), line


def test_whole_number_with_decimal_point_is_not_parsed_as_integer(spark):
    df = spark.createDataFrame([('{"count": 7.0, "price": 7}',)], "line string")
    assert values(parse_records(df, "line", SCHEMA)) == [
        (None, None, 7.0, '{"count":"7.0"}')
    ]


def test_type_mismatches_become_null_when_rescue_is_disabled(spark):
    df = spark.createDataFrame(
        [('{"name":"a","count":"x","more":1}',), (None,)], "line string"
    )
    parsed = parse_records(df, "line", SCHEMA, rescue=False)
    assert values(parsed) == [("a", None, None), (None, None, None)]


def test_extraction_returns_null_on_path_or_type_mismatch(spark):
    event_df = spark.sql(
        """SELECT parse_json('{"a":{"n":"1.5","t":true},"b":"text"}') AS event"""
    )
    extracted_df = event_df.select(
        *(extract_text("event", path) for path in ("$.a.t", "$.b.id", "$.A", "$.b[0]")),
        *(extract_number("event", path) for path in ("$.a.n", "$.a.t", "$.b")),
    )
    assert tuple(extracted_df.first()) == ("true", None, None, None, 1.5, None, None)


def test_json_shape_preserves_keys_and_strips_values(spark):
    long_note = '"quoted": 1 \\' * 20_000
    payload = json.dumps(
        {"a1": [12.5, -3, "x:", None], 'b"2': {"ok": False}, "c": long_note}
    )
    df = spark.createDataFrame([(payload,)], "text string")
    (shape,) = df.select(json_shape(parse_json("text"))).first()
    assert json.loads(shape) == {"a1": [0, 0, "", None], 'b"2': {"ok": False}, "c": ""}
