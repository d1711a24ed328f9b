"""Parse JSON against a fixed schema with a rescued data column, or query a variant by path."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    col,
    explode,
    from_json,
    is_variant_null,
    json_object_keys,
    lit,
    map_filter,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

RESCUED_DATA_COLUMN = "_rescued_data"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_failed"
_DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NAME_OR_STRING = rf'("{_STRING_BODY}":)|("){_STRING_BODY}(")'
_UP_TO_NEXT_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"\d-])*+)[\d-][\d.eE+-]*+'


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from re-evaluating it.

    Catalyst inlines a column's expression into every predicate it pushes down, which would
    parse a line once per predicate. Wrapping the expression in a generator blocks the pushdown.
    """
    return df.withColumn(name, explode(array(value)))


def parse_json_map(json_col: Column) -> Column:
    """Parse a JSON object's top-level fields into a string map; null for any other input."""
    return from_json(json_col, "map<string,string>", _STRICT_JSON_OPTIONS)


def sorted_json_keys(json_col: Column) -> Column:
    """Return the sorted, distinct keys of a JSON object; null for any other input."""
    return sort_array(array_distinct(map_keys(parse_json_map(json_col))))


def extract_text(variant: Column | str, path: str) -> Column:
    """Extract the value at `path` as a string, serializing other types as JSON; null if absent."""
    return try_variant_get(variant, path, "string")


def extract_number(variant: Column | str, path: str) -> Column:
    """Extract a quoted or unquoted number at `path` as a double; null for any other value."""
    text = extract_text(variant, path)
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def json_shape(variant: Column | str) -> Column:
    """Return a variant's structure as JSON, with string values emptied and numbers set to 0."""
    without_strings = regexp_replace(to_json(variant), _NAME_OR_STRING, "$1$2$3")
    return regexp_replace(without_strings, _UP_TO_NEXT_NUMBER, r"$1\0")


def parse_records(
    df: DataFrame, column: str, schema: StructType, rescue: bool = True
) -> DataFrame:
    """Replace a JSON string column with the string, integer and double fields of `schema`.

    String fields accept any value as text. Numeric fields require a matching JSON type, so "7",
    7.0 and true all yield null in an integer field. If the input is not a JSON object, every
    field is null. With `rescue`, `_rescued_data` holds type mismatches and undeclared fields as
    a JSON object, or the entire input if it is not an object.
    """
    json_col = col(column)
    record = col("_record")
    raw_record = col("_sent")
    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed = from_json(
        json_col,
        parse_schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    matches_schema = record.isNotNull() & record[_CORRUPT_RECORD_COLUMN].isNull()

    # Reparse only the few objects that do not match the schema, to validate each field separately.
    reparsed = from_json(
        json_col,
        StructType([_to_raw_field(field) for field in schema]),
        _STRICT_JSON_OPTIONS,
    )
    fallback = when(~matches_schema & parse_json_map(json_col).isNotNull(), reparsed)
    parsed_df = with_column_once(
        with_column_once(df, "_record", parsed), "_sent", fallback
    )

    def extract_field(field: StructField) -> Column:
        fallback_value = _cast_variant(raw_record[field.name], field.dataType)
        value = when(matches_schema, record[field.name]).otherwise(fallback_value)
        return value.alias(field.name, metadata=field.metadata)

    rescued_data = when(
        matches_schema | raw_record.isNotNull(),
        _build_rescued_data(json_col, raw_record, schema),
    )
    rescued_cols = (
        [rescued_data.otherwise(json_col).alias(RESCUED_DATA_COLUMN)] if rescue else []
    )
    typed_df = parsed_df.select("*", *map(extract_field, schema))
    return typed_df.select(*schema.names, *rescued_cols, *df.drop(column).columns)


def _to_raw_field(field: StructField) -> StructField:
    """Map numeric fields to variants, which preserve the original JSON type."""
    is_string = isinstance(field.dataType, StringType)
    return StructField(field.name, StringType() if is_string else VariantType())


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return value
    source_type = schema_of_variant(value)
    if isinstance(data_type, DoubleType):
        return when(
            source_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.try_cast(data_type)
        )
    return when(source_type == "BIGINT", value.try_cast(data_type))


def _build_rescued_data(
    json_col: Column, raw_record: Column, schema: StructType
) -> Column:
    """Collect type mismatches and undeclared fields as a JSON object; null if there are none."""
    declared_keys = lit(schema.names)
    numeric_fields = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    type_mismatches = {
        name: raw_record.isNotNull()
        & col(name).isNull()
        & ~is_variant_null(raw_record[name])
        for name in numeric_fields
    }

    def is_rescued(key: Column, _: Column) -> Column:
        conditions = [
            (key == name) & is_mismatch for name, is_mismatch in type_mismatches.items()
        ]
        return reduce(or_, conditions, ~array_contains(declared_keys, key))

    has_undeclared = size(array_except(json_object_keys(json_col), declared_keys)) > 0
    rescued = to_json(map_filter(parse_json_map(json_col), is_rescued))
    return when(raw_record.isNotNull() | has_undeclared, when(rescued != "{}", rescued))
