"""PII tagging, with tag-based masking and data sharing checks.

Tags are stored as column metadata. They are preserved by selects, renames, joins and table writes,
but do not propagate to derived columns, which must be tagged again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, parse_json, regexp_replace, to_json, when
from pyspark.sql.types import VariantType

PII_TAG = {"personal_data": True}
MASK = "***MASKED***"

_RAW_TEXT_COLUMNS = {"_rescued_data", "raw_line", "json_payload"}
_JSON_TEXT_COLUMNS = {"payload_json"}
# Matches a token containing @ in a JSON string. Escapes are matched whole to keep the JSON valid.
_EMAIL_PATTERN = r'(?<![^\s"])(?:[^\s"\\@]|\\.)*+@(?:[^\s"\\]|\\.)*+'


class PiiExposureError(ValueError):
    """Raised when data to be shared externally contains a column tagged as PII."""


def tag_pii(df: DataFrame, *columns: str) -> DataFrame:
    """Tag the given columns as PII."""
    for name in columns:
        df = df.withMetadata(name, df.schema[name].metadata | PII_TAG)
    return df


def personal_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns tagged as PII."""
    return [
        field.name for field in df.schema if PII_TAG.items() <= field.metadata.items()
    ]


def mask_pii(df: DataFrame, entitled: bool = False) -> DataFrame:
    """Replace PII columns with a fixed mask unless the viewer is entitled to see them.

    Raw source text is also fully masked, since it may contain anything. In parsed events, only
    email addresses are masked, so the payloads remain usable.
    """
    if entitled:
        return df
    columns = set(df.columns)
    variant_cols = [
        field.name for field in df.schema if isinstance(field.dataType, VariantType)
    ]
    return df.withColumns(
        {name: lit(MASK) for name in personal_columns(df)}
        | {
            name: when(col(name).isNotNull(), MASK)
            for name in _RAW_TEXT_COLUMNS & columns
        }
        | {name: _mask_emails(col(name)) for name in _JSON_TEXT_COLUMNS & columns}
        | {name: parse_json(_mask_emails(to_json(name))) for name in variant_cols}
    )


def _mask_emails(json_text: Column) -> Column:
    return regexp_replace(json_text, _EMAIL_PATTERN, MASK)


def require_no_pii(df: DataFrame) -> DataFrame:
    """Return `df` unchanged, or raise `PiiExposureError` if any column is tagged as PII."""
    if pii_cols := personal_columns(df):
        raise PiiExposureError(f"Cannot share personal data: {', '.join(pii_cols)}")
    return df
