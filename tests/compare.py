"""Helpers for comparing a DataFrame with a DuckDB query over the same Parquet files."""

import json
import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# JSON string columns, which are compared ignoring key order and whitespace.
_JSON_COLUMNS = {"payload_json", "_rescued_data"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return conn


def fetch(query: str, data_dir: str | Path) -> list[dict]:
    """Run a query against the tables in `data_dir` and return the rows as dicts."""
    with connect(data_dir) as conn:
        return _normalize_types(conn.sql(query).to_arrow_table()).to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column. Timestamps are in UTC."""
    table = _normalize_types((df.select(*columns) if columns else df).toArrow())
    rows = sorted(
        zip(*table.to_pydict().values()), key=lambda row: [(v is None, v) for v in row]
    )
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> int:
    """Assert that the schema and rows, including duplicates, match. Return the row count."""
    with connect(data_dir) as conn:
        expected = _normalize_types(conn.sql(query).to_arrow_table())
    actual = _normalize_types(df.toArrow())
    assert actual.schema == expected.schema, (actual.schema, expected.schema)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, actual_row, expected_row)), (
            data_dir,
            actual_row,
            expected_row,
        )
    assert len(actual_rows) == len(expected_rows), (
        data_dir,
        len(actual_rows),
        len(expected_rows),
    )
    return len(actual_rows)


def _normalize_types(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = table.to_pydict()
    for name in _JSON_COLUMNS & columns.keys():
        columns[name] = [text and _normalize_json(text) for text in columns[name]]

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(zip(*columns.values()), key=sort_key)


def _normalize_json(text: str) -> str:
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    except json.JSONDecodeError:
        return text


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
