"""Readers for Parquet extracts, stored as one `<name>.parquet` file or directory per raw table."""

from pyspark.sql import DataFrame, SparkSession

from ringlake.sources.files import file_stream, empty_scan
from ringlake.sources.landing import with_parsed_event
from ringlake.sources.schemas import EXTRACT_SCHEMAS
from ringlake.tables.location import Location


def extract_name(table_name: str) -> str:
    """Return the file or directory name of a raw table's extract."""
    return f"{table_name}.parquet"


def extract_path(folder: str, name: str) -> str:
    """Return the path of a raw table's extract."""
    return f"{folder}/{extract_name(name)}"


def has_extract(spark: SparkSession, folder: str | None, name: str) -> bool:
    """Return whether `folder` is set and contains the raw table's extract."""
    return folder is not None and Location(spark, extract_path(folder, name)).exists()


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an extract as a batch DataFrame."""
    return to_bronze(
        name,
        spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(extract_path(folder, name)),
    )


def stream_extract(
    spark: SparkSession, folder: str, name: str, in_steps: bool = False
) -> DataFrame:
    """Read an extract as a stream. Files added to its directory are picked up by later runs."""
    # The streaming file source rejects a single-file path, but accepts a glob that matches it.
    path_glob = extract_path(folder, f"{{{name}}}")
    return to_bronze(
        name,
        file_stream(spark, in_steps).schema(EXTRACT_SCHEMAS[name]).parquet(path_glob),
    )


def empty_extract(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with a raw table's schema."""
    return to_bronze(name, empty_scan(spark, EXTRACT_SCHEMAS[name]))


def to_bronze(name: str, df: DataFrame) -> DataFrame:
    """Conform an extract to the schema of its bronze table."""
    projected = df.select(*EXTRACT_SCHEMAS[name].names)
    return with_parsed_event(projected) if name == "digital_lines" else projected
