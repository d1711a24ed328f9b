"""Readers for the landing zone, which has one directory of JSON Lines files per feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_parse_json
from pyspark.sql.types import StructType

from ringlake.functions.json_text import parse_records
from ringlake.sources.files import file_stream


def stream_lines(spark: SparkSession, path: str, ingested_at: datetime) -> DataFrame:
    """Stream raw lines from new files, adding the source file and ingestion timestamp."""
    return (
        file_stream(spark, in_steps=True)
        .text(path, lineSep="\n")
        .select(
            col("value").alias("raw_line"),
            col("_metadata.file_path").alias("_source_file", metadata={}),
            lit(ingested_at).alias("_ingested_at"),
        )
    )


def as_records(lines: DataFrame, schema: StructType, rescue: bool = True) -> DataFrame:
    """Parse each non-blank line into a row using `schema`."""
    return parse_records(
        lines.filter(col("raw_line").rlike(r"\S")), "raw_line", schema, rescue
    )


def with_parsed_event(lines: DataFrame) -> DataFrame:
    """Parse each line into the variant column `raw_event`, which is null for invalid JSON."""
    return lines.withColumn("raw_event", try_parse_json("raw_line"))


def read_lookup_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lookup table as is, without validation, rescued data or ingestion metadata."""
    return spark.read.schema(schema).json(path, recursiveFileLookup=True)
