"""Incremental file discovery, and empty scans for sources that have no files yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

STEP_BYTES_SETTING = "spark.ringlake.stepBytes"
DEFAULT_STEP_BYTES = 2**40


def file_stream(spark: SparkSession, in_steps: bool = False) -> DataStreamReader:
    """Return a stream reader that recursively ingests each file once, regardless of its age.

    By default Spark skips files more than a week older than the newest one it has seen.
    `in_steps` splits a large backlog into micro-batches, so a failure replays only one of them. Use
    it only for streams whose result does not depend on batch boundaries.
    """
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    max_bytes = spark.conf.get(STEP_BYTES_SETTING, str(DEFAULT_STEP_BYTES))
    return reader.option("maxBytesPerTrigger", max_bytes) if in_steps else reader


def empty_scan(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame backed by a Parquet scan of zero files."""
    return spark.read.schema(schema).parquet()
