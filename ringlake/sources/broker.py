"""Readers for usage messages from a Kafka-compatible broker or a message archive.

Configure the source with the session settings `spark.ringlake.broker.servers` and
`spark.ringlake.broker.topic`. Settings prefixed with `spark.ringlake.broker.option.`, such as
authentication options, are passed to Spark's Kafka source, whose package must be on the classpath.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, make_valid_utf8

from ringlake.sources.extracts import stream_extract

POSITION_COLUMNS = ("kafka_timestamp", "kafka_partition", "kafka_offset")

SERVERS_SETTING = "spark.ringlake.broker.servers"
TOPIC_SETTING = "spark.ringlake.broker.topic"
OPTION_PREFIX = "spark.ringlake.broker.option."

# Start from the earliest retained offset, and do not fail if the broker has since deleted messages.
_CONSUMER_DEFAULTS = {
    "startingOffsets": "earliest",
    "failOnDataLoss": "false",
    "maxOffsetsPerTrigger": "1000000000",
    "kafka.request.timeout.ms": "60000",
    "kafka.session.timeout.ms": "30000",
}


def consumer_options(settings: Mapping[str, str]) -> dict[str, str]:
    """Build the Kafka source options from the session settings."""
    missing_keys = [
        key for key in (SERVERS_SETTING, TOPIC_SETTING) if not settings.get(key)
    ]
    if missing_keys:
        raise ValueError(f"To read from a broker, set {' and '.join(missing_keys)}")
    connection_options = {
        "kafka.bootstrap.servers": settings[SERVERS_SETTING],
        "subscribe": settings[TOPIC_SETTING],
    }
    overrides = {
        key.removeprefix(OPTION_PREFIX): value
        for key, value in settings.items()
        if key.startswith(OPTION_PREFIX)
    }
    return _CONSUMER_DEFAULTS | connection_options | overrides


def stream_messages(spark: SparkSession, archive_dir: str | None = None) -> DataFrame:
    """Stream raw messages from the broker, or from `archive_dir` if no broker is configured."""
    if archive_dir is not None and not spark.conf.get(SERVERS_SETTING, None):
        return raw_messages(
            stream_extract(spark, archive_dir, "usage_messages", in_steps=True)
        )
    reader = spark.readStream.format("kafka").options(
        **consumer_options(spark.conf.getAll)
    )
    return raw_messages(reader.load())


def raw_messages(messages: DataFrame) -> DataFrame:
    """Return each payload as an unparsed string, with Kafka metadata for tracing and replay.

    Accepts the columns of Spark's Kafka source, with or without the archive's `kafka_` prefix.
    """
    renames = {
        name.removeprefix("kafka_"): name for name in ("kafka_value", *POSITION_COLUMNS)
    }
    return messages.withColumnsRenamed(renames).select(
        make_valid_utf8(col("kafka_value").cast("string")).alias("json_payload"),
        *POSITION_COLUMNS,
        current_timestamp().alias("_ingested_at"),
    )
