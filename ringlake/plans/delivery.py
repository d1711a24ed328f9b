"""Feed delivery reports: late, out-of-order, duplicate and missing records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    to_date,
    unix_micros,
    when,
)

from ringlake.functions.percentiles import percentiles
from ringlake.functions.values import sum_or_zero
from ringlake.operators.frames import stack
from ringlake.operators.joins import skew_join
from ringlake.operators.ordered import SkewAwareWindow, max_before, previous
from ringlake.operators.ranking import first_per_key, top_per_key
from ringlake.plans.datasets import Datasets
from ringlake.plans.feeds import (
    CUSTOMERS,
    DIGITAL,
    MESSAGES,
    SUBSCRIPTIONS,
    USAGE,
    USAGE_FIELDS,
)
from ringlake.scratch import materialize


def cdc_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order changes, redeliveries and sequence conflicts per CDC feed and day."""
    datasets = Datasets(spark, data_dir)
    changes = stack(
        datasets[feed.silver].select(
            lit(feed.bronze).alias("feed"),
            col(feed.log.key).alias("key"),
            "sequence",
            "event_id",
            "_ingested_at",
        )
        for feed in (CUSTOMERS, SUBSCRIPTIONS)
    )
    arrivals = materialize(
        changes.groupBy(*changes.columns).agg(count("*").alias("copies"))
    )
    sequence_keys = ["feed", "key", "sequence"]
    copies = col("copies")

    # Ingestion time ties are ordered by sequence, so only a strictly earlier row has a higher one.
    window = SkewAwareWindow(
        arrivals, ["feed", "key"], ["_ingested_at", "sequence", "event_id"]
    )
    order_counts = window.annotate(
        arrivals, highest=max_before(col("sequence"))
    ).withColumns(
        {"arrived": copies, "overtaken": when(col("highest") > col("sequence"), copies)}
    )
    first_arrivals = arrivals.groupBy(*sequence_keys, "event_id").agg(
        F.min("_ingested_at").alias("_ingested_at"),
        min_by(copies, "_ingested_at").alias("first"),
    )
    conflicting_keys = (
        first_arrivals.groupBy(*sequence_keys).count().filter("count > 1")
    )
    conflicts = skew_join(arrivals, conflicting_keys, sequence_keys, "left_semi")
    return (
        stack(
            [order_counts, first_arrivals, conflicts.withColumn("conflicting", copies)]
        )
        .groupBy("feed", to_date("_ingested_at").alias("arrival_date"))
        .agg(
            F.sum("arrived").alias("change_count"),
            sum_or_zero("overtaken").alias("out_of_order_count"),
            (F.sum("arrived") - sum_or_zero("first")).alias("resent_count"),
            sum_or_zero("conflicting").alias("conflict_count"),
        )
    )


def broker_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing Kafka offset ranges, which the realtime job skips without failing."""
    messages = Datasets(spark, data_dir)["usage_messages"]
    offset = col("kafka_offset")
    timestamp = col("kafka_timestamp")
    offsets = messages.select("kafka_partition", offset, timestamp)
    window = SkewAwareWindow(offsets, ["kafka_partition"], ["kafka_offset"])
    first_missing = col("before.kafka_offset") + 1
    return (
        window.annotate(offsets, before=previous(struct(offset, timestamp)))
        .filter(offset > first_missing)
        .select(
            "kafka_partition",
            first_missing.alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - first_missing).alias("missing_count"),
            col("before.kafka_timestamp").alias("time_before"),
            timestamp.alias("time_after"),
        )
    )


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay percentiles in seconds per source and day, to help tune watermarks."""
    datasets = Datasets(spark, data_dir)
    delays = stack(
        datasets.typed(feed).select(
            lit(feed.bronze).alias("source_table"),
            to_date(feed.arrival).alias("arrival_date"),
            (unix_micros(feed.arrival) - unix_micros("event_time")).alias("micros"),
        )
        for feed in (USAGE, DIGITAL, MESSAGES)
    )
    return (
        delays.withColumn("delay", expr("(micros - pmod(micros, 1000000)) DIV 1000000"))
        .groupBy("source_table", "arrival_date")
        .agg(
            count("delay").alias("row_count"),
            F.max("delay").alias("max_delay"),
            count_if(col("delay") > 600).alias("over_10_minutes"),
            *percentiles("delay", 50, 95, 99),
        )
        .filter(col("row_count") > 0)
    )


def usage_lost_to_invalid_twin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid usage events missing from silver because deduplication kept an invalid duplicate.

    Their union with the clean events equals the result of validating before deduplication.
    """
    events = (
        Datasets(spark, data_dir).typed(USAGE).withColumn("valid", USAGE.rule.holds())
    )
    invalid_counts = (
        events.filter(~col("valid"))
        .groupBy("event_id")
        .agg(count("*").alias("invalid_rows"))
    )
    candidates = skew_join(events, invalid_counts, "event_id", "inner")
    first_per_validity = first_per_key(candidates, ["event_id", "valid"], USAGE.order())
    return (
        top_per_key(first_per_validity, ["event_id"], USAGE.order(), 2, "place")
        .filter(col("valid") & (col("place") == 2))
        .select(*USAGE_FIELDS, "_ingested_at", "invalid_rows")
    )
