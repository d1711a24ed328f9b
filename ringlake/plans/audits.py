"""Audit reports on a lake's run history: what each run ingested and what it dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    size,
    timestamp_diff,
    when,
)

from ringlake.functions.traffic import total_event_bytes
from ringlake.operators.frames import stack
from ringlake.operators.joins import skew_join
from ringlake.plans.datasets import Datasets
from ringlake.plans.feeds import FEEDS, USAGE, USAGE_FIELDS
from ringlake.scratch import materialize
from ringlake.streaming.dedup import RUN
from ringlake.streaming.records import read_run_records, with_run
from ringlake.tables.lake import Lake


def run_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the watermark, file count and passed/failed row counts per silver table and run."""
    lake = Lake(spark, lake_dir)
    return stack(
        read_run_records(lake.table(feed.silver)).select(
            lit(feed.silver).alias("dataset"),
            lit(feed.rule.name).alias("rule_name"),
            "run_no",
            "watermark",
            size("files").alias("file_count"),
            "passed_rows",
            "failed_rows",
        )
        for feed in FEEDS
    )


def is_late() -> Column:
    """Return whether an event's time is at or before the `watermark` of its run."""
    return coalesce(col("event_time") <= col("watermark"), lit(False))


def usage_row_disposition(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summarize raw usage rows by run and disposition: ACCEPTED, REJECTED, LATE or DUPLICATE.

    Late and duplicate rows are not written downstream, so only this report accounts for them.
    """
    # Count every valid, on-time row as DUPLICATE, then reclassify those in silver as ACCEPTED.
    disposition = (
        when(~USAGE.rule.holds(), "REJECTED")
        .when(is_late(), "LATE")
        .otherwise("DUPLICATE")
    )
    classified_df = _read_ingested_usage(spark, lake_dir).select(
        "run_no", total_event_bytes(), disposition, lit(1)
    )
    deltas = create_map(lit("DUPLICATE"), lit(-1), lit("ACCEPTED"), lit(1))
    adjustments = (
        Lake(spark, lake_dir)
        .read(USAGE.silver)
        .select(RUN, total_event_bytes(), explode(deltas))
    )
    return (
        classified_df.union(adjustments)
        .toDF("run_no", "bytes", "disposition", "sign")
        .groupBy("run_no", "disposition")
        .agg(
            F.sum("sign").alias("row_count"),
            F.sum(col("sign") * col("bytes")).alias("total_bytes"),
        )
        .filter(col("row_count") != 0)
    )


def usage_lost_to_lateness(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return valid usage events that were dropped as late and are missing from silver.

    They are in neither silver nor quarantine, so use this report to bill them retroactively.
    `seconds_behind` is how far the event lagged behind the watermark of its run.
    """
    dropped_df = USAGE.rule.keep(
        _read_ingested_usage(spark, lake_dir).filter(is_late())
    )
    late_df = materialize(USAGE.first_copies(dropped_df))
    silver_ids = Lake(spark, lake_dir).read(USAGE.silver).select("event_id")
    matched_ids = skew_join(
        silver_ids, late_df.select("event_id"), "event_id", "left_semi"
    )
    seconds_behind = timestamp_diff("SECOND", "event_time", "watermark").alias(
        "seconds_behind"
    )
    return late_df.join(matched_ids, "event_id", "left_anti").select(
        *USAGE_FIELDS, "_ingested_at", "run_no", seconds_behind
    )


def _read_ingested_usage(spark: SparkSession, lake_dir: str) -> DataFrame:
    raw_df = Datasets(spark, lake_dir)[USAGE.bronze]
    silver = Lake(spark, lake_dir).table(USAGE.silver)
    return USAGE.typed(
        with_run(raw_df, USAGE.bronze, silver).filter("run_no IS NOT NULL")
    )
