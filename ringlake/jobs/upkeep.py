"""Table maintenance jobs: data quality metrics, quarantine replay, clustering and consolidation."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    struct,
    when,
)

from ringlake.functions.json_text import RESCUED_DATA_COLUMN
from ringlake.functions.traffic import COUNTERS, usage_date, usage_aggregates
from ringlake.jobs.flows import refine_feed, track_current
from ringlake.jobs.realtime import usage_realtime_clean
from ringlake.jobs.silver import usage_events_clean
from ringlake.operators.frames import classify_changes, stack
from ringlake.plans.datasets import Datasets
from ringlake.plans.feeds import (
    CUSTOMERS,
    FEEDS,
    MESSAGES,
    USAGE,
    USAGE_FIELDS,
    ChangeFeed,
)
from ringlake.plans.quality import aggregate_rule_results, evaluate_rule
from ringlake.session import run_in_parallel
from ringlake.streaming.runs import run_available_now, count_runs
from ringlake.tables.lake import Lake, writing_to
from ringlake.tables.merge import merge
from ringlake.tables.table import Batch, Table

_SOURCES = {"REALTIME": MESSAGES.silver, "FILE": USAGE.silver}
_RELEASED_THROUGH_RUN_KEY = "released_through_run"


def expectation_report(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain passed and failed row counts for each named rule, per ingestion date.

    Each run evaluates only the new raw rows in `data_dir` and adds them to the stored counts.
    """
    datasets = Datasets(spark, data_dir)
    rule_results_df = stack(
        evaluate_rule(feed, datasets.typed_stream(feed)) for feed in FEEDS
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        existing_dfs = [report_table.read()] if report_table.exists() else []
        report_table.replace(
            aggregate_rule_results(stack([batch_df, *existing_dfs])), batch
        )

    with writing_to(spark, lake_dir, track="quality") as lake:
        report_table = lake.table("expectation_report")
        run_available_now(rule_results_df, report_table, write_batch)
    return report_table.read()


def release_quarantined(lake: Lake, feed: ChangeFeed) -> None:
    """Release changes that were quarantined only for having fields not declared in the schema.

    They are appended to the valid changes, so every downstream table picks them up. The extra
    fields remain available in bronze.
    """
    quarantine_table = lake.table(feed.quarantine)
    relaxed_rule = feed.rule.waive(RESCUED_DATA_COLUMN)
    version = quarantine_table.latest()
    quarantine_df = quarantine_table.read(version)
    released_df = relaxed_rule.keep(quarantine_df).withColumn(
        RESCUED_DATA_COLUMN, lit(None).cast("string")
    )
    lake.table(feed.silver).append(
        released_df.drop("reject_reason"), Batch("replay", version.number)
    )
    metadata = {_RELEASED_THROUGH_RUN_KEY: count_runs(lake.table(feed.silver))}
    quarantine_table.replace(
        quarantine_df.filter(~relaxed_rule.holds()), notes=metadata
    )


def was_released(lake: Lake, feed: ChangeFeed) -> Column:
    """Return a predicate for changes ingested before the last release and eligible for it.

    Expects typed changes with a `run_no` column.
    """
    last_run = (
        lake.table(feed.quarantine).latest().notes.get(_RELEASED_THROUGH_RUN_KEY, 0)
    )
    return (col("run_no") <= last_run).eqNullSafe(True) & feed.rule.waive(
        RESCUED_DATA_COLUMN
    ).holds()


def customer_quarantine_replay(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Release and merge customer changes that were quarantined only for undeclared fields.

    Returns the current customers, with `from_replay` flagging those the release inserted or
    updated. If `data_dir` is omitted, changes are read from the lake's own bronze table.
    """
    with writing_to(spark, lake_dir) as lake:
        refine_feed(lake, CUSTOMERS, data_dir, then=[track_current])
        before_df = lake.read(CUSTOMERS.current)
        release_quarantined(lake, CUSTOMERS)
        track_current(lake, CUSTOMERS)
    classified_df = classify_changes(
        lake.read(CUSTOMERS.current), before_df, ["customer_id"]
    )
    return classified_df.withColumn("from_replay", col("merge_effect") != "SAME").drop(
        "merge_effect"
    )


def usage_table_clustering(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rewrite clean usage partitioned by date and sorted by customer, and return daily totals.

    Date filters prune partitions, and customer filters skip row groups using their statistics.
    The totals are computed from the new table so they can be reconciled with the original.
    """
    usage_df = Datasets(spark, data_dir)[USAGE.silver].select(
        *USAGE_FIELDS, usage_date()
    )
    # Include the event ID in the range key to spread a high-volume customer's day across files.
    cluster_columns = ("usage_date", "customer_id", "event_id")
    with writing_to(spark, lake_dir, track="clustering") as lake:
        clustered_df = usage_df.repartitionByRange(
            *cluster_columns
        ).sortWithinPartitions(*cluster_columns)
        lake.table("usage_clustered").replace(clustered_df, partition_by=["usage_date"])
    return (
        lake.read("usage_clustered")
        .groupBy("usage_date")
        .agg(
            count_distinct("customer_id").alias("customer_count"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            *usage_aggregates(),
        )
    )


def upsert_usage(
    table: Table, source: str, events: DataFrame, batch: Batch | None = None
) -> None:
    """Upsert events from one `source`, FILE or REALTIME, by event ID.

    The table keeps the latest record from each source, so the upsert is idempotent. If a source
    reuses an ID after it has expired from the deduplication state, the later event is kept.
    """
    event_struct = struct(*USAGE_FIELDS[1:])
    updates_df = events.fillna(0, list(COUNTERS)).select(
        "event_id", event_struct.alias("report")
    )
    schema_df = updates_df.select(
        "event_id", *(col("report").alias(name) for name in _SOURCES)
    )

    def apply_updates(existing_df: DataFrame | None) -> DataFrame:
        combined_df = stack(
            [updates_df, schema_df.limit(0) if existing_df is None else existing_df]
        )
        merged_df = combined_df.groupBy("event_id").agg(
            *(F.max(c).alias(c) for c in (*_SOURCES, "report"))
        )
        return merged_df.withColumn(source, greatest("report", source)).drop("report")

    merge(table, "event_id", updates_df, apply_updates, batch)


def usage_sources_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Consolidate usage into one table by upserting realtime events, then file-based events.

    Files are the source of record, so their values take precedence. `seen_in` is FILE, REALTIME or
    BOTH, and `differs` flags events whose values differ between the sources. Each run upserts only
    new clean events. If `data_dir` contains extracts, they are first loaded into the lake's silver
    tables.
    """
    with writing_to(spark, lake_dir, track="usage_merge") as lake:
        table = lake.table("usage_all_sources")
        source_lake = Lake(spark, data_dir)
        if not any(map(source_lake.has, _SOURCES.values())):
            jobs, source_lake = (usage_realtime_clean, usage_events_clean), lake
            run_in_parallel(
                spark, *(partial(job, spark, data_dir, lake.root.path) for job in jobs)
            )
        for source, silver in _SOURCES.items():
            if source_lake.has(silver):
                run_available_now(
                    source_lake.stream(silver),
                    table,
                    partial(upsert_usage, table, source),
                    source,
                )
    file_event = col("FILE")
    realtime_event = col("REALTIME")
    seen_in = (
        when(file_event.isNull(), "REALTIME")
        .when(realtime_event.isNull(), "FILE")
        .otherwise("BOTH")
    )
    return (
        table.read()
        .withColumn("event", coalesce(file_event, realtime_event))
        .select(
            "event_id",
            "event.*",
            seen_in.alias("seen_in"),
            coalesce(file_event != realtime_event, lit(False)).alias("differs"),
        )
    )
