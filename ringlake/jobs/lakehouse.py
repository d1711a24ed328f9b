"""Refresh the file-based lakehouse and report the changes made by a refresh."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ringlake.jobs.bronze import ingest, load_list, require_raw_tables
from ringlake.jobs.flows import (
    closing,
    publish,
    refine_feed,
    track_current,
    track_customer_history,
    track_daily_usage,
)
from ringlake.operators.frames import classify_changes, literal_rows, stack
from ringlake.plans.datasets import DERIVATIONS
from ringlake.plans.feeds import FILE_FEEDS, Feed
from ringlake.session import run_in_parallel
from ringlake.sources.schemas import LOOKUP_SCHEMAS
from ringlake.tables.catalog import CATALOG
from ringlake.tables.lake import Lake, writing_to
from ringlake.tables.location import Location

# Datasets updated incrementally from a silver table, mapped to (silver table, flow).
_DOWNSTREAM_TABLES = {
    "customer_current": ("customer_changes_valid", track_current),
    "customer_history": ("customer_changes_valid", track_customer_history),
    "subscription_current": ("subscription_changes_valid", track_current),
    "usage_5m": ("usage_events_clean", closing("usage_5m")),
    "usage_daily_totals": ("usage_events_clean", track_daily_usage),
}
_PUBLISHED_DATASETS = ("customer_360", "billing_summary", "usage_by_region")

# Datasets that a refresh can target. The daily totals are excluded as an intermediate table.
DATASETS = (
    *(feed.bronze for feed in FILE_FEEDS),
    *LOOKUP_SCHEMAS,
    *(feed.silver for feed in FILE_FEEDS),
    *(feed.quarantine for feed in FILE_FEEDS if feed.quarantine),
    *(name for name in _DOWNSTREAM_TABLES if name != "usage_daily_totals"),
    *_PUBLISHED_DATASETS,
)


def refresh(
    spark: SparkSession,
    lake_dir: str | None,
    extracts_dir: str | None = None,
    landing_dir: str | None = None,
    datasets: Sequence[str] = DATASETS,
) -> Lake:
    """Ingest new data from the extracts and the landing zone, and update the lake's tables.

    An empty lake gets a full load; later runs read only new files. An interrupted run is completed
    by the next one. Passing `datasets` limits the run to those datasets and their upstream feeds.
    For a new lake, `extracts_dir` may also be another lake's `bronze` or `purged` directory, which
    rebuilds that lake under the current rules, with or without its erased customers.
    """
    required_datasets = _resolve_dependencies(datasets)
    if extracts_dir is not None:
        require_raw_tables(Location(spark, extracts_dir))

    def process_feed(feed: Feed) -> None:
        ingest(lake, feed.bronze, extracts_dir, landing_dir)
        downstream = [
            _DOWNSTREAM_TABLES[name]
            for name in required_datasets & _DOWNSTREAM_TABLES.keys()
        ]
        refine_feed(
            lake,
            feed,
            then=[flow for silver, flow in downstream if silver == feed.silver],
        )

    feeds = [
        feed
        for feed in FILE_FEEDS
        if required_datasets & {feed.bronze, feed.silver, feed.quarantine}
    ]
    lookup_names = required_datasets & LOOKUP_SCHEMAS.keys()
    with writing_to(spark, lake_dir) as lake:
        run_in_parallel(
            spark,
            *(partial(process_feed, feed) for feed in feeds),
            *(
                partial(load_list, lake, name, extracts_dir, landing_dir)
                for name in lookup_names
            ),
        )
        run_in_parallel(
            spark,
            *(
                partial(publish, lake, name)
                for name in required_datasets & {*_PUBLISHED_DATASETS}
            ),
        )
    return lake


def count_dataset_rows(lake: Lake, datasets: Sequence[str] = DATASETS) -> DataFrame:
    """Return the layer and current row count of each dataset."""
    dataset_dfs = [
        lake.read(name).select(lit(name).alias("dataset")) for name in datasets
    ]
    catalog_df = literal_rows(
        lake.spark,
        ({"dataset": name, "layer": CATALOG[name]["layer"]} for name in datasets),
    )
    return (
        stack([stack(dataset_dfs), catalog_df])
        .groupBy("dataset")
        .agg(F.max("layer").alias("layer"), (count("*") - 1).alias("row_count"))
    )


def lakehouse_full_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build all bronze, silver, quarantine and gold tables from extracts, and count their rows."""
    return count_dataset_rows(refresh(spark, lake_dir, extracts_dir=data_dir))


def lakehouse_incremental_refresh(
    spark: SparkSession, landing_dir: str, lake_dir: str
) -> DataFrame:
    """Incrementally load newly landed files, and return row counts before and after the load."""
    before_df = count_dataset_rows(Lake(spark, lake_dir)).withColumnRenamed(
        "row_count", "rows_before"
    )
    after_df = count_dataset_rows(refresh(spark, lake_dir, landing_dir=landing_dir))
    return before_df.join(
        after_df.withColumnRenamed("row_count", "rows_after"), ["dataset", "layer"]
    )


def customer_history_files_merge(
    spark: SparkSession, landing_dir: str, lake_dir: str
) -> DataFrame:
    """Merge newly landed customer changes into the history table, however late they arrive.

    Returns the history, with a `merge_effect` of NEW, SAME or CHANGED for each version.
    """
    return _refresh_and_compare(
        spark,
        landing_dir,
        lake_dir,
        "customer_history",
        ["customer_id", "start_sequence"],
    )


def customer_360_files_refresh(
    spark: SparkSession, landing_dir: str, lake_dir: str
) -> DataFrame:
    """Apply newly landed customer and subscription changes to a lake, and return the new view."""
    lake = refresh(spark, lake_dir, landing_dir=landing_dir, datasets=["customer_360"])
    return lake.read("customer_360")


def billing_files_refresh(
    spark: SparkSession, landing_dir: str, lake_dir: str
) -> DataFrame:
    """Ingest newly landed invoices and payments, and return the updated billing summary.

    `restated` flags dates that are new or whose values changed, e.g. because of a late payment.
    """
    summary_df = _refresh_and_compare(
        spark, landing_dir, lake_dir, "billing_summary", ["invoice_date"]
    )
    return summary_df.withColumn("restated", col("merge_effect") != "SAME").drop(
        "merge_effect"
    )


def _refresh_and_compare(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    dataset: str,
    key_columns: list[str],
) -> DataFrame:
    before_df = Lake(spark, lake_dir).read(dataset)
    lake = refresh(spark, lake_dir, landing_dir=landing_dir, datasets=[dataset])
    return classify_changes(lake.read(dataset), before_df, key_columns)


def _resolve_dependencies(datasets: Sequence[str]) -> set[str]:
    if unknown := set(datasets) - set(DATASETS):
        raise ValueError(f"The refresh does not build {', '.join(sorted(unknown))}")
    required = set(datasets)
    required |= {
        source
        for name in required & {*_PUBLISHED_DATASETS}
        for source in DERIVATIONS[name][1]
    }
    return required | {
        _DOWNSTREAM_TABLES[name][0] for name in required & _DOWNSTREAM_TABLES.keys()
    }
