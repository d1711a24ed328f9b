"""Catalog of the named datasets that reports read."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ringlake.plans.feeds import CUSTOMERS, FEEDS, MESSAGES, SUBSCRIPTIONS, USAGE, Feed
from ringlake.plans.products import (
    billing_by_date,
    customer_view,
    daily_usage_by_customer,
    daily_usage_by_region,
    shared_view,
)
from ringlake.sources.broker import raw_messages
from ringlake.sources.extracts import (
    empty_extract,
    extract_name,
    read_extract,
    stream_extract,
)
from ringlake.tables.lake import Lake

# Maps each dataset to the transformation and input datasets used for a full recompute.
DERIVATIONS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    **{feed.silver: (feed.cleaned, [feed.bronze]) for feed in FEEDS},
    **{
        feed.current: (feed.log.current, [feed.silver])
        for feed in (CUSTOMERS, SUBSCRIPTIONS)
    },
    "customer_360": (
        customer_view,
        ["customer_current", "subscription_current", "ref_plans"],
    ),
    "customer_360_safe": (shared_view, ["customer_360"]),
    "billing_summary": (billing_by_date, ["invoices_valid", "payments_valid"]),
    "usage_daily_totals": (daily_usage_by_customer, ["usage_events_clean"]),
    "usage_by_region": (
        daily_usage_by_region,
        ["usage_daily_totals", "customer_current"],
    ),
}


class Datasets:
    """Resolves datasets by name from a directory containing a lake or raw Parquet extracts.

    Tables materialized in the lake are read directly. Other datasets are derived from raw tables
    with the same transformations as the lake's jobs, so every report runs on either input.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._lake = Lake(spark, folder)
        if not self._lake.root.exists():
            raise FileNotFoundError(f"There is no input folder {folder}")

    def __getitem__(self, name: str) -> DataFrame:
        if self._lake.has(name):
            return self._lake.read(name)
        if name in DERIVATIONS:
            transform, inputs = DERIVATIONS[name]
            return transform(*(self[source] for source in inputs))
        spark = self._lake.spark
        extracts_dir = self._extracts_dir(name)
        if name != MESSAGES.bronze:
            return read_extract(spark, extracts_dir, name)
        if self._lake.has(USAGE.bronze):
            # This lake ingests only files, so it has no broker messages.
            return raw_messages(empty_extract(spark, name))
        return raw_messages(read_extract(spark, extracts_dir, name))

    def has_raw(self, name: str) -> bool:
        """Return whether a raw dataset exists as either a bronze table or an extract."""
        return self._lake.has(name) or (self._lake.root / extract_name(name)).exists()

    def typed(self, feed: Feed) -> DataFrame:
        """Return all rows of a feed with types applied, without validation or deduplication."""
        return feed.typed(self[feed.bronze])

    def typed_stream(self, feed: Feed) -> DataFrame:
        """Return the same rows as `typed`, as a streaming DataFrame."""
        if self._lake.has(feed.bronze):
            return feed.typed(self._lake.stream(feed.bronze))
        extract = stream_extract(
            self._lake.spark, self._extracts_dir(feed.bronze), feed.bronze
        )
        return feed.typed(raw_messages(extract) if feed is MESSAGES else extract)

    def _extracts_dir(self, name: str) -> str:
        pointer = self._lake.extract_pointer(name)
        return pointer.read_text() if pointer.exists() else self._lake.root.path
