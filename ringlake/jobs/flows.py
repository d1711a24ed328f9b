"""Reusable job steps, each of which updates one table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ringlake.jobs.bronze import RawSource, resolve_raw_source
from ringlake.plans.datasets import DERIVATIONS
from ringlake.plans.feeds import TRACKED_CUSTOMER_COLUMNS, ChangeFeed, EventFeed, Feed
from ringlake.plans.products import daily_usage_by_customer, five_minute_usage
from ringlake.session import run_in_parallel
from ringlake.streaming.cdc import merge_current, merge_history
from ringlake.streaming.dedup import RUN, append_deduplicated_events
from ringlake.streaming.records import append_valid, with_input_file
from ringlake.streaming.runs import append_stream, run_available_now, count_runs
from ringlake.tables.lake import Lake
from ringlake.tables.table import Batch

Flow = Callable[[Lake, Feed], None]


def refine_feed(
    lake: Lake, feed: Feed, extracts_dir: str | None = None, then: Sequence[Flow] = ()
) -> None:
    """Route a feed's new raw rows to silver or quarantine, and run the downstream flows."""

    def update_silver_and_downstream() -> None:
        append_valid_rows(lake, feed, source)
        run_in_parallel(lake.spark, *(partial(flow, lake, feed) for flow in then))

    source = resolve_raw_source(lake, feed.bronze, extracts_dir)
    quarantine_tasks = (
        [partial(keep_rejects, lake, feed, source)] if feed.quarantine else []
    )
    run_in_parallel(lake.spark, update_silver_and_downstream, *quarantine_tasks)


def append_valid_rows(lake: Lake, feed: Feed, source: RawSource) -> None:
    """Append new valid rows to silver, dropping duplicates and late arrivals from event feeds.

    Events are processed in a single batch, since no event is late relative to its own batch.
    """
    table = lake.table(feed.silver)
    is_event_feed = isinstance(feed, EventFeed)
    typed_df = feed.typed(
        with_input_file(source(in_steps=not is_event_feed), feed.bronze)
    )
    if is_event_feed:
        append_deduplicated_events(
            typed_df, table, feed.first_copies, feed.rule.holds(), ["customer_id"]
        )
    else:
        append_valid(typed_df, table, feed.rule.holds(), feed.arranged)


def keep_rejects(lake: Lake, feed: Feed, source: RawSource) -> None:
    """Append all new invalid rows to the quarantine table, including late and duplicate rows."""
    append_stream(feed.rejected(source(in_steps=True)), lake.table(feed.quarantine))


def track_daily_usage(lake: Lake, feed: Feed) -> None:
    """Append daily totals of new silver usage, so downstream steps need not rescan old events."""
    table = lake.table("usage_daily_totals")

    def process_batch(events: DataFrame, batch: Batch) -> None:
        table.append(daily_usage_by_customer(events), batch)

    run_available_now(lake.stream(feed.silver, in_steps=True), table, process_batch)


def track_current(lake: Lake, feed: ChangeFeed) -> None:
    """Merge new valid CDC records into the current-state table."""
    table = lake.table(feed.current)
    run_available_now(
        lake.stream(feed.silver), table, partial(merge_current, table, feed.log)
    )


def track_customer_history(lake: Lake, feed: ChangeFeed) -> None:
    """Merge new valid CDC records into the customer region and segment history."""
    table = lake.table("customer_history")

    def process_batch(changes: DataFrame, batch: Batch) -> None:
        change_log = lake.read(feed.silver)
        merge_history(
            table, feed.log, TRACKED_CUSTOMER_COLUMNS, changes, change_log, batch
        )

    run_available_now(lake.stream(feed.silver), table, process_batch)


def closing(
    dataset: str, aggregate: Callable[[DataFrame], DataFrame] = five_minute_usage
) -> Flow:
    """Build a flow that appends windows closed by new silver events. Open windows are deferred."""

    def append_closed_windows(lake: Lake, feed: Feed) -> None:
        run_number = count_runs(lake.table(feed.silver))
        closed_windows = aggregate(lake.stream(feed.silver)).withColumn(
            RUN, lit(run_number)
        )
        append_stream(closed_windows, lake.table(dataset))

    return append_closed_windows


def publish(lake: Lake, dataset: str) -> None:
    """Fully refresh a derived table, unless its input versions are unchanged."""
    transform, inputs = DERIVATIONS[dataset]
    versions = {name: lake.table(name).latest() for name in inputs}
    lineage = {name: version.number for name, version in versions.items()}
    table = lake.table(dataset)
    if table.latest().notes.get("inputs") != lineage:
        df = transform(
            *(lake.table(name).read(version) for name, version in versions.items())
        )
        table.replace(df, notes={"inputs": lineage})
