"""Deterministic deduplication and late-event filtering across runs.

Spark's `dropDuplicatesWithinWatermark` keeps whichever duplicate a task sees first, so a retry can
write different values. This module ranks duplicates instead, and stores the watermark and seen IDs
in a state table. IDs are retained only for the last two watermark delays of event time.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

from ringlake.operators.layout import cluster_by_day
from ringlake.streaming.records import BatchObserver
from ringlake.streaming.runs import WATERMARK_DELAY, run_available_now
from ringlake.tables.location import Location
from ringlake.tables.table import DAY, Batch, Table

# The 1-based number of the run that wrote a row.
RUN = "_run"

_ACCEPTED = "accepted"
_ID_COLUMNS = ("event_id", "event_time")
_DELAY_MICROS = WATERMARK_DELAY // timedelta(microseconds=1)


def append_deduplicated_events(
    events: DataFrame,
    table: Table,
    deduplicate: Callable[[DataFrame], DataFrame],
    is_valid: Column,
    sort_by: Sequence[str] = (),
) -> None:
    """Append the first occurrence of each new `event_id`, if it is valid.

    Events at or before the watermark from previous runs are dropped. A first occurrence, valid or
    not, keeps its ID in state until the watermark is one delay past its `event_time`. Output is
    partitioned by day and sorted by `sort_by` within each day. Each batch is read and written only
    once: the IDs to retain are read back from the latest date partitions just written.
    """
    state_table = table.side_table("held_ids")
    event_micros = unix_micros("event_time")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        base_version = table.latest()
        state = state_table.latest()
        if state.holds(batch):
            return
        watermark = lit(state.notes.get("watermark")).cast("bigint")
        next_watermark_expr = greatest(watermark, F.max(event_micros) - _DELAY_MICROS)
        observer = BatchObserver(
            batch_df, batch, is_valid, next_watermark_expr.alias("next_watermark")
        )
        on_time_events = observer.rows.filter(
            coalesce(event_micros > watermark, lit(True))
        )
        seen_ids = (
            state_table.read(state)
            if state.number
            else batch_df.select(*_ID_COLUMNS).limit(0)
        )
        deduped = deduplicate(on_time_events).join(seen_ids, "event_id", "left_anti")
        deduped = deduped.withColumns({RUN: lit(batch.number + 1), _ACCEPTED: is_valid})
        deduped = cluster_by_day(
            deduped,
            when(deduped[_ACCEPTED], deduped["event_time"]),
            *sort_by,
            under=[_ACCEPTED],
        )

        staging_dir = table.write_draft(deduped, [_ACCEPTED])
        next_watermark = observer.figures.get("next_watermark")
        cutoff = timestamp_micros(lit(next_watermark).cast("bigint") - _DELAY_MICROS)
        retained_ids = seen_ids.union(_read_seen_ids(staging_dir, cutoff)).filter(
            col("event_time") > cutoff
        )
        state_staging_dir = state_table.write_draft(retained_ids.hint("rebalance"))
        if not base_version.holds(batch):
            accepted_dir = staging_dir / f"{_ACCEPTED}=true"
            observer.record(table, accepted_dir, state.notes.get("watermark"))
            table.commit(
                accepted_dir,
                base_version.extended(deduped.drop(_ACCEPTED).schema, batch),
            )
        # Commit the state last, so a retry after any earlier failure starts from the same state.
        metadata = {"watermark": next_watermark}
        state_table.commit(
            state_staging_dir, state.replaced(seen_ids.schema, batch, metadata)
        )

    run_available_now(events, table, write_batch)


def _read_seen_ids(staging_dir: Location, since: Column) -> DataFrame:
    """Read the staged IDs of all rejected rows, and of accepted rows from the date of `since`."""
    reader = staging_dir.spark.read.schema(
        f"event_id string, event_time timestamp, {DAY} date"
    )
    partition_paths = [
        partition.path for partition in staging_dir.children(f"{_ACCEPTED}=*")
    ]
    staged = reader.option("basePath", staging_dir.path).parquet(*partition_paths)
    return staged.filter(col(DAY).isNull() | (col(DAY) >= to_date(since))).select(
        *_ID_COLUMNS
    )
