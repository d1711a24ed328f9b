"""Streaming writes to tables using the `availableNow` trigger."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from ringlake.session import configure_stream_writes
from ringlake.sources.files import empty_scan
from ringlake.tables.table import Batch, Table

# How far an event may lag behind the maximum event time before it counts as late.
WATERMARK_DELAY = timedelta(minutes=10)
# Default stream name for tables written by a single stream.
MAIN_STREAM = "main"

_log = logging.getLogger(__name__)


def run_available_now(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, Batch], None],
    name: str = MAIN_STREAM,
) -> None:
    """Process all available data in the stream with `write_batch`, then stop.

    The data arrives as one batch unless the source is rate-limited. The checkpoint is stored in the
    table directory under `name`, so several streams can write to one table. After a failure Spark
    replays the batch, and table writes detect the replay by its `Batch`. The table is created even
    if the stream has no input files yet.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        configure_stream_writes(batch_df.sparkSession)
        write_batch(batch_df, Batch(name, batch_id))

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (table.location / "_progress" / name).path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        write_batch(empty_scan(table.spark, stream.schema), Batch("creation", 0))
    if _log.isEnabledFor(logging.INFO):
        for progress in query.recentProgress:
            _log.info("%s read %d rows", table.location.name, progress.numInputRows)


def append_stream(stream: DataFrame, table: Table, name: str = MAIN_STREAM) -> None:
    """Append the new rows of a stream exactly once."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.latest().holds(batch):
            # Stateful operators save their state only if the replayed batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, batch)

    run_available_now(stream, table, write_batch, name)


def count_runs(table: Table) -> int:
    """Return the number of runs that processed new input for the table."""
    return table.latest().batches.get(MAIN_STREAM, -1) + 1
