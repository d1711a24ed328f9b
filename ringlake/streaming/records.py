"""Per-run audit records: input files, watermark and validation pass/fail counts.

Each record is a small file committed together with the run's data, so the two stay consistent.
"""

import json
import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    from_json,
    lit,
    regexp_replace,
    timestamp_micros,
)

from ringlake.operators.joins import skew_join
from ringlake.scratch import materialize
from ringlake.streaming.runs import MAIN_STREAM, run_available_now
from ringlake.tables.location import Location
from ringlake.tables.table import Batch, Table

INPUT_FILE = "_input_file"

_RUN_RECORD_FILE = "_run.json"
_RUN_RECORD_SCHEMA = "run_no int, watermark long, passed_rows long, failed_rows long, files array<string>"
_RUN_SUMMARY_FORMAT = "%(dataset)s, run %(run_no)d: %(passed_rows)d rows passed and %(failed_rows)d failed"

_log = logging.getLogger(__name__)


def with_input_file(raw_df: DataFrame, name: str) -> DataFrame:
    """Add each row's input file path, relative to the raw table's root."""
    relative_path = regexp_replace(
        "_metadata.file_path", rf"^.*/{name}(\.parquet)?(/|$)", ""
    )
    return raw_df.withColumn(INPUT_FILE, relative_path)


class BatchObserver:
    """Collects metrics on a batch's `rows` as they are written, without an extra scan.

    A batch that only creates an empty table does not count as a run and has no metrics or record.
    """

    def __init__(
        self, rows: DataFrame, batch: Batch, is_valid: Column, *extra_metrics: Column
    ):
        self._run_no = batch.number + 1 if batch.stream == MAIN_STREAM else None
        self._seen = Observation()
        flagged = rows.withColumn("_valid", is_valid)
        metrics = [
            count_if("_valid").alias("passed_rows"),
            count_if(~col("_valid")).alias("failed_rows"),
            collect_set(INPUT_FILE).alias("files"),
            *extra_metrics,
        ]
        observed = flagged.observe(self._seen, *metrics) if self._run_no else flagged
        self.rows = observed.drop("_valid", INPUT_FILE)

    @property
    def figures(self) -> dict[str, Any]:
        """The observed metrics, available once the rows have been written."""
        return self._seen.get if self._run_no else {}

    def record(
        self, table: Table, staging_dir: Location, watermark: int | None = None
    ) -> None:
        """Write the run record, including its starting watermark, to the staging directory."""
        if self._run_no:
            record = self.figures | {"run_no": self._run_no, "watermark": watermark}
            (staging_dir / _RUN_RECORD_FILE).write_text(json.dumps(record))
            _log.info(_RUN_SUMMARY_FORMAT, record | {"dataset": table.location.name})


def append_valid(
    stream: DataFrame,
    table: Table,
    is_valid: Column,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a stream's new valid rows exactly once, writing an audit record for each run."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        base_version = table.latest()
        if not base_version.holds(batch):
            observer = BatchObserver(batch_df, batch, is_valid)
            valid_df = transform(observer.rows.filter(is_valid))
            staging_dir = table.write_draft(valid_df)
            observer.record(table, staging_dir)
            table.commit(staging_dir, base_version.extended(valid_df.schema, batch))

    run_available_now(stream, table, write_batch)


def read_run_records(table: Table) -> DataFrame:
    """Return one row for each run that processed new input for the table."""
    files = (
        table.folder(index + 1) / _RUN_RECORD_FILE
        for index in range(table.latest().number)
    )
    records = [json.loads(file.read_text()) for file in files if file.exists()]
    records_array = from_json(
        lit(json.dumps(records)), f"array<struct<{_RUN_RECORD_SCHEMA}>>"
    )
    return table.spark.tvf.inline(records_array).withColumn(
        "watermark", timestamp_micros("watermark")
    )


def with_run(raw_df: DataFrame, name: str, table: Table) -> DataFrame:
    """Add the `run_no` and `watermark` of the table's run that processed each raw row, if any."""
    file_runs = read_run_records(table).select(
        "run_no", "watermark", explode("files").alias(INPUT_FILE)
    )
    return skew_join(
        with_input_file(raw_df, name), materialize(file_runs), INPUT_FILE
    ).drop(INPUT_FILE)
