"""Tests for atomic table commits, idempotent batch writes and single-writer concurrency control."""

import re
import time
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, udf

from ringlake import scratch
from ringlake.scratch import CHECKPOINT_DIR_SETTING, materialize
from ringlake.tables.lease import RunInProgressError, lease
from ringlake.tables.location import Location
from ringlake.tables.merge import BUCKET_BYTES_SETTING, merge, read_rows_for_keys
from ringlake.tables.table import Batch, ConcurrentWriteError, Table
from tests.compare import get_physical_plan, values


@pytest.fixture
def table(cramped, tmp_path) -> Table:
    return Table(
        Location(cramped, str(tmp_path / "table")), {"description": "Numbers."}
    )


def insert_if_absent(table: Table, source_df, batch: Batch | None = None) -> None:
    def combine(existing_df):
        return (
            source_df
            if existing_df is None
            else existing_df.union(source_df).distinct()
        )

    merge(table, "id", source_df, combine, batch)


def test_append_skips_replayed_batches(spark, table):
    for batch in (
        Batch("a", 0),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
        Batch("a", 0),
    ):
        table.append(spark.range(1), batch)
    assert table.read().count() == 3
    assert table.latest().notes == {"description": "Numbers."}


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert values(snapshot_df) == [0, 1]
    assert values(table.read()) == [10, 11]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(0, 80, numPartitions=8).filter("assert_true(id < 79) IS NULL")
        )
    assert values(table.read()) == [0, 1]


def test_task_retries_do_not_duplicate_rows(spark, table):
    @udf("boolean", useArrow=False)
    def fail_on_first_attempt(row_id: int) -> bool:
        if row_id % 5_000 == 4_999 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")
        return True

    table.append(
        spark.range(0, 10_000, numPartitions=2).filter(fail_on_first_attempt("id"))
    )
    assert values(table.read()) == list(range(10_000))


def test_commit_from_stale_version_raises_concurrent_write_error(spark, table):
    df, base_version = spark.range(5), table.latest()
    draft = table.write_draft(df)
    table.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        table.commit(draft, base_version.extended(df.schema, None))
    assert values(table.read()) == [0]


def test_read_stream_rejects_missing_or_rewritten_table(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read_stream()
    table.append(spark.range(1))
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="rewritten"):
        table.read_stream()


def test_merge_rewrites_only_affected_buckets(cramped, table):
    insert_if_absent(table, cramped.range(10_000))
    insert_if_absent(table, cramped.range(10_000))
    previous_version = table.latest()
    insert_if_absent(table, cramped.range(10_000, 10_001), Batch("main", 0))
    insert_if_absent(table, cramped.range(20_000, 20_001), Batch("main", 0))

    rewritten_buckets = (
        table.latest().buckets.items() - previous_version.buckets.items()
    )
    assert len(previous_version.buckets) > 4
    assert len(rewritten_buckets) == 1
    assert values(table.read()) == list(range(10_001))
    assert values(read_rows_for_keys(table, "id", cramped.range(9_999, 10_009))) == [
        9_999,
        10_000,
    ]


def test_small_merge_does_not_shuffle_unaffected_rows(
    session_with, tmp_path, monkeypatch
):
    spark = session_with({BUCKET_BYTES_SETTING: 3_000})
    physical_plans = []
    table = Table(Location(spark, str(tmp_path / "table")))
    insert_if_absent(table, spark.range(10_000))
    insert_if_absent(table, spark.range(10_000))

    def write_draft_spy(df, folders):
        physical_plans.append(get_physical_plan(df))
        return Table.write_draft(table, df, folders)

    monkeypatch.setattr(table, "write_draft", write_draft_spy)
    merge(table, "id", spark.range(200), lambda _: spark.range(100))
    assert len(re.findall(r"^\(\d+\) Exchange", physical_plans[0], re.MULTILINE)) == 1
    assert values(table.read()) == [*range(100), *range(200, 10_000)]


def test_bucket_count_grows_with_table_size(cramped, table):
    for end in (10, 5_000, 5_001):
        insert_if_absent(table, cramped.range(end))
    assert len(table.latest().buckets) > 1
    assert values(table.read()) == list(range(5_001))


def test_unused_folders_lists_superseded_versions_and_uncommitted_drafts(spark, table):
    table.append(spark.range(1))
    table.replace(spark.range(1))
    table.append(spark.range(1))
    uncommitted_draft = table.write_draft(spark.range(1))
    state_table = table.side_table("state")
    state_table.replace(spark.range(1))
    state_table.replace(spark.range(1))

    unused_paths = [folder.path for folder in table.unused_folders()]
    assert unused_paths == [
        table.folder(1).path,
        uncommitted_draft.path,
        state_table.folder(1).path,
    ]


def test_lease_is_exclusive_until_released(spark, tmp_path):
    lease_dir = Location(spark, str(tmp_path))
    with lease(lease_dir, expiry=1):
        time.sleep(1.5)
        with pytest.raises(RunInProgressError), lease(lease_dir, expiry=1):
            pass
    with lease(lease_dir):
        pass


def test_restart_waits_for_stale_lease_to_expire(spark, tmp_path):
    lease_dir = Location(spark, str(tmp_path))
    holder_file = lease_dir / "run-0000000001" / "holder"
    holder_file.write_text("killed")
    with lease(lease_dir, expiry=1):
        assert time.time() - holder_file.modified_at() >= 1


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(checkpoint_dir.removeprefix("file:")).name in file for file in files
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        scratch.new_scratch_dir(spark)
