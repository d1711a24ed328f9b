"""Scratch storage in the shared directory configured by `spark.checkpoint.dir`."""

import tempfile
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ringlake.session import is_local
from ringlake.tables.location import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_app_scratch_dirs: dict[str, str] = {}
_scratch_dir_lock = Lock()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path that all executors can access until the application ends."""
    with _scratch_dir_lock:
        base_dir = _get_checkpoint_dir(spark)
        if base_dir not in _app_scratch_dirs:
            _app_scratch_dirs[base_dir] = (
                Location(spark, base_dir).temporary_child("ringlake-").path
            )
        return f"{_app_scratch_dirs[base_dir]}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write to scratch Parquet and read it back to truncate lineage and survive executor loss."""
    path = new_scratch_dir(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ringlake-"))
    return sc.getCheckpointDir()
