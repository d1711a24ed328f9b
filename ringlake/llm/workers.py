"""Prepare a session for Python workers by shipping the library and limiting Arrow batch size."""

import io
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from ringlake.scratch import new_scratch_dir
from ringlake.tables.location import Location

# A worker holds several copies of a batch and of its result, which can be larger than the batch.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_SIZE = "8MB"

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library, and set a small Arrow batch size unless one is already configured."""
    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_SIZE)


def _ship_library(spark: SparkSession) -> None:
    """Send the source files to the executors, once per application.

    Skipped when running from an archive, which `--py-files` has already distributed.
    """
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(file.relative_to(_PACKAGE_DIR.parent)), file.read_bytes()
                )
        target = Location(spark, f"{new_scratch_dir(spark)}.zip")
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.path)
        _shipped_contexts.add(spark.sparkContext)
