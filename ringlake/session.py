"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STREAMING = "org.apache.spark.sql.execution.streaming"

# A refresh runs dozens of short streaming queries. These settings let them share the codegen cache
# instead of recompiling. They only take effect at session startup.
_START_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_DEFAULTS = {
    # Split join partitions skewed by a hot key, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}
_STREAM_WRITE_SETTINGS = {
    # The default INT96 encoding has no min/max statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Payloads are mostly read whole, and variant shredding doubles the write cost.
    "spark.sql.variant.inferShreddingSchema": "false",
    # Let tasks that write to only a few partitions skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # This rule would drop the observed metrics of a batch whose rows are all late or invalid.
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    ),
}
_CLUSTER_DEFAULTS = {
    # Window state for a large backlog does not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
}
_LOCAL_DEFAULTS = {
    # On a local disk the default manager spawns several processes per checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # The local file system already writes checksums; a second set adds threads per partition.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    # Launching a job costs more than listing a few hundred local directories on the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # Use all cores when a small batch writes to many date partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the library's startup settings."""
    return SparkSession.builder.config(map=_START_SETTINGS)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply defaults for unset config keys.

    Every entry point calls this, because dates, months and timestamps without an offset are UTC.
    """
    if is_local(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        defaults = _DEFAULTS | _LOCAL_DEFAULTS | {"spark.sql.shuffle.partitions": cores}
    else:
        defaults = _DEFAULTS | _CLUSTER_DEFAULTS
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def configure_stream_writes(stream_session: SparkSession) -> None:
    """Apply write settings to a stream's own session, leaving the caller's session unchanged."""
    for key, value in _STREAM_WRITE_SETTINGS.items():
        stream_session.conf.set(key, value)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    A failure is raised only after all steps have finished, so no writes are left running.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [pool.submit(inherit_job_group(step)) for step in steps]
    return [future.result() for future in futures]
