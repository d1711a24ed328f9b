"""Upsert into a table by key, rewriting only the hash buckets affected by the updates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from ringlake.operators.joins import skew_join
from ringlake.operators.sizing import is_broadcastable, estimated_bytes
from ringlake.scratch import materialize
from ringlake.tables.table import Batch, Table, Version

BUCKET_BYTES_SETTING = "spark.ringlake.bucketBytes"
DEFAULT_BUCKET_BYTES = 128 * 2**20
# Caps the bucket IDs collected to the driver. Past this limit, buckets hold multiple files.
MAX_BUCKETS = 16_384

_BUCKET = "bucket"
# A shuffle-free merge adds a file to each bucket, so compact once every this many versions.
_COMPACT_EVERY = 16


def merge(
    table: Table,
    key: str,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame | None], DataFrame],
    batch: Batch | None = None,
) -> None:
    """Atomically replace the rows for the keys in `updates_df` with the output of `merge_fn`.

    `merge_fn` receives the existing rows for those keys, or None for a new table. Unmatched rows
    in the affected buckets are copied over, without a shuffle if the keys can be broadcast. The
    table is rebucketed when its average bucket size exceeds the target.
    """
    base = table.latest()
    if base.holds(batch):
        return
    num_buckets = _bucket_count(table, base, updates_df)

    def assign_buckets(df: DataFrame, rebalance: bool) -> DataFrame:
        result_df = df.withColumn(_BUCKET, _bucket_of(key, num_buckets))
        return (
            result_df.hint("rebalance", _BUCKET)
            if rebalance and num_buckets > 1
            else result_df
        )

    if base.number:
        keys_df = materialize(updates_df.select(key).distinct())
        rebucket = num_buckets != base.notes.get("bucket_count")
        affected = (
            (base.buckets or {}) if rebucket else _affected_buckets(base, key, keys_df)
        )
        existing_df = _scan(table, base, affected)
        merged_df = merge_fn(skew_join(existing_df, keys_df, key, "semi"))
        shuffle = (
            rebucket
            or base.number % _COMPACT_EVERY == 0
            or not is_broadcastable(keys_df)
        )
        unmatched_df = assign_buckets(
            skew_join(existing_df, keys_df, key, "anti"), rebalance=shuffle
        )
        bucketed_df = assign_buckets(merged_df, rebalance=True).unionByName(
            unmatched_df
        )
    else:
        affected, merged_df = {}, merge_fn(None)
        bucketed_df = assign_buckets(merged_df, rebalance=True)
    if num_buckets > 1:
        bucketed_df = bucketed_df.sortWithinPartitions(_BUCKET, key)
    staging_dir = table.write_draft(bucketed_df, [_BUCKET])
    unchanged = {
        name: number
        for name, number in (base.buckets or {}).items()
        if name not in affected
    }
    written = {
        folder.name: base.number + 1 for folder in staging_dir.children(f"{_BUCKET}=*")
    }
    table.commit(
        staging_dir,
        base.replaced(
            merged_df.schema, batch, {"bucket_count": num_buckets}, unchanged | written
        ),
    )


def read_rows_for_keys(table: Table, key: str, keys_df: DataFrame) -> DataFrame | None:
    """Return a merged table's rows for the given keys, including tombstones; None if it is new."""
    version = table.latest()
    if not version.number:
        return None
    existing_df = _scan(table, version, _affected_buckets(version, key, keys_df))
    return existing_df.join(keys_df.select(key).distinct(), key, "left_semi")


def _bucket_count(table: Table, base: Version, updates_df: DataFrame) -> int:
    target_bytes = int(
        table.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
    )
    table_bytes = estimated_bytes(table.read(base) if base.number else updates_df)
    num_buckets = base.notes.get("bucket_count", 1)
    while num_buckets * target_bytes < table_bytes and num_buckets < MAX_BUCKETS:
        num_buckets *= 2
    return num_buckets


def _bucket_of(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))


def _affected_buckets(version: Version, key: str, keys_df: DataFrame) -> dict[str, int]:
    num_buckets = version.notes["bucket_count"]
    if num_buckets == 1:
        return version.buckets
    bucket_rows = keys_df.select(_bucket_of(key, num_buckets)).distinct().collect()
    bucket_names = {f"{_BUCKET}={bucket}" for (bucket,) in bucket_rows}
    return {
        name: number for name, number in version.buckets.items() if name in bucket_names
    }


def _scan(table: Table, version: Version, buckets: dict[str, int]) -> DataFrame:
    return table.scan(
        version, (table.folder(number) / name for name, number in buckets.items())
    )
