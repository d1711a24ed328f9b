"""CDC merges into current-state (SCD Type 1) and history (SCD Type 2) tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ringlake.operators.cdc import DELETE, OP, UPSERT, ChangeLog
from ringlake.operators.joins import skew_join
from ringlake.scratch import materialize
from ringlake.tables.merge import merge
from ringlake.tables.table import TOMBSTONE, Batch, Table

_REBUILD_FROM = "_restart"


def apply_changes(
    log: ChangeLog, existing: DataFrame | None, changes: DataFrame
) -> DataFrame:
    """Apply changes to the existing rows and return the latest state of each key.

    Deleted keys are kept as tombstones so that an older, late-arriving change cannot reinsert them.
    """
    candidates = changes.select(*log.columns, OP)
    if existing is not None:
        op = when(col(TOMBSTONE), DELETE).otherwise(UPSERT).alias(OP)
        candidates = candidates.union(existing.select(*log.columns, op))
    return log.winners(candidates).select(
        *log.columns, (col(OP) == DELETE).alias(TOMBSTONE)
    )


def merge_current(
    table: Table, log: ChangeLog, changes: DataFrame, batch: Batch | None = None
) -> None:
    """Apply upserts and deletes to a current-state table. The merge is idempotent."""
    merge(
        table,
        log.key,
        changes,
        lambda existing: apply_changes(log, existing, changes),
        batch,
    )


def merge_history(
    table: Table,
    log: ChangeLog,
    tracked_columns: Sequence[str],
    changes: DataFrame,
    all_changes: DataFrame,
    batch: Batch | None = None,
) -> None:
    """Merge new `changes` into a history table. `all_changes` must include them.

    A late-arriving change can split a version, and the values for its first part exist only in the
    change log. Each changed key is therefore rebuilt from the log, starting at the last version
    that begins before its earliest new change. Earlier versions and all other keys are unchanged.
    """

    def rebuild_history(existing: DataFrame | None) -> DataFrame:
        if existing is None:
            return log.history(changes, tracked_columns)
        rebuild_points = materialize(_find_rebuild_points(log, existing, changes))
        start = col(_REBUILD_FROM)
        unchanged = skew_join(existing, rebuild_points, log.key).filter(
            col("start_sequence") < start
        )
        candidates = all_changes.filter(
            _data_skipping_filter(log, rebuild_points)
        ).select(*log.columns, OP)
        affected = skew_join(candidates, rebuild_points, log.key, "inner")
        rebuilt = log.history(
            materialize(affected.filter(col(log.sequence) >= start)), tracked_columns
        )
        return rebuilt.unionByName(unchanged.drop(_REBUILD_FROM))

    merge(table, log.key, changes, rebuild_history, batch)


def _data_skipping_filter(log: ChangeLog, rebuild_points: DataFrame) -> Column:
    """Build a filter with literal bounds to enable data skipping on a change log sorted by key."""
    min_key, max_key, min_seq = rebuild_points.agg(
        F.min(log.key), F.max(log.key), F.min(_REBUILD_FROM)
    ).first()
    key = col(log.key)
    sequence = col(log.sequence)
    return key.between(lit(min_key), lit(max_key)) & (sequence >= lit(min_seq))


def _find_rebuild_points(
    log: ChangeLog, versions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the sequence number from which to rebuild each changed key's history."""
    earliest_changes = changes.groupBy(log.key).agg(
        F.min(log.sequence).alias(_REBUILD_FROM)
    )
    prior_starts = (
        skew_join(versions, earliest_changes, log.key, "inner")
        .filter(col("start_sequence") < col(_REBUILD_FROM))
        .groupBy(log.key)
        .agg(F.max("start_sequence").alias(_REBUILD_FROM))
    )
    return (
        earliest_changes.union(prior_starts)
        .groupBy(log.key)
        .agg(F.min(_REBUILD_FROM).alias(_REBUILD_FROM))
    )
