"""Derive current state, history, change feeds and timelines from an out-of-order CDC log."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc_nulls_last,
    greatest,
    inline,
    struct,
    when,
)

from ringlake.operators.ordered import SkewAwareWindow, next_value, max_before, previous
from ringlake.operators.ranking import first_per_key

OP = "op"
UPSERT, DELETE = "U", "D"


@dataclass(frozen=True)
class ChangeLog:
    """A CDC log of full-row upserts (`op` U) and deletes (`op` D).

    The change with the highest `sequence` takes precedence, with ties broken by the highest `ties`
    values (nulls lowest). Results are unaffected by arrival order or duplicate rows.
    """

    key: str
    columns: tuple[str, ...]
    ties: tuple[str, ...]
    sequence: str = "sequence"

    def winners(self, changes: DataFrame, *extra_keys: str) -> DataFrame:
        """Deduplicate to the latest change per key and any `extra_keys`, including deletes."""
        precedence = [desc_nulls_last(name) for name in (self.sequence, *self.ties)]
        output_cols = dict.fromkeys((*self.columns, OP, *extra_keys))
        return first_per_key(
            changes.select(*output_cols), [self.key, *extra_keys], precedence
        )

    def current(self, changes: DataFrame) -> DataFrame:
        """Return the current state of every non-deleted key (SCD Type 1)."""
        return self.winners(changes).filter(col(OP) != DELETE).select(*self.columns)

    def history(self, changes: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
        """Return one row per version of `tracked_cols` (SCD Type 2).

        A version is valid from `start_sequence` to `end_sequence`, which is null while it is open.
        Changes to untracked columns update the version in place, so it holds their latest values.
        """
        deduped = self.winners(changes, self.sequence)
        window = SkewAwareWindow(deduped, [self.key], [self.sequence])
        sequence = col(self.sequence)
        state = when(col(OP) != DELETE, struct(*tracked_cols))
        change = struct(sequence.alias("sequence"), state.alias("state"))
        deduped = window.annotate(
            deduped, _before=previous(change), _after=next_value(change)
        )

        version_start = when(~state.eqNullSafe(col("_before.state")), sequence)
        is_last_in_version = ~state.eqNullSafe(col("_after.state"))
        return (
            window.annotate(deduped, _started=previous(version_start))
            .filter(state.isNotNull() & is_last_in_version)
            .select(
                *self.columns,
                coalesce(version_start, "_started").alias("start_sequence"),
                col("_after.sequence").alias("end_sequence"),
            )
        )

    def change_feed(self, changes: DataFrame) -> DataFrame:
        """Build a change data feed with the before and after row images of each change.

        `change_type` is insert, update_preimage, update_postimage or delete, and `commit_version`
        is the sequence of the change that produced the row.
        """
        deduped = self.winners(changes, self.sequence)
        window = SkewAwareWindow(deduped, [self.key], [self.sequence])
        postimage = when(col(OP) != DELETE, struct(*self.columns))
        preimage = col("_before.image")

        def build_entry(
            image: Column, counterpart: Column, update_type: str, unpaired_type: str
        ) -> Column:
            change_type = when(counterpart.isNotNull(), update_type).otherwise(
                unpaired_type
            )
            return struct(image.alias("image"), change_type.alias("change_type"))

        entries = array(
            build_entry(preimage, postimage, "update_preimage", "delete"),
            build_entry(postimage, preimage, "update_postimage", "insert"),
        )
        images = (
            window.annotate(deduped, _before=previous(struct(postimage.alias("image"))))
            .select(col(self.sequence).alias("commit_version"), inline(entries))
            .filter(col("image").isNotNull())
        )
        return images.select("image.*", "change_type", "commit_version")

    def timeline(
        self, changes: DataFrame, effective_time: Column, attributes: Sequence[str]
    ) -> DataFrame:
        """Build an effective-dated timeline of each key's `attributes`, dropping no-op changes.

        At any time, the highest-precedence change already in effect applies, so a backdated change
        overrides all lower sequences from its `effective_time` onwards. Each row has the key,
        `since`, `until` (null for the last row), and the structs `state` and `state_before` (null
        when the key does not exist).
        """
        deduped = self.winners(changes.withColumn("since", effective_time), "since")
        window = SkewAwareWindow(deduped, [self.key], ["since"])
        state = when(col(OP) != DELETE, struct(*attributes))
        ranked_state = struct(self.sequence, *self.ties, state.alias("state"))
        transitions = (
            window.annotate(deduped, _before=max_before(ranked_state))
            .withColumn("state_before", col("_before.state"))
            .withColumn("state", greatest("_before", ranked_state)["state"])
            .filter(~col("state").eqNullSafe(col("state_before")))
        )
        return window.annotate(transitions, until=next_value(col("since"))).select(
            self.key, "since", "until", "state", "state_before"
        )
