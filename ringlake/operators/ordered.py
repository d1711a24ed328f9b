"""Skew-aware window functions for keys that may be too large for a single task.

A standard window sends all rows of a key to one task. `SkewAwareWindow` splits hot keys into
slices of consecutive rows and evaluates the window per slice. Values from other slices are carried
over through a summary with one row per slice. The result does not depend on the slice boundaries,
so they are chosen by sampling. Without hot keys, the plan is a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    from_json,
    get,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ringlake.operators.frames import cached, stack
from ringlake.operators.sizing import estimated_bytes

SLICE_ROWS_SETTING = "spark.ringlake.sliceRows"
DEFAULT_SLICE_ROWS = 25_000
# A key is hot if it fills this many slices. Below that, the extra stages cost more than they save.
HOT_KEY_MIN_SLICES = 8
# Caps the data collected and broadcast. From half this many boundaries on, slices grow instead.
MAX_CUTS = 32_768

_SAMPLES_PER_SLICE = 8
# Low estimate of on-disk row size. Sampling is skipped if the input is too small for a hot key.
_ROW_BYTES = 20
_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated per slice and merged across slices.

    `over_window` evaluates it within a slice, `of_slice` aggregates a slice from its values and
    their positions, and `combine` merges a row's local result with the other slices' carry-over.
    """

    value: Column
    over_window: Callable[[Column, WindowSpec], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    forwards: bool = False


def previous(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value among the preceding rows."""
    return SlicedWindowFunction(
        value,
        over_window=_last_preceding_value,
        of_slice=lambda v, position: max_by(v, when(v.isNotNull(), position)),
        combine=coalesce,
    )


def next_value(value: Column) -> SlicedWindowFunction:
    """Return the next row's value. `value` must be non-null; wrap nullable values in a struct."""
    return SlicedWindowFunction(
        value,
        over_window=lambda v, window: lead(v).over(window),
        of_slice=min_by,
        combine=coalesce,
        forwards=True,
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Return the maximum over the preceding rows."""
    return SlicedWindowFunction(
        value,
        over_window=lambda v, window: F.max(v).over(_preceding_frame(window)),
        of_slice=lambda v, _: F.max(v),
        combine=greatest,
    )


def sum_before(value: Column) -> SlicedWindowFunction:
    """Return the sum over the preceding rows, or 0 if there are none."""
    return SlicedWindowFunction(
        value,
        over_window=lambda v, window: coalesce(
            F.sum(v).over(_preceding_frame(window)), lit(0)
        ),
        of_slice=lambda v, _: F.sum(v),
        combine=lambda local, carryover: local + coalesce(carryover, lit(0)),
    )


class SkewAwareWindow:
    """A window partitioned by `keys` and sorted by `order` that slices the hot keys of `rows`.

    Keys must be non-null, and `order` must be unique within each key. Rows are sampled by a hash
    of `sample_by`, which defaults to all key and order columns. If `rows` was deduplicated by an
    ID, passing that ID lets Catalyst push the sample filter below that shuffle. Hot-key rows are
    read more than once, so materialize the input first if it comes from a join.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample_by: Sequence[str] = (),
    ):
        self.keys, self.order = tuple(keys), tuple(order)
        self._cut_type = rows.select(*keys, *order).schema
        self._cuts, self._busy_keys = self._plan_cuts(
            rows, sample_by or (*keys, *order)
        )

    def annotate(self, rows: DataFrame, **funcs: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function.

        The result may include a helper column that lets later calls reuse the partitioning.
        Select the required columns after the last call.
        """
        if not self._cuts:
            return self._within(rows, self.keys, funcs)
        if _SLICE not in rows.columns:
            rows = rows.withColumn(
                _SLICE, when(self._is_busy, self._slice()).otherwise(0)
            )
        slice_key = [*self.keys, _SLICE]
        carryover_df = broadcast(self._from_other_slices(rows, funcs))
        merged_cols = {
            name: func.combine(col(name), col("_carried")[name])
            for name, func in funcs.items()
        }
        local_df = self._within(rows, slice_key, funcs)
        return (
            local_df.join(carryover_df, slice_key, "left")
            .withColumns(merged_cols)
            .drop("_carried")
        )

    def _within(
        self,
        rows: DataFrame,
        partition_cols: Sequence[str],
        funcs: dict[str, SlicedWindowFunction],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return rows.withColumns(
            {name: func.over_window(func.value, window) for name, func in funcs.items()}
        )

    def _from_other_slices(
        self, rows: DataFrame, funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Return one row of carry-over values per hot-key slice, at most 2 * `MAX_CUTS` rows.

        Only rows with a non-null value are read, so an as-of join can skip its larger side. The
        boundaries act as placeholder rows for slices with no values.
        """
        values = rows.filter(self._is_busy).select(
            *self.keys,
            _SLICE,
            struct(*self.order).alias("_position"),
            *(func.value.alias(name) for name, func in funcs.items()),
        )
        has_value = reduce(or_, (col(name).isNotNull() for name in funcs))
        placeholders = rows.sparkSession.tvf.posexplode(self._sorted_cuts).select(
            *(col("col")[key].alias(key) for key in self.keys),
            (col("pos") + 1).alias(_SLICE),
        )
        position = col("_position")
        aggs = [
            func.of_slice(col(name), position).alias(name)
            for name, func in funcs.items()
        ]
        summaries = (
            stack([values.filter(has_value), placeholders])
            .groupBy(*self.keys, _SLICE)
            .agg(*aggs)
        )

        def compute_carryover(name: str, func: SlicedWindowFunction) -> Column:
            window = Window.partitionBy(*self.keys)
            if func.forwards:
                return _last_preceding_value(
                    col(name), window.orderBy(desc(_SLICE))
                ).alias(name)
            return func.over_window(col(name), window.orderBy(_SLICE)).alias(name)

        carryover = struct(
            *(compute_carryover(name, func) for name, func in funcs.items())
        )
        return summaries.select(*self.keys, _SLICE, carryover.alias("_carried"))

    def _plan_cuts(
        self, rows: DataFrame, sample_by: Sequence[str]
    ) -> tuple[list[str], set[int]]:
        """Return the boundary rows that start new slices, as JSON, and the hot-key hashes."""
        slice_rows = int(
            rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        if estimated_bytes(rows) <= HOT_KEY_MIN_SLICES * slice_rows * _ROW_BYTES:
            return [], set()
        step = min(_SAMPLES_PER_SLICE, slice_rows)
        sample_rate = step / slice_rows
        normalized_hash = shiftrightunsigned(xxhash64(*sample_by), 1) / float(2**63)
        hashed_df = rows.select(*self.keys, *self.order, normalized_hash.alias("_draw"))
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        with cached(hashed_df.filter(col("_draw") <= sample_rate)) as sample:
            key_counts = sample.groupBy(*self.keys).agg(count("*").alias("_drawn"))
            hot_keys = key_counts.filter(col("_drawn") >= HOT_KEY_MIN_SLICES * step)
            (hot_sample_size,) = hot_keys.agg(F.sum("_drawn")).first()
            if not hot_sample_size:
                return [], set()
            boundaries = (
                sample.filter(
                    col("_draw")
                    <= sample_rate * (MAX_CUTS / 2) * step / hot_sample_size
                )
                .join(hot_keys, list(self.keys), "left_semi")
                .withColumn("_number", row_number)
                .filter(col("_number") % step == 0)
                .select(to_json(struct(*self.keys, *self.order)), xxhash64(*self.keys))
                .take(MAX_CUTS)
            )
        return [boundary for boundary, _ in boundaries], {
            key_hash for _, key_hash in boundaries
        }

    @cached_property
    def _is_busy(self) -> Column:
        return xxhash64(*self.keys).isin(sorted(self._busy_keys))

    @cached_property
    def _sorted_cuts(self) -> Column:
        boundaries_json = lit(f"[{','.join(self._cuts)}]")
        return sort_array(from_json(boundaries_json, ArrayType(self._cut_type)))

    def _slice(self) -> Column:
        """Count the boundaries at or before the row, using binary search on a literal array."""
        sort_key = struct(*self.keys, *self.order)
        strides = [2**power for power in reversed(range(len(self._cuts).bit_length()))]

        def advance(offset: Column, stride: Column) -> Column:
            boundary = get(self._sorted_cuts, offset + stride - 1)
            return offset + when(boundary <= sort_key, stride).otherwise(0)

        return aggregate(lit(strides), lit(0), advance)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_preceding_value(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(_preceding_frame(window))
