"""Handing texts to Python tasks as UTF-8 bytes, in batches of a bounded size."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ringlake.llm.arrays import find_runs, runs_from_mask
from ringlake.llm.expressions import with_struct_fields
from ringlake.llm.workers import prepare_workers

BATCH_BYTES = 2**20
SPANS_TYPE = "array<struct<start: long, end: long>>"

_ROW_OVERHEAD_BYTES = 16


class Texts(NamedTuple):
    """Texts in one byte array: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Texts":
        """View an Arrow column of binary values without nulls."""
        whole = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        if not len(whole):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        wide = whole.cast(pa.large_binary())
        _, offsets, data = wide.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )


def encode_utf8(column: str) -> Column:
    """The bytes of a text column; null is the empty text."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def estimate_row_bytes() -> Column:
    """The room that a row takes with its `text`, which is some even if that is empty."""
    return zeroifnull(octet_length("text")) + _ROW_OVERHEAD_BYTES


def estimate_num_partitions(docs: DataFrame, part_bytes: int) -> int:
    """How many parts it takes to hold all rows with their `text`, at about `part_bytes` each."""
    total = docs.select(F.sum(estimate_row_bytes())).first()[0] or 0
    return max(1, -(-total // part_bytes))


def split_into_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Consecutive slices that exceed `batch_bytes` by one text at most. No text is cut."""
    starts, counts = find_runs(Texts.of(texts).offsets[:-1] // batch_bytes)
    return (texts.slice(start, count) for start, count in zip(starts, counts))


def annotate(
    rows: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns of `schema`, which `compute` returns for a batch of texts. Nothing shuffles.

    Only the text travels to Python. Columns that have the name of a new one are replaced.
    """
    prepare_workers(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    kind = to_arrow_type(fields)

    def annotate_texts(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], kind)]
        for batch in split_into_batches(texts, batch_bytes):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(compute(batch), kind)
            ]
            parts.append(pa.StructArray.from_arrays(columns, fields=list(kind)))
        return pa.concat_arrays(parts)

    return with_struct_fields(
        rows, arrow_udf(annotate_texts, fields)(encode_utf8(column))
    )


def mask_to_spans(marked: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """For each item between `offsets`: its maximal runs of marked positions, counted within it."""
    opens = np.ones(len(marked) + 1, bool)
    opens[1:-1] = marked[1:] != marked[:-1]
    opens[offsets] = True
    starts, lengths = runs_from_mask(opens[:-1])
    starts, lengths = starts[marked[starts]], lengths[marked[starts]]
    bounds = np.searchsorted(starts, offsets)
    within = starts - offsets[:-1].repeat(np.diff(bounds))
    spans = pa.StructArray.from_arrays([within, within + lengths], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)
