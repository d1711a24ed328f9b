"""Best-fit decreasing bin packing of token pieces into sequences, without further splitting.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Pieces are
hash-partitioned into pools, so each pool has the corpus's length distribution and packs about as
tightly as the full corpus would. Spark sorts each pool, and a task streams through it keeping only
the open sequences in memory.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ringlake.llm.dealing import Deal
from ringlake.llm.texts import estimate_row_bytes
from ringlake.llm.tokens import tokenize_into_pieces
from ringlake.llm.workers import prepare_workers

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_SEQUENCE_BITS = 32


class BestFitPacker:
    """Packs fixed-capacity sequences, using a segment tree to look them up by free space."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self.leaves = 1 << capacity.bit_length()
        self.has_room = [False] * (2 * self.leaves)
        self.with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fitting sequence, or a new one, and return (sequence id, offset)."""
        if not 0 <= length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self.capacity}"
            )
        free_space = self._least_room(length)
        if free_space is None:
            sequence_id = self.opened
            free_space = self.capacity
            self.opened += 1
        else:
            sequence_id = self.with_room[free_space].pop()
            self._update(free_space)
        self.with_room[free_space - length].append(sequence_id)
        self._update(free_space - length)
        return sequence_id, self.capacity - free_space

    def _least_room(self, length: int) -> int | None:
        node = self.leaves + length
        while not self.has_room[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.has_room[2 * node] else 2 * node + 1
        return node - self.leaves

    def _update(self, free_space: int) -> None:
        node = self.leaves + free_space
        is_available = bool(self.with_room[free_space])
        while node and self.has_room[node] != is_available:
            self.has_room[node] = is_available
            node, is_available = node // 2, is_available or self.has_room[node ^ 1]


def pack_documents(
    docs: DataFrame,
    capacity: int = 4096,
    end_id: int = 1,
    tokenizer_file: str | None = None,
    with_ids: bool = True,
    pool_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Tokenize documents with `tokenize_into_pieces` and pack the result with `pack_pieces`.

    `ids_crc32` is the checksum of a piece's `ids`, which are shuffled only if `with_ids` is set.
    Each pool receives about `pool_bytes` of text, regardless of duplicate ids or rows. The default
    fills thousands of sequences per pool.

    A null text produces only the end token, a null id stays null, and duplicate rows are packed
    separately. Other columns are ignored. Empty input gives empty output.
    """
    texts = docs.select("doc_id", "text")
    partitioning = Deal.of(
        texts, xxhash64("doc_id", "text"), estimate_row_bytes(), pool_bytes // 4
    )
    pieces = tokenize_into_pieces(
        partitioning.rows,
        capacity,
        end_id,
        tokenizer_file,
        ("doc_id", partitioning.key),
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    piece_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    token_cols = ["ids"] if with_ids else []
    packed = pack_pieces(
        pieces.select(partitioning.key, *piece_cols, *token_cols),
        partitioning.parts(pool_bytes),
        capacity,
        (partitioning.key, "piece"),
    )
    return packed.select(*piece_cols, *_PLACEMENT_COLUMNS, *token_cols)


def pack_pieces(
    pieces: DataFrame,
    pools: int,
    capacity: int = 4096,
    keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` and an `offset` that is contiguous from 0.

    Each of the `pools` runs as one task and leaves about half a sequence unfilled. Ties on length
    are broken by `keys`, so the result does not depend on partitioning.

    Duplicate rows are packed separately. A null length counts as 0; a negative length or one above
    `capacity` raises an error. Other columns are passed through, except that existing
    `sequence_id` and `offset` columns are replaced.
    """
    prepare_workers(pieces.sparkSession)
    pooled = pieces.drop(*_PLACEMENT_COLUMNS).select(
        struct("*").alias("row"),
        pmod(xxhash64(*keys), lit(pools)).cast("int").alias("pool"),
        coalesce("length", lit(0)).alias("size"),
    )
    ordered = pooled.repartitionById(pools, "pool").sortWithinPartitions(
        "pool", desc("size"), *(col("row")[key] for key in keys)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool, packer = None, None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            pools_and_sizes = zip(batch["pool"].to_pylist(), batch["size"].to_pylist())
            for row, (pool, size) in enumerate(pools_and_sizes):
                if pool != current_pool:
                    current_pool = pool
                    packer = BestFitPacker(capacity)
                sequence_id, offset = packer.place(size)
                placements[:, row] = pool << _SEQUENCE_BITS | sequence_id, offset
            yield pa.record_batch(
                [batch["row"], *placements], names=["row", *_PLACEMENT_COLUMNS]
            )

    output_template = pooled.select(
        "row", *(lit(0).cast("long").alias(name) for name in _PLACEMENT_COLUMNS)
    )
    return ordered.mapInArrow(pack_partition, output_template.schema).select(
        "row.*", *_PLACEMENT_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed token pieces into one row per sequence, with `length`, `ids` and `pieces`.

    `pieces` gives the boundaries that attention should not cross.
    """
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        expr("sort_array(collect_list(struct(offset, length, doc_id, piece)))").alias(
            "pieces"
        ),
    )
