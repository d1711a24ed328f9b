"""Exact substring deduplication with suffix arrays: remove passages found in an earlier document.

A suffix array over the whole corpus would not fit on one machine. Instead, each sliding window of
the minimum length is keyed by an anchor (its minimizer): the minimum hash of its substrings of a
shorter length. Equal windows have equal anchors, so a small suffix array per anchor finds every
duplicate. Consecutive windows with the same anchor are shuffled as one record, called a piece.

1. Each block (partition) of documents emits its anchors to find those that occur more than once.
2. Pieces with those anchors are shuffled by anchor to shards, where suffix arrays group equal windows.
3. Windows found in an earlier document are reported back to their blocks and removed.

Hashes are used only for partitioning; windows are compared byte for byte.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ringlake.llm.arrays import (
    spans_to_mask,
    find,
    hash_spans,
    hash_windows,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    hash_to_shard,
)
from ringlake.llm.dealing import Deal
from ringlake.llm.parcels import PARCEL_SCHEMA, Records, ShuffleRouter, select_records
from ringlake.llm.suffix_array import build_suffix_arrays
from ringlake.llm.texts import (
    SPANS_TYPE,
    Texts,
    annotate,
    estimate_row_bytes,
    mask_to_spans,
    encode_utf8,
)

_PIECE_WINDOWS = 27
_CROWDED_PIECE_WINDOWS = 3
# Piece variants are identified by one hash byte. An anchor with this many is a hot key ("crowded").
_CROWDED_VARIANTS = 64
_HASH_BATCH_SIZE = 2**15
_SORT_BATCH_SIZE = 2**18
_SENTINEL_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, `removed` (maximal byte spans) and `kept`,
    which is binary because a removal may split a character. Matches are found on the original
    text, may overlap and never cross documents. `block_bytes` only affects per-task memory.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Other columns are ignored, and empty input produces empty output.

    To limit skew, a block shuffles a passage for only one of its documents, however frequent it
    is. If an anchor occurs in many different contexts, its windows are re-keyed on nearly their
    full length, spreading them across all shards. Heavily duplicated rows are spread across all blocks.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(col("doc_id").cast("long"), encode_utf8("text")).toDF(
        "doc_id", "text"
    )
    distribution = Deal.of(
        texts, xxhash64("doc_id", "text"), estimate_row_bytes(), block_bytes // 4
    )
    search = _DuplicateWindowSearch(min_bytes, distribution.parts(block_bytes))
    block_id = pmod(distribution.key, lit(search.parts))
    blocks = distribution.rows.select("doc_id", "text", block_id.alias("address"))
    # The texts are shuffled once and read three times, and Spark's own codec compresses prose poorly.
    blocks = annotate(blocks, "text", _compress_texts, "text binary")

    def report_anchors(block: pa.Table) -> pa.Table:
        return search.report_anchors(block)

    anchors = search.anchors.by_address(blocks).applyInArrow(
        report_anchors, PARCEL_SCHEMA
    )
    shared_anchors = search.anchors.deliver(anchors, search.find_shared)
    pieces = search.shared.deliver_to(blocks, shared_anchors, search.cut)
    duplicates = search.pieces.deliver(pieces, search.find_repeats)
    return search.repeats.deliver_to(blocks, duplicates, search.remove, _RESULT_SCHEMA)


def _compress_texts(texts: pa.Array) -> list[list[bytes]]:
    return [list(map(zstandard.ZstdCompressor(level=1).compress, texts.to_pylist()))]


class _Block(NamedTuple):
    """A block's documents in deterministic order, so byte offsets are stable across passes."""

    number: int
    doc_ids: pa.ChunkedArray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> "_Block":
        sorted_docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        block_id = docs["address"][0].as_py() if len(docs) else 0
        texts = map(
            zstandard.ZstdDecompressor().decompress, sorted_docs["text"].to_pylist()
        )
        return cls(
            block_id,
            sorted_docs["doc_id"],
            *Texts.of(pa.array(texts, pa.large_binary())),
        )


@dataclass(frozen=True)
class _DuplicateWindowSearch:
    """The stages of a search for duplicate `width`-byte windows across `parts` blocks and shards."""

    width: int
    parts: int

    @property
    def piece_bytes(self) -> int:
        return self.width + _PIECE_WINDOWS - 1

    @property
    def anchors(self) -> ShuffleRouter:
        return ShuffleRouter({"mark": "u8", "again": "?", "block": "i8"}, self.parts)

    @property
    def shared(self) -> ShuffleRouter:
        return ShuffleRouter({"anchor": "u8", "crowded": "?"}, self.parts)

    @property
    def pieces(self) -> ShuffleRouter:
        location_fields = {
            "doc_id": "i8",
            "block": "i8",
            "start": "i8",
            "windows": "i8",
        }
        content_fields = {
            "anchor": "u4",
            "copy": "?",
            "content": ("u1", (self.piece_bytes,)),
        }
        return ShuffleRouter(location_fields | content_fields, self.parts)

    @property
    def repeats(self) -> ShuffleRouter:
        return ShuffleRouter({"start": "i8", "window_bits": "u4"}, self.parts)

    def report_anchors(self, docs: pa.Table) -> pa.Table:
        """Emit one record per distinct (anchor, piece variant) in a block."""
        block = _Block.of(docs)
        pieces = self._pieces_of(block.data, block.offsets, _PIECE_WINDOWS)
        fingerprints = np.sort(
            pieces["anchor"] << 8 | self._hashes(block.data, pieces) & 255
        )
        run_starts, counts = find_runs(fingerprints)
        block_ids = np.full(len(run_starts), block.number)
        report = {
            "mark": fingerprints[run_starts],
            "again": counts > 1,
            "block": block_ids,
        }
        return self.anchors.pack(report, hash_to_shard(report["mark"], self.parts))

    def find_shared(self, _shard: int, reports: Records) -> pa.Table:
        """Route anchors that occur more than once back to their blocks, flagging hot keys."""
        reports = select_records(reports, np.argsort(reports["mark"]))
        anchors = reports["mark"] >> 8
        _, counts = find_runs(anchors)
        _, variant_counts = find_runs(anchors[find_runs(reports["mark"])[0]])
        results = {
            "anchor": anchors,
            "crowded": (variant_counts >= _CROWDED_VARIANTS).repeat(counts),
        }
        is_shared = (counts > 1).repeat(counts) | reports["again"]
        return self.shared.pack(
            select_records(results, is_shared), reports["block"][is_shared]
        )

    def cut(self, docs: pa.Table, shared_anchors: Records) -> pa.Table:
        """Extract a block's pieces with shared anchors and route them to their anchors' shards."""
        block = _Block.of(docs)
        pieces = self._shared_pieces(block, shared_anchors)
        doc_indices = np.searchsorted(block.offsets, pieces["start"], "right") - 1
        pieces["doc_id"] = block.doc_ids.fill_null(_SENTINEL_ID).to_numpy()[doc_indices]
        pieces["block"] = np.full(len(doc_indices), block.number)
        padded = np.concatenate((block.data, np.zeros(self.piece_bytes, np.uint8)))
        pieces["content"] = sliding_window_view(padded, self.piece_bytes)[
            pieces["start"]
        ]
        pieces["content"] *= (
            np.arange(self.piece_bytes) < self._lengths(pieces)[:, None]
        )

        # Duplicates within this block are already resolved, so send only their location, to any shard.
        distinct, inverse_indices = self._distinct(pieces)
        is_duplicate = pieces["copy"] = (
            pieces["doc_id"] > distinct["doc_id"][inverse_indices]
        )
        shards = hash_to_shard(mix64(pieces["anchor"]), self.parts)
        shards[is_duplicate] = pieces["start"][is_duplicate] % self.parts
        pieces["anchor"] = pieces["anchor"].astype(np.uint32)
        pieces["content"][is_duplicate] = pieces["anchor"][is_duplicate] = 0
        return self.pieces.pack(pieces, shards)

    def find_repeats(self, _shard: int, pieces: Records) -> pa.Table:
        """Send the blocks a bitmask per piece, marking the windows found in an earlier document."""
        bitmasks = ((1 << pieces["windows"]) - 1).astype(np.uint32)
        unresolved = np.flatnonzero(~pieces["copy"])
        distinct, inverse_indices = self._distinct(select_records(pieces, unresolved))
        is_earliest = (
            pieces["doc_id"][unresolved] == distinct["doc_id"][inverse_indices]
        )
        bitmasks[unresolved[is_earliest]] = self._repeated_windows(distinct)[
            inverse_indices[is_earliest]
        ]
        results = select_records(
            {"start": pieces["start"], "window_bits": bitmasks}, bitmasks > 0
        )
        return self.repeats.pack(results, pieces["block"][bitmasks > 0])

    def remove(self, docs: pa.Table, duplicates: Records) -> pa.Table:
        """Remove the duplicate windows from a block's documents."""
        block = _Block.of(docs)
        bit_indices = np.unpackbits(
            duplicates["window_bits"].view(np.uint8), bitorder="little"
        ).nonzero()[0]
        starts = duplicates["start"][bit_indices >> 5] + (bit_indices & 31)
        removal_mask = spans_to_mask(starts, starts + self.width, len(block.data))
        deduplicated_texts = [
            block.data[start:end][~removal_mask[start:end]].tobytes()
            for start, end in zip(block.offsets, block.offsets[1:])
        ]
        columns = {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "removed": mask_to_spans(removal_mask, block.offsets),
            "kept": pa.array(deduplicated_texts, pa.binary()),
        }
        return pa.table(columns)

    def _pieces_of(
        self, data: np.ndarray, offsets: np.ndarray, max_windows: int
    ) -> Records:
        """Group consecutive windows with the same anchor into pieces of at most `max_windows`."""
        change_points, anchors = _minimizers(data, self.width, max_windows)
        start_limits = np.maximum(offsets[1:] - self.width + 1, offsets[:-1])
        boundaries = np.sort(
            np.concatenate((change_points, offsets, start_limits)), kind="stable"
        )
        starts = boundaries[:-1][np.diff(boundaries) > 0]
        ends = boundaries[1:][np.diff(boundaries) > 0]
        within_text = (
            starts < start_limits[np.searchsorted(offsets, starts, "right") - 1]
        )
        starts = starts[within_text]
        ends = ends[within_text]
        anchors = (
            mix64(anchors[np.searchsorted(change_points, starts, "right") - 1]) >> 8
        )
        piece_counts = -((starts - ends) // max_windows)
        starts = (
            starts.repeat(piece_counts) + concat_ranges(0, piece_counts) * max_windows
        )
        window_counts = np.minimum(ends.repeat(piece_counts) - starts, max_windows)
        return {
            "anchor": anchors.repeat(piece_counts),
            "start": starts,
            "windows": window_counts,
        }

    def _shared_pieces(self, block: _Block, shared_anchors: Records) -> Records:
        shared_anchors = select_records(
            shared_anchors, np.argsort(shared_anchors["anchor"])
        )
        pieces = self._pieces_of(block.data, block.offsets, _PIECE_WINDOWS)
        piece_indices, anchor_indices = find(shared_anchors["anchor"], pieces["anchor"])
        is_hot = shared_anchors["crowded"][anchor_indices]
        regular_pieces = select_records(pieces, piece_indices[~is_hot])
        hot_pieces = select_records(pieces, piece_indices[is_hot])
        lengths = self._lengths(hot_pieces)
        positions = concat_ranges(hot_pieces["start"], lengths)
        split_pieces = self._pieces_of(
            block.data[positions], lengths_to_offsets(lengths), _CROWDED_PIECE_WINDOWS
        )
        split_pieces["start"] = positions[split_pieces["start"]]
        return {
            name: np.concatenate((regular_pieces[name], split_pieces[name]))
            for name in regular_pieces
        }

    def _distinct(self, pieces: Records) -> tuple[Records, np.ndarray]:
        """Return distinct pieces in anchor order, each with its minimum `doc_id`, and inverse indices."""
        content_spans = pieces | {
            "start": np.arange(len(pieces["start"])) * self.piece_bytes
        }
        order = np.lexsort(
            (self._hashes(pieces["content"].ravel(), content_spans), pieces["anchor"])
        )
        run_starts, counts = find_runs(
            pieces["windows"][order], pieces["content"][order]
        )
        distinct = select_records(pieces, order[run_starts])
        distinct["doc_id"] = np.minimum.reduceat(pieces["doc_id"][order], run_starts)
        inverse_indices = np.empty(len(order), np.int64)
        inverse_indices[order] = segment_ids(counts)
        return distinct, inverse_indices

    def _repeated_windows(self, pieces: Records) -> np.ndarray:
        """Return bitmasks of windows found in earlier documents, for distinct pieces in anchor order."""
        bitmasks = np.zeros(len(pieces["anchor"]), np.uint32)
        run_starts, counts = find_runs(pieces["anchor"])
        run_starts = run_starts[counts > 1]
        counts = counts[counts > 1]
        # Texts that are suffix-sorted in the same batch should have similar lengths.
        size_order = np.argsort(counts)
        batch_starts, _ = find_runs(
            np.cumsum(counts[size_order]) * self.piece_bytes // _SORT_BATCH_SIZE
        )
        for batch in np.split(size_order, batch_starts)[1:]:
            piece_indices = concat_ranges(run_starts[batch], counts[batch])
            bitmasks[piece_indices] = self._scan_suffixes(
                select_records(pieces, piece_indices), lengths_to_offsets(counts[batch])
            )
        return bitmasks

    def _scan_suffixes(self, pieces: Records, anchor_bounds: np.ndarray) -> np.ndarray:
        """Find duplicate windows with a suffix array per anchor, where equal windows are adjacent."""
        lengths = self._lengths(pieces)
        data = pieces["content"][np.arange(self.piece_bytes) < lengths[:, None]]
        piece_indices = segment_ids(lengths)
        window_indices = concat_ranges(0, lengths)
        suffixes = build_suffix_arrays(data, lengths_to_offsets(lengths)[anchor_bounds])
        suffixes = suffixes[
            (window_indices < pieces["windows"][piece_indices])[suffixes]
        ]
        run_starts, counts = find_runs(sliding_window_view(data, self.width)[suffixes])
        doc_ids = pieces["doc_id"][piece_indices[suffixes]]
        duplicate_starts = suffixes[
            doc_ids > np.minimum.reduceat(doc_ids, run_starts).repeat(counts)
        ]
        return np.bincount(
            piece_indices[duplicate_starts],
            1 << window_indices[duplicate_starts],
            len(lengths),
        )

    def _lengths(self, pieces: Records) -> np.ndarray:
        return pieces["windows"] + self.width - 1

    def _hashes(self, data: np.ndarray, pieces: Records) -> np.ndarray:
        n_batches = 1 + len(pieces["start"]) // _HASH_BATCH_SIZE
        span_batches = np.array_split(
            np.stack([pieces["start"], self._lengths(pieces)]), n_batches, axis=1
        )
        return np.concatenate(
            [hash_spans(data, starts, lengths) for starts, lengths in span_batches]
        )


def _minimizers(
    data: np.ndarray, width: int, max_substrings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer changes, and its value at each.

    A window's minimizer is the minimum hash over up to `max_substrings` of its substrings.
    """
    substring_length = max(width - max_substrings + 1, min(width, 8))
    change_points = [np.zeros(0, np.int64)]
    values = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - width + 1, _HASH_BATCH_SIZE):
        min_hashes = hash_windows(
            data[start : start + _HASH_BATCH_SIZE + width - 1], substring_length
        )
        n_covered = 1
        while step := min(n_covered, width - substring_length + 1 - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        run_starts, _ = find_runs(min_hashes)
        change_points.append(run_starts + start)
        values.append(min_hashes[run_starts])
    anchors = np.concatenate(values)
    run_starts, _ = find_runs(anchors)
    return np.concatenate(change_points)[run_starts], anchors[run_starts]
