"""Shared NumPy helpers for hashing, run-length encoding and ragged arrays."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def extend_hash(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more value. The empty sequence hashes to 0."""
    return mix64((values + 1) * GOLDEN_GAMMA + hashes)


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition hashes into `num_shards` equal-width shards."""
    return ((hashes >> 32) * num_shards >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.arange(len(lengths)).repeat(lengths)


def runs_from_mask(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run, given a boolean mask of run starts."""
    bounds = np.concatenate((is_run_start, [True])).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        differs = column[1:] != column[:-1]
        is_run_start[1:] |= differs.any(axis=1) if column.ndim == 2 else differs
    return runs_from_mask(is_run_start)


def find(sorted_keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the queries found in `sorted_keys`, and their first positions there."""
    positions = np.searchsorted(sorted_keys, queries)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    found = in_bounds[sorted_keys[positions[in_bounds]] == queries[in_bounds]]
    return found, positions[found]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any half-open span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas, out=deltas)[:-1] > 0


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each byte offset as a little-endian uint64."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of a byte array. Spans must be non-empty."""
    chunk_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    chunks = uint64_windows(data)[starts.repeat(chunk_counts) + 8 * chunk_indices]
    chunks[offsets[1:] - 1] &= _LOW_BYTE_MASKS[lengths - 8 * (chunk_counts - 1)]
    chunks += (chunk_indices.view(np.uint64) + 1) * GOLDEN_GAMMA
    return mix64(
        np.add.reduceat(mix64(chunks), offsets[:-1]) + lengths.astype(np.uint64)
    )


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` bytes."""
    num_windows = len(data) - width + 1
    chunks = uint64_windows(data) & _LOW_BYTE_MASKS[min(width, 8)]
    hashes = np.zeros(num_windows, np.uint64)
    for offset in (*range(0, width - 8, 8), max(width - 8, 0)):
        hashes ^= hashes >> 29
        hashes += chunks[offset : offset + num_windows]
        hashes *= GOLDEN_GAMMA
    return hashes
