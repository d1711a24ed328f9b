"""The probability Jaccard index of weighted shingles, and ProbMinHash signatures to estimate it.

Based on Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions" (ICDM 2018), and Ertl, "ProbMinHash" (TKDE 2020). If no shingle repeats within a
text, the similarity is the standard Jaccard index.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ringlake.llm.arrays import (
    GOLDEN_GAMMA,
    extend_hash,
    mix64,
    lengths_to_offsets,
    segment_ids,
    find_runs,
    hash_to_shard,
)
from ringlake.llm.words import NOT_SPACE, Words

_ARRIVAL_BATCH_SIZE = 2**19


class ShingleBag(NamedTuple):
    """The sorted, distinct shingle hashes of a text and their counts."""

    shingles: np.ndarray
    weights: np.ndarray


class Bags(NamedTuple):
    """Shingle bags for a batch of texts. Text `i` spans `offsets[i]` to `offsets[i + 1]`."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Bags":
        """Build bags of `width`-word shingles. A shorter or empty text becomes a single shingle."""
        words = Words.of(texts, NOT_SPACE)
        words = words.padded(0, after=np.maximum(width - words.counts, 0))
        hashes = words.shingles(words.starts(width), width)
        counts = words.counts - width + 1
        bounds = lengths_to_offsets(counts)
        for start, end in zip(bounds, bounds[1:]):
            hashes[start:end].sort()
        run_starts, weights = find_runs(hashes, segment_ids(counts))
        return cls(hashes[run_starts], weights, np.searchsorted(run_starts, bounds))

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return segment_ids(np.diff(self.offsets))

    def bag(self, text_id: int) -> ShingleBag:
        """Return the shingle bag of the text at index `text_id`."""
        span = slice(self.offsets[text_id], self.offsets[text_id + 1])
        return ShingleBag(self.shingles[span], self.weights[span])

    def shares(self) -> np.ndarray:
        """Return each shingle's weight as a fraction of its text's total weight."""
        return (
            self.weights / np.add.reduceat(self.weights, self.offsets[:-1])[self.texts]
        )

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest per text. Equal bags have equal digests."""
        entry_hashes = extend_hash(self.shingles, self.weights.view(np.uint64))
        halves = [
            np.add.reduceat(half, self.offsets[:-1])
            for half in (entry_hashes, mix64(entry_hashes))
        ]
        return np.stack(halves, axis=1)


def compute_signatures(bags: Bags, num_registers: int) -> np.ndarray:
    """Compute a signature of `num_registers` sampled shingles for each text.

    Two texts match in a register with probability equal to their similarity.

    Each shingle is a Poisson process with its weight as the rate. Each arrival is assigned to a
    random register, which keeps the earliest one. A shingle is dropped once its arrival time passes
    the latest time in its text's registers, which for most happens after the first arrival.
    """
    # A register packs a float32 time above half of the shingle hash, so one minimum updates both.
    registers = np.full((len(bags.offsets) - 1, num_registers), np.iinfo(np.uint64).max)
    shingles = bags.shingles[:, None]
    weights = bags.weights[:, None]
    text_ids = bags.texts
    elapsed, num_drawn = np.zeros(shingles.shape), 0
    while len(text_ids):
        count = max(1, min(num_drawn // 2, _ARRIVAL_BATCH_SIZE // len(text_ids)))
        random_bits = mix64(
            shingles
            + GOLDEN_GAMMA
            * np.arange(num_drawn + 1, num_drawn + count + 1, dtype=np.uint64)
        )
        wait_times = -np.log(((random_bits >> 32) + 0.5) / 2**32)
        wait_times[:, :1] += elapsed
        elapsed = np.cumsum(wait_times, axis=1)
        time_bits = (
            (elapsed / weights).astype(np.float32).view(np.uint32).astype(np.uint64)
        )
        arrivals = time_bits << 32 | shingles & 0xFFFFFFFF
        register_ids = text_ids[:, None] * num_registers + hash_to_shard(
            random_bits << 32, num_registers
        )
        np.minimum.at(registers.ravel(), register_ids.ravel(), arrivals.ravel())
        active = np.flatnonzero(arrivals[:, -1] < registers.max(axis=1)[text_ids])
        shingles = shingles[active]
        weights = weights[active]
        text_ids = text_ids[active]
        elapsed = elapsed[active, -1:]
        num_drawn = num_drawn + count
    return registers & 0xFFFFFFFF


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each text's signature."""
    hashes = np.arange(num_bands, dtype=np.uint64)
    for start in range(0, signatures.shape[1], num_bands):
        hashes = extend_hash(hashes, signatures[:, start : start + num_bands])
    return hashes


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Compute the exact probability Jaccard index of two bags.

    This is the sum over shared shingles i of 1 / (sum over j of max(x_j / x_i, y_j / y_i)).
    """
    _, left_indices, right_indices = np.intersect1d(
        left.shingles, right.shingles, assume_unique=True, return_indices=True
    )
    # Sorted by x / y, the maximum is the right term up to `i` and the left term after it.
    order = np.argsort(left.weights[left_indices] / right.weights[right_indices])
    x = left.weights[left_indices[order]]
    y = right.weights[right_indices[order]]
    left_sums = left.weights.sum() - x.cumsum()
    right_sums = right.weights.sum() - y.sum() + y.cumsum()
    return float((1 / (left_sums / x + right_sums / y)).sum())
