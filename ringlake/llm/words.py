"""Split batches of texts into words and hash them to 64 bits, ignoring ASCII case."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ringlake.llm.arrays import (
    extend_hash,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
)
from ringlake.llm.texts import Texts

# Lookup tables of word bytes: all but ASCII whitespace, or only letters, digits and non-ASCII.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


def find_word_spans(
    data: np.ndarray, bounds: np.ndarray, word_bytes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run of word bytes, split at the text `bounds`."""
    in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts


class Words(NamedTuple):
    """A ragged array of per-word values, where text `i` has `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        """Split texts into words using the `word_bytes` lookup table, and hash each word."""
        data, bounds = Texts.of(texts)
        starts, lengths = find_word_spans(data, bounds, word_bytes)
        lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
        return cls(
            hash_spans(lowercased, starts, lengths), np.searchsorted(starts, bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def padded(
        self, pad_value: int, before: int = 0, after: np.ndarray | int = 0
    ) -> "Words":
        """Pad each text with `before` leading and `after` trailing copies of `pad_value`."""
        offsets = lengths_to_offsets(self.counts + before + after)
        values = np.full(offsets[-1], pad_value, np.uint64)
        values[concat_ranges(offsets[:-1] + before, self.counts)] = self.values
        return Words(values, offsets)

    def starts(self, width: int) -> np.ndarray:
        """Return the start position of every `width`-word shingle that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def shingles(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Hash the `width`-word shingle at each start position."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            hashes = extend_hash(hashes, self.values[offset:][starts])
        return hashes
