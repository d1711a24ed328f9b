"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles. A document span that differs from it in
at most `k` words is missing at most `k` times the shingle width of those shingles. With shingles
sorted by ascending corpus frequency, any match must therefore contain one from a short prefix.
Only prefix shingles are joined with the documents' shingles. Candidates are then pruned by length
and position, and the rest are verified.

The benchmark is split into blocks of bounded size. Each block is broadcast for a map-side join
with all documents, so the corpus is never shuffled and frequent shingles cannot cause skew.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from ringlake.llm.arrays import (
    spans_to_mask,
    find,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from ringlake.llm.expressions import (
    let,
    total_span_length,
    temp_column_name,
    with_struct_fields,
)
from ringlake.llm.texts import (
    SPANS_TYPE,
    annotate,
    split_into_batches,
    estimate_num_partitions,
    mask_to_spans,
    encode_utf8,
)
from ringlake.llm.words import ALPHANUMERIC, Words
from ringlake.llm.workers import prepare_workers
from ringlake.scratch import materialize

_SHINGLE_WORDS = 3
_VERIFY_BATCH_SIZE = 2**20
_PREFILTER_BITS = 22
_FINDINGS_SCHEMA = f"n_words long, hit_spans {SPANS_TYPE}, item_ids array<string>"


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = 10,
    max_changed_words: int = 0,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Annotate each row of `docs` with the word spans that match a window of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters. They are ASCII-lowercased and
    compared by 64-bit hash. A window is `window_words` consecutive words of an item, or the whole
    item if it is shorter or `window_words` is None. A window matches a document span of the same
    length if at most `max_changed_words` words differ, and fewer than half do.

    Adds the columns `n_words`, `hit_spans` (maximal spans, in word offsets), `n_hit`, `item_ids`
    (sorted distinct strings) and `contaminated`, replacing existing columns with those names.

    Null text is treated as empty in both inputs, and an empty benchmark matches nothing. Items may
    be duplicated or share an id. Items with a null id still match but are omitted from `item_ids`.
    Each row is evaluated independently.
    """
    if max_changed_words < 0 or (window_words is not None and window_words < 1):
        raise ValueError("A window needs a word, and changes cannot be negative")
    prepare_workers(docs.sparkSession)
    items = benchmark.select(col("item_id").cast("string"), encode_utf8("text")).toDF(
        "id", "text"
    )
    num_blocks = estimate_num_partitions(benchmark, block_bytes)

    def search_block(df: DataFrame, block: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("id", "text"), lit(num_blocks)) == block
        ).distinct()
        index = _Index.of(block_items.toArrow(), window_words, max_changed_words)
        prefixes = _broadcast(
            docs, index.prefixes(_count_shingles(docs, index.shingles))
        )
        return annotate(df, "text", partial(_search, prefixes), _FINDINGS_SCHEMA)

    result = search_block(docs, 0)
    for block in range(1, num_blocks):
        previous_col = temp_column_name()
        accumulated = materialize(
            result.withColumn(previous_col, struct("hit_spans", "item_ids"))
        )
        annotated = search_block(accumulated, block)
        result = with_struct_fields(
            annotated, _merge_findings(annotated[previous_col])
        ).drop(previous_col)
    n_hit = total_span_length("hit_spans")
    return result.withColumns({"n_hit": n_hit, "contaminated": n_hit > 0})


class _Shingles(NamedTuple):
    """Sorted distinct shingle hashes, with a bitmap prefilter to skip the search on most misses."""

    keys: np.ndarray
    sieve: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, hashes: np.ndarray, widths: list[int]) -> "_Shingles":
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[hashes >> (64 - _PREFILTER_BITS)] = True
        return cls(np.unique(hashes), prefilter, widths)

    def occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and key indices of the matching shingles for each width."""
        for width in self.widths:
            starts = words.starts(width)
            hashes = words.shingles(starts, width)
            candidates = np.flatnonzero(self.sieve[hashes >> (64 - _PREFILTER_BITS)])
            found, key_indices = find(self.keys, hashes[candidates])
            yield starts[candidates[found]], key_indices


class _Index(NamedTuple):
    """Inverted index from shingles to the distinct windows of a block of benchmark items.

    `windows` holds (start in `words`, length, allowed changes). `holders` holds (window, item)
    pairs sorted by window. `postings` holds (shingle, window, offset in window), keyed by shingle.
    """

    item_ids: list[str | None]
    words: np.ndarray
    windows: np.ndarray
    holders: np.ndarray
    shingles: _Shingles
    postings: np.ndarray

    @classmethod
    def of(
        cls, items: pa.Table, window_words: int | None, max_changed: int
    ) -> "_Index":
        words = Words.of(items["text"], ALPHANUMERIC)
        lengths = np.minimum(words.counts, window_words or words.counts)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        lengths = lengths.repeat(counts)
        _, first_indices, window = np.unique(
            _hashes(words, starts, lengths), return_index=True, return_inverse=True
        )
        window_items = np.array([window, segment_ids(counts)], np.int32)[
            :, np.argsort(window)
        ]
        starts = starts[first_indices]
        lengths = lengths[first_indices]
        max_changes = np.minimum(max_changed, (lengths - 1) // 2)

        widths = _shingle_widths(lengths, max_changes)
        window = segment_ids(lengths - widths + 1)
        offset = concat_ranges(0, lengths - widths + 1)
        hashes = _hashes(words, starts[window] + offset, widths[window])
        shingles = _Shingles.of(hashes, np.unique(widths).tolist())
        postings = np.array(
            [np.searchsorted(shingles.keys, hashes), window, offset], np.int32
        )
        windows = np.array([starts, lengths, max_changes], np.int32)
        return cls(
            items["id"].to_pylist(),
            words.values,
            windows,
            window_items,
            shingles,
            postings,
        )

    def prefixes(self, frequencies: np.ndarray) -> "_Index":
        """Keep each window's rarest shingles: one more than its allowed changes can invalidate."""
        _, lengths, max_changes = self.windows
        by_frequency = self.postings[
            :, np.lexsort((frequencies[self.postings[0]], self.postings[1]))
        ]
        prefix_lengths = max_changes * _shingle_widths(lengths, max_changes) + 1
        postings = by_frequency[
            :, concat_ranges(find_runs(by_frequency[1])[0], prefix_lengths)
        ]
        hashes = self.shingles.keys[postings[0]]
        shingles = _Shingles.of(hashes, self.shingles.widths)
        postings[0] = np.searchsorted(shingles.keys, hashes)
        return self._replace(
            shingles=shingles, postings=postings[:, np.argsort(postings[0])]
        )

    def matches(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text index, start and window of all verified matches, in bounded batches."""
        starts, lengths, max_changes = self.windows
        for positions, shingle in self.shingles.occurrences(words):
            for candidate, posting in _join_in_batches(
                shingle, self.postings[0], lengths.max()
            ):
                _, window, offset = self.postings[:, posting]
                text_idx = (
                    np.searchsorted(words.offsets, positions[candidate], "right") - 1
                )
                start = positions[candidate] - offset
                in_bounds = (start >= words.offsets[text_idx]) & (
                    start + lengths[window] <= words.offsets[text_idx + 1]
                )
                text_idx = text_idx[in_bounds]
                start = start[in_bounds]
                window = window[in_bounds]
                size = lengths[window]
                expected = self.words[concat_ranges(starts[window], size)]
                differs = words.values[concat_ranges(start, size)] != expected
                is_match = (
                    np.add.reduceat(differs, lengths_to_offsets(size)[:-1])
                    <= max_changes[window]
                )
                yield text_idx[is_match], start[is_match], window[is_match]


def _search(prefixes: Broadcast, texts: pa.Array) -> list:
    index = prefixes.value
    words = Words.of(texts, ALPHANUMERIC)
    hit_mask = np.zeros(len(words.values), bool)
    item_ids = [set() for _ in range(len(texts))]
    for text_idx, start, window in index.matches(words):
        hit_mask |= spans_to_mask(
            start, start + index.windows[1][window], len(hit_mask)
        )
        text_idx, window = np.unique([text_idx, window], axis=1)
        for match, pair_idx in _join_in_batches(window, index.holders[0], 1):
            for row, item in np.unique(
                [text_idx[match], index.holders[1][pair_idx]], axis=1
            ).T.tolist():
                item_ids[row].add(index.item_ids[item])
    return [
        words.counts,
        mask_to_spans(hit_mask, words.offsets),
        [sorted(ids - {None}) for ids in item_ids],
    ]


def _count_shingles(docs: DataFrame, shingles: _Shingles) -> np.ndarray:
    """Count the occurrences of each of a block's shingles across all documents."""
    shingles_bc = _broadcast(docs, shingles)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shingles_bc.value.keys), np.int64)
        for texts in (
            texts for batch in batches for texts in split_into_batches(batch[0])
        ):
            for _, key_indices in shingles_bc.value.occurrences(
                Words.of(texts, ALPHANUMERIC)
            ):
                np.add.at(counts, key_indices, 1)
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(encode_utf8("text")).mapInArrow(
        count_partition, "shingle long, count long"
    )
    totals = partial_counts.groupBy("shingle").sum("count").toArrow()
    frequencies = np.zeros(len(shingles.keys), np.int64)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies


def _join_in_batches(
    probe_keys: np.ndarray, sorted_keys: np.ndarray, values_per_pair: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of an equi-join, in batches sized according to `values_per_pair`."""
    first_indices = np.searchsorted(sorted_keys, probe_keys)
    counts = np.searchsorted(sorted_keys, probe_keys, "right") - first_indices
    batch_starts, _ = find_runs(
        np.cumsum(counts) * values_per_pair // _VERIFY_BATCH_SIZE
    )
    for batch in np.split(np.arange(len(probe_keys)), batch_starts)[1:]:
        yield batch.repeat(counts[batch]), concat_ranges(
            first_indices[batch], counts[batch]
        )


def _shingle_widths(lengths: np.ndarray, max_changes: np.ndarray) -> np.ndarray:
    """Choose widths that leave at least one shingle per window intact, whichever words change."""
    return np.minimum(_SHINGLE_WORDS, lengths // (max_changes + 1))


def _hashes(words: Words, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    for width in np.unique(widths):
        hashes[widths == width] = words.shingles(starts[widths == width], width)
    return hashes


def _broadcast(docs: DataFrame, value: object) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(value)


def _merge_findings(previous: Column) -> Column:
    """Merge the row's hit spans and item ids with those from previous blocks."""
    spans = concat("hit_spans", previous["hit_spans"])

    def merge_spans(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: ~(get(starts, i + 1) <= end).eqNullSafe(True)
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    def merge_with_ends(starts: Column) -> Column:
        return let(sort_array(spans["end"]), lambda ends: merge_spans(starts, ends))

    return struct(
        let(sort_array(spans["start"]), merge_with_ends).alias("hit_spans"),
        sort_array(array_union("item_ids", previous["item_ids"])).alias("item_ids"),
    )
