"""Non-recursive suffix array construction that groups suffixes by Lyndon prefix.

Based on Baier, "Linear-time Suffix Sorting" (CPM 2016), with the group-wise second phase from
Bertram, Ellert and Fischer, "Lyndon Words Accelerate Suffix Sorting" (ESA 2021).

The groups of a single text must be processed sequentially, so the NumPy implementation vectorizes
across texts instead: each step processes the next group of every text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ringlake.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    runs_from_mask,
)


class _GroupBatch(NamedTuple):
    """One finalized group per text.

    Each member is `repeats` copies of its Lyndon prefix, followed by the suffix at `rest`.
    """

    members: np.ndarray
    group: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts `data[offsets[i]:offsets[i + 1]]`.

    Each suffix array occupies the same range as its text. Entries are positions in `data`, and
    suffixes do not cross text boundaries.
    """
    size = len(data)
    batches = list(_LyndonGroups(data, np.unique(offsets)).descending())
    # The suffix at `rest` is in a lower group, so in ascending order its rank is already known.
    rank = np.full(size + 1, -1)
    for members, group, repeats, rest in reversed(batches):
        order = np.argsort((group + repeats) * (size + 1) + rank[rest], kind="stable")
        run_starts, sizes = find_runs(group)
        rank[members[order]] = concat_ranges(group[run_starts], sizes)
    suffixes = np.empty(size, np.int64)
    suffixes[rank[:-1]] = np.arange(size)
    return suffixes


class _LyndonGroups:
    """Suffixes grouped by the part of their Lyndon prefix that is known so far.

    A group is a range of the final suffix array, identified by its start index. Unvisited
    positions form a linked list. Because visited positions belong to higher groups, the list
    links a member of the highest unfinished group to its previous smaller suffix.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        size = self.nowhere = len(data)
        self.offsets = offsets
        self.previous = np.arange(-1, size)
        self.next = np.arange(1, size + 2)
        self.previous[offsets[:-1]] = self.next[offsets[1:] - 1] = self.nowhere

        self.group_of = np.empty(size, np.int64)
        self.end_of, self.ending_at = np.empty((2, size + 1), np.int64)
        # Each group stores the members it was created with, in text order.
        self.lists = np.empty(2 * size, np.int64)
        self.listed = 0
        self.list_start, self.list_size = np.empty((2, size), np.int64)

        first_bytes = segment_ids(np.diff(offsets)) * 256 + data
        members = np.sort(first_bytes * size + np.arange(size)) % max(size, 1)
        self._form(members, *find_runs(first_bytes[members]))

    def descending(self) -> Iterator[_GroupBatch]:
        """Finalize and yield groups in descending order, extending the preceding prefixes."""
        lower, upper = self.offsets[:-1], self.offsets[1:]
        while len(upper):
            upper = self.ending_at[upper]
            sizes = self.list_size[upper]
            members = self.lists[concat_ranges(self.list_start[upper], sizes)]
            group = upper.repeat(sizes)
            still_in_group = self.group_of[members] == group
            members = members[still_in_group]
            group = group[still_in_group]

            # Adjacent members share the same previous smaller suffix.
            predecessors = self.previous[members]
            run_starts, repeats = runs_from_mask(
                np.concatenate(([True], predecessors[1:] != members[:-1]))
            )
            prev_smaller = predecessors[run_starts]
            rest = self.next[members[run_starts + repeats - 1]]
            self.next[prev_smaller], self.previous[rest] = rest, prev_smaller
            has_prev_smaller = prev_smaller != self.nowhere
            self._promote(prev_smaller[has_prev_smaller], repeats[has_prev_smaller])

            remaining = (run_starts + repeats).repeat(repeats) - np.arange(len(members))
            yield _GroupBatch(members, group, remaining, rest.repeat(repeats))
            unfinished = upper > lower
            lower = lower[unfinished]
            upper = upper[unfinished]

    def _promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Split suffixes into new groups at the end of their old ones, ordered by repeat count."""
        old_groups = self.group_of[suffixes]
        sort_keys = old_groups * (self.nowhere + 1) + repeats
        order = np.argsort(sort_keys, kind="stable")
        run_starts, moved_counts = find_runs(old_groups[order])
        source_groups = old_groups[order[run_starts]]
        ends = self.end_of[source_groups] = self.end_of[source_groups] - moved_counts
        non_empty = ends > source_groups
        self.ending_at[ends[non_empty]] = source_groups[non_empty]
        run_starts, sizes = find_runs(sort_keys[order])
        self._form(
            suffixes[order], concat_ranges(ends, moved_counts)[run_starts], sizes
        )

    def _form(self, members: np.ndarray, groups: np.ndarray, sizes: np.ndarray) -> None:
        self.group_of[members] = groups.repeat(sizes)
        ends = groups + sizes
        self.end_of[groups], self.ending_at[ends] = ends, groups
        self.list_start[groups] = self.listed + lengths_to_offsets(sizes)[:-1]
        self.list_size[groups] = sizes
        self.lists[self.listed : self.listed + len(members)] = members
        self.listed += len(members)
