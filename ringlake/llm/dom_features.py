"""Language-independent features for classifying DOM nodes."""

import numpy as np

from ringlake.llm.arrays import concat_ranges, find_runs
from ringlake.llm.dom import NODE_FLAGS, Forest

_ANCESTOR_FLAGS = (
    "article",
    "main",
    "named_content",
    "header",
    "table",
    "list",
    "inset",
)
_DESCENDANT_FLAGS = (
    *("article", "main", "headline", "heading", "paragraph", "item", "control"),
    *("named_content", "named_chrome", "named_comments"),
)
_LANDMARKS = ("article", "main", "headline", "named_content")


class ForestIndex:
    """A forest's structure as arrays. Subtrees are contiguous ranges, so their sums are cheap."""

    def __init__(self, forest: Forest):
        self.forest = forest
        num_nodes = len(forest.parents)
        depths = [0] * num_nodes
        inherited = [0] * num_nodes
        ends = list(range(1, num_nodes + 1))
        for node, parent in enumerate(forest.parents):
            if parent >= 0:
                depths[node] = depths[parent] + 1
                inherited[node] = inherited[parent] | forest.marks[parent]
        for node in reversed(range(num_nodes)):
            if (parent := forest.parents[node]) >= 0 and ends[node] > ends[parent]:
                ends[parent] = ends[node]
        self.depths, self.inherited, self.ends, self.marks, parents = np.array(
            [depths, inherited, ends, forest.marks, forest.parents], np.int64
        )
        self.nodes = np.arange(num_nodes)
        self.parents = np.where(parents < 0, self.nodes, parents)
        self.roots = np.maximum.accumulate(np.where(parents < 0, self.nodes, 0))

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.concatenate(([0], np.cumsum(values)))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate nodes to classify and their feature matrix.

        Candidates are all nodes containing text, except roots and text leaves that make up their
        parent's entire text.
        """
        own_chars = np.array(
            [len(text.strip()) for text in self.forest.texts], np.int64
        )
        chars = self.subtree_sums(own_chars)
        is_sole_text = own_chars == chars[self.parents]
        candidates = np.flatnonzero((chars > 0) & (self.depths > 0) & ~is_sole_text)
        density_features = self._density(own_chars, chars)
        columns = [
            *(self._has(flag) for flag in NODE_FLAGS),
            *(self.inherited & NODE_FLAGS[flag] > 0 for flag in _ANCESTOR_FLAGS),
            *(self._has(flag)[self.parents] for flag in _ANCESTOR_FLAGS),
            *density_features,
            *(column[self.parents] for column in density_features[:4]),
            *self._landmarks(),
            *self._among_siblings(own_chars, chars),
            self.depths,
        ]
        return candidates, np.stack(
            [column[candidates].astype(np.float32) for column in columns], axis=1
        )

    def _has(self, flag: str) -> np.ndarray:
        return self.marks & NODE_FLAGS[flag] > 0

    def _density(self, own_chars: np.ndarray, chars: np.ndarray) -> list[np.ndarray]:
        size = np.maximum(chars, 1)
        punct_counts = np.array(
            [text.count(".") + text.count(",") for text in self.forest.texts]
        )
        paragraph_chars = np.bincount(
            self.parents, chars * self._has("paragraph"), len(chars)
        )
        return [
            chars / size[self.roots],
            self.subtree_sums(np.array(self.forest.link_chars)) / size,
            paragraph_chars / size,
            chars / np.maximum(self.subtree_sums(own_chars > 0), 1),
            chars,
            chars / (self.ends - self.nodes),
            self.subtree_sums(punct_counts) / size,
        ]

    def _landmarks(self) -> list[np.ndarray]:
        """Return each subtree's flag counts and position relative to the article and headline."""
        counts = {
            flag: self.subtree_sums(self._has(flag)) for flag in _DESCENDANT_FLAGS
        }
        headlines = np.cumsum(self._has("headline"))
        return [
            *counts.values(),
            *(counts[flag][self.roots] - counts[flag] for flag in _LANDMARKS),
            *(counts[flag][self.parents] - counts[flag] for flag in _LANDMARKS),
            np.bincount(self.parents, self._has("headline"), len(headlines))[
                self.parents
            ],
            headlines - headlines[self.roots],
        ]

    def _among_siblings(
        self, own_chars: np.ndarray, chars: np.ndarray
    ) -> list[np.ndarray]:
        children = np.flatnonzero((self.depths > 0) & (chars > 0))
        children = children[np.argsort(self.parents[children], kind="stable")]
        starts, counts = find_runs(self.parents[children])
        num_before, num_after, max_chars, num_same_flags = np.zeros(
            (4, len(chars)), np.int64
        )
        num_before[children] = concat_ranges(0, counts)
        num_after[children] = counts.repeat(counts) - 1 - num_before[children]
        max_chars[children] = np.maximum.reduceat(chars[children], starts).repeat(
            counts
        )
        group_keys = self.parents[children] << len(NODE_FLAGS) | self.marks[children]
        _, group_ids, group_sizes = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        num_same_flags[children] = group_sizes[group_ids]
        char_offsets = np.cumsum(own_chars) - own_chars
        return [
            num_before,
            num_after,
            num_same_flags,
            chars / np.maximum(max_chars, 1),
            chars / np.maximum(chars[self.parents], 1),
            (char_offsets - char_offsets[self.roots])
            / np.maximum(chars[self.roots], 1),
        ]
