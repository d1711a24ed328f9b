"""Extract main text from web pages using gradient-boosted trees and hierarchical decoding.

The model predicts the odds that each DOM node contains main text, given that its parent does.
Decoding then enforces consistency: all descendants of a dropped node are dropped, and a selected
internal node has at least one selected child.
"""

from collections.abc import Iterable
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, octet_length, xxhash64

from ringlake.llm.boosting import BoostedTrees
from ringlake.llm.dom import Forest, parse_pages
from ringlake.llm.dom_features import ForestIndex
from ringlake.llm.page_layouts import generate_synthetic_pages
from ringlake.llm.texts import annotate

_MIN_UNAMBIGUOUS_CHARS = 25


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add a `text` column with the article extracted from each row's full `html`.

    Character references are decoded, whitespace is collapsed, and text blocks are concatenated in
    document order, including the headline. Uses `default_model` if no `model` is given.

    Null or empty HTML and pages without an article produce an empty string. Malformed markup is
    parsed on a best-effort basis. Rows are processed independently, without a shuffle, and an
    existing `text` column is overwritten.
    """
    return annotate(
        pages, "html", partial(_extract_batch, model or default_model()), "text string"
    )


@cache
def default_model(pages: int = 2000) -> BoostedTrees:
    """Return a model trained on `pages` synthetic pages, for use when no labelled data exists."""
    return _fit_model(generate_synthetic_pages(pages))


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = 2000, max_page_bytes: int = 2**18
) -> BoostedTrees:
    """Train an extractor on pages (`html`) labelled with their main text (`text`).

    Training runs on the driver, using a hash-based sample of up to `max_pages` rows. Rows larger
    than `max_page_bytes` are excluded.
    """
    examples = labelled_df.select("html", coalesce("text", lit("")).alias("text"))
    eligible = examples.filter(octet_length(concat("html", "text")) <= max_page_bytes)
    return _fit_model(
        eligible.orderBy(xxhash64("html", "text")).limit(max_pages).collect()
    )


def predict_main_texts(model: BoostedTrees, pages: list[str]) -> list[str]:
    """Return the predicted main text of each HTML page."""
    forest = parse_pages(pages)
    nodes, features = ForestIndex(forest).features()
    log_odds = np.where([bool(text) for text in forest.texts], np.inf, -np.inf)
    log_odds[nodes] = model.log_odds(features)
    texts: list[list[str]] = []
    for parent, text, keep in zip(
        forest.parents, forest.texts, decode(forest, log_odds.tolist())
    ):
        if parent < 0:
            texts.append([])
        texts[-1].append(text if keep else " " * text[:1].isspace())
    return [" ".join("".join(parts).split()) for parts in texts]


def decode(forest: Forest, log_odds: list[float]) -> list[bool]:
    """Return a mask of nodes to keep that is consistent with the DOM hierarchy.

    The bottom-up pass penalizes a node whose children would all be dropped by the cost of keeping
    its best child. The top-down pass keeps a node if its parent is kept and it either has a
    positive gain or is that best child. Only a page root may be kept with all its children dropped.
    """
    gains = list(log_odds)
    best_child = [-1] * len(log_odds)
    for node in reversed(range(len(gains))):
        if best_child[node] >= 0:
            gains[node] += min(gains[best_child[node]], 0)
        parent = forest.parents[node]
        if parent >= 0 and (
            best_child[parent] < 0 or gains[node] >= gains[best_child[parent]]
        ):
            best_child[parent] = node
    keep_mask: list[bool] = []
    for node, parent in enumerate(forest.parents):
        is_required = best_child[parent] == node and forest.parents[parent] >= 0
        keep_mask.append(
            parent < 0 or (keep_mask[parent] and (gains[node] > 0 or is_required))
        )
    return keep_mask


def _extract_batch(model: BoostedTrees, pages: pa.Array) -> list[list[str]]:
    return [
        predict_main_texts(
            model, [html.decode(errors="replace") for html in pages.to_pylist()]
        )
    ]


def _fit_model(examples: Iterable[tuple[str, str]]) -> BoostedTrees:
    pages = list(examples)
    index = ForestIndex(parse_pages([html for html, _ in pages]))
    has_main_text = (
        index.subtree_sums(_align_main_text(index.forest, [text for _, text in pages]))
        > 0
    )
    nodes, features = index.features()
    train_mask = (has_main_text | (index.depths == 0))[index.parents[nodes]]
    if not train_mask.any():
        raise ValueError("There is no page with text to learn from")
    return BoostedTrees.fit(features[train_mask], has_main_text[nodes[train_mask]])


def _align_main_text(forest: Forest, main_texts: list[str]) -> np.ndarray:
    """Return a mask of the text nodes that align with each page's labelled main text.

    Short fragments are ambiguous, so they must match at the current position. Longer fragments
    may also match further ahead.
    """
    is_main = np.zeros(len(forest.texts), bool)
    labels = iter(main_texts)
    for node, (parent, text) in enumerate(zip(forest.parents, forest.texts)):
        if parent < 0:
            expected = "".join(next(labels).split())
            position = 0
        elif span := "".join(text.split()):
            end = (
                len(expected)
                if len(span) >= _MIN_UNAMBIGUOUS_CHARS
                else position + len(span)
            )
            if (start := expected.find(span, position, end)) >= 0:
                is_main[node], position = True, start + len(span)
    return is_main
