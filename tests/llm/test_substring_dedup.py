"""Test suffix arrays against naive sorting, and substring deduplication against brute force."""

import math
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from ringlake.llm import queries
from ringlake.llm.substring_dedup import remove_duplicate_substrings
from ringlake.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    sorted_tuples,
    make_doc_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

TEXTS = st.one_of(st.binary(max_size=40), st.text("ab", max_size=60).map(str.encode))


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    docs = [
        (math.inf if id_ is None else id_, id_, (text or "").encode())
        for id_, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, text in sorted(docs, key=lambda doc: doc[0]):
        for start in range(len(text) - width + 1):
            min_rank_by_window.setdefault(text[start : start + width], rank)
    result = []
    for rank, doc_id, text in docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if min_rank_by_window[text[start : start + width]] < rank:
                removal_mask[start : start + width] = b"\1" * width
        runs = groupby(range(len(text)), removal_mask.__getitem__)
        removed_runs = (list(run) for is_removed, run in runs if is_removed)
        retained = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(text),
                [(run[0], run[-1] + 1) for run in removed_runs],
                retained,
            )
        )
    return sorted_tuples(result)


def collect_results(df) -> list[tuple]:
    rows = df.collect()
    return sorted_tuples(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, max_size=5))
def test_suffixes_are_sorted_within_each_text(texts):
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        offset + start
        for text, offset in zip(texts, offsets)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(50, 20_000), (50, 2**22), (13, 50_000), (1, 100_000)]
)
def test_removed_spans_match_brute_force(spark, width, block_bytes):
    rng = Random(width)
    base = generate_text(rng, 300)
    passage = generate_text(rng, 14)
    texts = [
        base,
        base,
        *(replace_random_words(rng, base, n_edits) for n_edits in (1, 5, 40)),
    ]
    texts += [
        f"{generate_text(rng, 12)} {passage} {generate_text(rng, 12)}"
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 500,
        "ba" * 40,
        "é" * 70,
        generate_text(rng, 20_000) + base,
    ]
    rng.shuffle(texts)
    repeated_text = generate_text(rng, 40)
    rows = [
        *make_doc_rows(texts),
        (None, base),
        (-5, repeated_text),
        (-5, repeated_text),
        (None, repeated_text),
        (2**62, repeated_text * 2),
    ]
    docs = with_conflicting_columns(table(spark, rows), "address", "kept", "removed")
    assert collect_results(
        remove_duplicate_substrings(docs, width, block_bytes)
    ) == brute_force(rows, width)


def test_removal_requires_full_window_match_in_one_earlier_document(spark):
    text = "".join(Random(1).choices("abcdefghijklmnop", k=100))
    rows = make_doc_rows(
        [text[:30], text[30:60], text[:60], text[:49] + "!", "!" + text[10:60]]
    )
    removed = [
        spans
        for _, _, spans, _ in collect_results(
            remove_duplicate_substrings(table(spark, rows))
        )
    ]
    assert removed == [[], [], [], [], [(1, 51)]]


def test_duplicate_rows_do_not_skew_partitions(spark):
    rng = Random(2)
    text = generate_text(rng, 60)
    rows = [
        *make_doc_rows(generate_text(rng, 60) for _ in range(400)),
        *[(9, text)] * 200,
        (10, text),
    ]
    result = remove_duplicate_substrings(table(spark, rows), block_bytes=16_000)
    assert collect_results(result) == brute_force(rows, 50)
    partition_counts = (
        result.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts.collect()) < 80


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, samples):
    docs = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pydict()
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in brute_force(
            list(zip(docs["doc_id"], docs["text"])), 50
        )
    ]
    result = queries.substring_dedup(spark, str(samples / "sf0.001"))
    assert sorted_tuples(result.collect()) == sorted_tuples(expected)
