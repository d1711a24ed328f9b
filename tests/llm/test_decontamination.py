"""Test the prefix-filtered join against a brute-force sliding-window n-gram search."""

import re
from hashlib import sha256
from random import Random

import pytest

from ringlake.llm import queries
from ringlake.llm.decontamination import find_benchmark_overlap
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    sorted_tuples,
    make_doc_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(
    text: str | None, items: list[tuple], ngram_size: int | None, max_mismatches: int
) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item)) for item_id, item in items if split_words(item)
    ):
        size = min(ngram_size or len(item_words), len(item_words))
        for ngram in (
            item_words[i : i + size] for i in range(len(item_words) - size + 1)
        ):
            for start in range(len(words) - size + 1):
                mismatches = sum(map(bytes.__ne__, ngram, words[start : start + size]))
                if mismatches <= max_mismatches and 2 * mismatches < size:
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(str(item_id))
    starts = sorted(i for i in hit_positions if i - 1 not in hit_positions)
    ends = sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions)
    return (
        len(words),
        list(zip(starts, ends)),
        len(hit_positions),
        sorted(matched_ids - {"None"}),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    ("width", "changes", "block_bytes"),
    [(10, 0, 2**20), (10, 0, 300), (10, 2, 2**20), (None, 3, 500)],
)
def test_ngram_overlap_matches_brute_force(spark, width, changes, block_bytes):
    rng = Random(3)
    long_item, short_item, null_id_item = (
        generate_text(rng, count) for count in (30, 16, 11)
    )
    items = [
        (2, long_item),
        (10, long_item),
        (10, short_item),
        (10, short_item),
        (None, null_id_item),
        (7, "Two, words!"),
    ]
    items += [(8, "ONE"), (9, None), (11, "..."), (12, "ho " * 14)]
    words = long_item.split()
    texts = [
        long_item.upper(),
        " ".join(words[:9]),
        " ".join(words[9:19]),
        replace_random_words(rng, long_item, 2),
    ]
    texts += [
        f"{generate_text(rng, 20)} {short_item}\n{null_id_item}",
        "two\twords",
        "words two",
        "ho-" * 40,
    ]
    rows = [
        *make_doc_rows([*texts, *EDGE_CASE_TEXTS, generate_text(rng, 200)]),
        (None, short_item),
        (None, short_item),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "n_hit", "item_ids", "hit_spans"
    )

    benchmark_df = table(spark, items, "item_id")
    result_df = find_benchmark_overlap(
        docs_df, benchmark_df, width, changes, block_bytes
    )
    actual = [
        (
            r.doc_id,
            r.n_words,
            list(map(tuple, r.hit_spans)),
            r.n_hit,
            r.item_ids,
            r.contaminated,
        )
        for r in result_df.collect()
    ]
    expected = [
        (doc_id, *brute_force(text, items, width, changes)) for doc_id, text in rows
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = table(spark, [(1, "some words")])
    benchmark_df = table(spark, [(1, "some words")], "item_id")
    assert find_benchmark_overlap(docs_df.limit(0), benchmark_df).collect() == []
    (row,) = find_benchmark_overlap(docs_df, benchmark_df.limit(0)).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)


def test_query_finds_items_at_end_of_long_document(spark, tmp_path):
    items = [(10, "Quiz question ten"), (9, "quiz question nine")]
    text = f"{generate_text(Random(4), 400_000)} quiz question TEN; quiz question nine"
    table(spark, items, "item_id").write.parquet(str(tmp_path / "benchmark.parquet"))
    table(spark, make_doc_rows([text, None])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted_tuples(
        queries.benchmark_decontamination(spark, str(tmp_path)).collect()
    ) == [
        (0, 400_006, 6, 2, sha256(b"10,9").hexdigest(), True),
        (1, 0, 0, 0, sha256(b"").hexdigest(), False),
    ]
