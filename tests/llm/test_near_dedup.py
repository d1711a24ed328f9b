"""Test signatures against exact similarity, and duplicate classes against all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ringlake.llm import queries
from ringlake.llm.components import connected_components
from ringlake.llm.near_dedup import NearDuplicateDetector
from ringlake.llm.probminhash import Bags, compute_signatures, probability_jaccard
from ringlake.scratch import materialize
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    sorted_tuples,
    make_doc_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def count_shingles(text: str | None, width: int = 5) -> Counter:
    words = (text or "").encode().lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def reference_similarity(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        n_shared
        / sum(
            count * max(a / left, b / right) for (a, b), count in weight_pairs.items()
        )
        for (left, right), n_shared in weight_pairs.items()
        if left and right
    )


def brute_force(rows: list[tuple]) -> dict[int, int]:
    classes = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, x), (right_id, y) in combinations(
        [(id_, count_shingles(text)) for id_, text in rows], 2
    ):
        low, high = sorted((classes[left_id], classes[right_id]))
        if (
            low != high
            and not x.keys().isdisjoint(y)
            and reference_similarity(x, y) >= 0.8 - 1e-9
        ):
            classes = {
                doc_id: low if class_id == high else class_id
                for doc_id, class_id in classes.items()
            }
    return classes


def measure_shuffle_bytes(df) -> float:
    """Run the query and return the total shuffle size in its final plan, in bytes."""
    df.collect()
    sizes = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w)", get_physical_plan(df)
    )
    return sum(float(size) * 1024 ** "BKMG".index(unit) for size, unit in sizes)


@pytest.mark.parametrize("seed", range(6))
def test_signature_match_rate_estimates_probability_jaccard(seed):
    rng = Random(seed)
    words = generate_text(rng, 3 * 3**seed).split()
    texts = [" ".join(rng.choices(words, k=len(words) * factor)) for factor in (2, 5)]
    bags = Bags.of(pa.array(texts, pa.binary()), 1)
    expected = reference_similarity(*(count_shingles(text, 1) for text in texts))
    left, right = compute_signatures(bags, 4096)
    assert probability_jaccard(bags.bag(0), bags.bag(1)) == pytest.approx(expected)
    assert np.mean(left == right) == pytest.approx(expected, abs=0.03)
    assert (
        compute_signatures(Bags.of(pa.array(texts[:1], pa.binary()), 1), 4096) == left
    ).all()


@pytest.mark.parametrize("tile_bytes", [2**20, 30_000])
def test_classes_match_brute_force(cramped, tile_bytes):
    rng = Random(10)
    base = generate_text(rng, 200)
    passage = generate_text(rng, 80)
    chain = [generate_text(rng, 200)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts = [
        *chain,
        *[base] * 20,
        *(replace_random_words(rng, base, rng.randint(1, 9)) for _ in range(90)),
    ]
    overlapping = [
        f"{passage} {generate_text(rng, rng.randint(5, 60))}" for _ in range(50)
    ]
    texts += [
        *overlapping,
        *(replace_random_words(rng, text, 1) for text in overlapping[:15]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    long_text = generate_text(rng, 20_000)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 100),
        "a b c d e f g h",
        "A B C D E F G H i",
    ]
    rng.shuffle(texts)
    docs = with_conflicting_columns(
        table(cramped, make_doc_rows(texts)), "node", "bag", "class_id"
    )
    classes = NearDuplicateDetector(tile_bytes=tile_bytes).classes(docs).collect()
    assert sorted_tuples(classes) == sorted_tuples(
        brute_force(make_doc_rows(texts)).items()
    )


def test_links_near_duplicates_dissimilar_to_bucket_representative(spark):
    rng = Random(11)
    base = generate_text(rng, 400)
    outlier = replace_random_words(rng, base, 14)
    rows = make_doc_rows(
        [
            base,
            *(replace_random_words(rng, base, 1) for _ in range(20)),
            outlier,
            f"{outlier} more",
        ]
    )
    classes = dict(
        NearDuplicateDetector(bands=1, band_rows=1)
        .classes(table(spark, rows))
        .collect()
    )
    assert (classes[21], classes[22]) == (21, 21)


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    rng = Random(12)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    rows = [
        (5, text),
        (3, replace_random_words(rng, text, 1)),
        (8, other_text),
        (8, other_text),
        (None, text),
    ]
    rows += [(9, None), (10, ""), (11, text), (11, "a text of its own")]
    docs = with_conflicting_columns(
        table(spark, rows), "version", "class_id", "_rank", "docs", "heads"
    )
    deduplicated = NearDuplicateDetector().keep_first(docs)
    assert deduplicated.columns == docs.columns
    expected = [rows[i] for i in (1, 2, 4, 5, 8)]
    assert sorted_tuples(
        deduplicated.select("doc_id", "text").collect()
    ) == sorted_tuples(expected)


def test_rows_with_same_id_are_deduplicated_by_text(spark):
    rng = Random(14)
    text, other_text, *unrelated = (generate_text(rng, 200) for _ in range(40))
    duplicates = [
        (5, replace_random_words(rng, text, 1)),
        (9, replace_random_words(rng, other_text, 1)),
    ]
    originals = [
        (3, text),
        (5, other_text),
        *((5, unique_text) for unique_text in unrelated),
    ]
    docs = table(spark, [*duplicates, *originals])
    assert sorted_tuples(
        NearDuplicateDetector().keep_first(docs).collect()
    ) == sorted_tuples(originals)
    classes = Counter(map(tuple, NearDuplicateDetector().classes(docs).collect()))
    assert classes == {(3, 3): 1, (5, 3): 1, (5, 5): 39, (9, 5): 1}


def test_near_duplicates_with_same_id_are_deduplicated_deterministically(cramped):
    rng = Random(15)
    text = generate_text(rng, 300)
    rows = [(7, replace_random_words(rng, text, 1)) for _ in range(200)]
    (retained_row,) = NearDuplicateDetector().keep_first(table(cramped, rows)).collect()
    assert NearDuplicateDetector().keep_first(
        table(cramped, rows[::-1]).coalesce(1)
    ).collect() == [retained_row]


def test_texts_without_bucket_collisions_are_not_shuffled(cramped, monkeypatch):
    shuffle_sizes = []

    def measure_and_materialize(df):
        shuffle_sizes.append(measure_shuffle_bytes(df))
        return materialize(df)

    rng = Random(16)
    texts = [generate_text(rng, 4000) for _ in range(100)]
    docs = materialize(
        table(cramped, make_doc_rows([*texts, replace_random_words(rng, texts[7], 5)]))
    )
    monkeypatch.setattr("ringlake.llm.near_dedup.materialize", measure_and_materialize)
    classes = dict(NearDuplicateDetector().classes(docs).collect())
    assert classes == {doc_id: doc_id for doc_id in range(100)} | {100: 7}
    assert 0 < sum(shuffle_sizes) < sum(map(len, texts)) / 2


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().classes(table(spark, [])).collect() == []


def test_chain_spanning_multiple_tasks_forms_one_component(spark):
    def permute_id(node_id):
        return node_id * 37 % 301

    edges = spark.range(300).select(permute_id(col("id")), permute_id(col("id") + 1))
    assert dict(connected_components(edges, task_links=40).collect()) == dict.fromkeys(
        range(1, 301), 0
    )


def test_query_matches_brute_force_on_sample_documents(spark, samples):
    docs = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pydict()
    expected = brute_force(list(zip(docs["doc_id"], docs["text"])))
    rows = queries.near_dedup(spark, str(samples / "sf0.001")).collect()
    assert sorted_tuples(rows) == sorted_tuples(
        (id_, class_id, id_ == class_id) for id_, class_id in expected.items()
    )
