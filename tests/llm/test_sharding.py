"""Test multi-pass sharding on aggregated sizes against splitting buckets one hash bit at a time."""

from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, octet_length, row_number, when, xxhash64

from ringlake.llm import queries
from ringlake.llm.sharding import HASH_BITS, assign_shards, row_hash, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    make_doc_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

SHARD_COLUMNS = ("shard", "depth", "shard_bytes", "oversized")


def brute_force(
    rows: list, max_bytes: int, shard: int = 1, depth: int = 0
) -> list[tuple]:
    size = sum(len((row.text or "").encode()) for row in rows)
    if size <= max_bytes or len({row.hash for row in rows}) == 1:
        return [
            (row.doc_id, row.text, shard, depth, size, size > max_bytes) for row in rows
        ]
    children = (
        [r for r in rows if r.hash >> (HASH_BITS - 1 - depth) & 1 == bit]
        for bit in (0, 1)
    )
    return [
        assignment
        for bit, child_rows in enumerate(children)
        for assignment in brute_force(child_rows, max_bytes, 2 * shard + bit, depth + 1)
    ]


def hash_documents(docs: DataFrame, max_bytes: int) -> list:
    """Return each row's ID, text and hash, salting duplicates whose total size exceeds the limit."""
    window = Window.partitionBy(row_hash())
    size = F.sum(octet_length("text")).over(window)
    count = F.count("*").over(window)
    salt = row_number().over(window.orderBy("text")).cast("long")
    salted_hash = when((size > max_bytes) & (count > 1), xxhash64(row_hash(), salt))
    return docs.select(
        "doc_id", "text", coalesce(salted_hash, row_hash()).alias("hash")
    ).collect()


def documents(count: int) -> list[tuple]:
    return make_doc_rows(
        generate_text(Random(seed), 1 + seed % 90) for seed in range(count)
    )


@pytest.mark.parametrize("limit", [700, 9_000, 10**9])
def test_only_oversized_buckets_split(cramped, limit):
    rows = [
        *documents(400),
        *((None, text) for text in EDGE_CASE_TEXTS),
        (-1, "long " * 20_000),
    ]
    rows += [(7, f"version {version} " * 20) for version in range(200)]
    rows += [(-2, "again " * 50)] * 40
    docs = with_conflicting_columns(
        table(cramped, rows), "shard", "cell", "path", "bytes"
    )
    expected = brute_force(hash_documents(docs, limit), limit)
    sharded = assign_shards(docs, limit)
    assert set(sharded.columns) == {*docs.columns, *SHARD_COLUMNS}
    assert sorted_tuples(
        sharded.select("doc_id", "text", *SHARD_COLUMNS).collect()
    ) == sorted_tuples(expected)


def test_adding_documents_moves_rows_only_to_descendant_shards(spark):
    before, after = (
        {
            row.doc_id: row
            for row in assign_shards(table(spark, documents(count)), 6_000).collect()
        }
        for count in (300, 330)
    )
    for doc_id, row in before.items():
        assert after[doc_id].shard >> (after[doc_id].depth - row.depth) == row.shard
    assert sum(after[id_].shard == row.shard for id_, row in before.items()) > 150


def test_writes_one_file_per_shard_and_preserves_rows(spark, tmp_path):
    rows = documents(200)
    output_dir = tmp_path / "shards"
    written = write_shards(table(spark, rows), str(output_dir), 8_000).collect()
    assert sorted_tuples((row.doc_id, row.text) for row in written) == sorted_tuples(
        rows
    )
    assert max(row.shard_bytes for row in written) <= 8_000
    partition_dirs = sorted(file.parent.name for file in output_dir.glob("*/*.parquet"))
    assert partition_dirs == sorted({f"shard={row.shard}" for row in written})


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert write_shards(table(spark, []), str(tmp_path / "shards")).collect() == []


def test_query_returns_all_sample_documents(spark, samples):
    rows = queries.sharding(spark, str(samples / "sf0.001")).collect()
    assert sorted(row.doc_id for row in rows) == list(range(200))
    assert {(row.shard, row.shard_bytes) for row in rows} == {
        (1, sum(row.n_bytes for row in rows))
    }


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_are_split_across_shards_within_size_limit(
    cramped, tmp_path, doc_id
):
    rows = [*make_doc_rows(["y" * 10] * 200), *[(doc_id, "x" * 40)] * 100]
    docs = with_conflicting_columns(table(cramped, rows), "path", "bytes")
    written = write_shards(docs, str(tmp_path / "shards"), max_bytes=500).collect()
    assert sorted_tuples((row.doc_id, row.text) for row in written) == sorted_tuples(
        rows
    )
    for row in written:
        expected_bytes = sum(
            len(other.text) for other in written if other.shard == row.shard
        )
        assert row.shard_bytes == expected_bytes <= 500
