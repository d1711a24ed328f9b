"""Test that heavily duplicated rows get distinct salted hashes, regardless of partitioning."""

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from ringlake.llm.dealing import Deal
from tests.llm.corpus import sorted_tuples


@pytest.mark.parametrize("partitions", [1, 7])
def test_salts_only_hot_keys(cramped, partitions):
    hash_col = when(col("id") < 40_000, -1).otherwise(col("id") % 50)
    distribution = Deal.of(
        cramped.range(0, 40_500, 1, partitions), hash_col, lit(10), max_bytes=100
    )
    salted_df = cramped.range(1, 40_001).select(xxhash64(lit(-1).cast("long"), "id"))
    expected = sorted_tuples([*salted_df.collect(), *((i % 50,) for i in range(500))])
    rows = distribution.rows.collect()
    assert sorted(row.id for row in rows) == list(range(40_500))
    assert sorted_tuples((row[distribution.key],) for row in rows) == expected
    assert sorted_tuples(distribution.sizes.select("hash").collect()) == expected
    assert distribution.parts(100_000) == 5
