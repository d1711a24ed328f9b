"""Tests that the Bloom filter has no false negatives and few false positives."""

import pytest
from pyspark.sql import functions as F

from ringlake.operators.bloom import bloom_prefilter
from tests.compare import values


@pytest.mark.parametrize(
    ("max_blocks", "least", "most"), [(2**19, 0, 360), (1, 18_000, 18_000)]
)
def test_saturation_causes_false_positives_but_no_false_negatives(
    cramped, max_blocks, least, most
):
    df = cramped.range(-10_000, 10_000).withColumn("name", F.hex("id"))
    keys_df = df.filter("id % 10 = 0")
    passed_ids = values(bloom_prefilter(df, keys_df, max_blocks), "id")
    assert [row_id for row_id in passed_ids if row_id % 10 == 0] == list(
        range(-10_000, 10_000, 10)
    )
    assert least <= sum(row_id % 10 != 0 for row_id in passed_ids) <= most


def test_duplicate_and_null_keys_do_not_add_or_drop_rows(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, "b"), (2, None)], "id long, v string"
    )
    assert values(bloom_prefilter(df, df.select("id"))) == values(df)


def test_empty_key_set_filters_out_all_rows(spark):
    assert bloom_prefilter(spark.range(100), spark.range(0)).collect() == []
