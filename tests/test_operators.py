"""Tests for data quality rules, metrics, PII tags, connected components and reconciliation."""

from random import Random

import pytest
from pyspark.sql import functions as F

from ringlake.operators.components import component_roots
from ringlake.operators.metrics import MetricView
from ringlake.operators.privacy import (
    MASK,
    PiiExposureError,
    mask_pii,
    personal_columns,
    require_no_pii,
    tag_pii,
)
from ringlake.operators.quality import Rule, one_of, not_null, exempt_when
from ringlake.operators.reconciliation import count_rows, reconcile
from tests.compare import values

RULE = Rule(
    "sound_order",
    "Bad order",
    one_of("kind", ["BUY", "VOID"])
    | exempt_when("kind = 'VOID'", not_null("item") | {"size": "size > 0"}),
)

SALES = MetricView(
    entity="buyer",
    dimensions=("shop", "item"),
    facts={"spent": "sum(price)"},
    measures={"buyers": "count(buyer)", "revenue": "sum(spent)"},
)


@pytest.fixture
def orders(spark):
    rows = [
        (1, "BUY", "", 1),
        (2, "VOID", None, None),
        (3, "BUY", "a", None),
        (4, None, None, 0),
    ]
    return spark.createDataFrame(rows, "id int, kind string, item string, size int")


@pytest.fixture
def sales(spark):
    rows = [("ann", "web", "tea", 1), ("ann", "web", None, 2), ("bo", "web", "tea", 4)]
    return spark.createDataFrame(
        rows, "buyer string, shop string, item string, price int"
    )


def test_rule_splits_rows_into_valid_and_rejected(orders):
    assert values(RULE.keep(orders), "id") == [1, 2]
    rejected = values(RULE.rejects(orders), "id", "reject_reason")
    assert rejected == [(3, "Bad order"), (4, "Bad order")]


def test_rule_reports_failed_columns(orders):
    failures = values(orders.select("id", RULE.failed_columns()))
    assert failures == [(1, []), (2, []), (3, ["size"]), (4, ["kind", "item", "size"])]
    assert values(RULE.waive("size").keep(orders), "id") == [1, 2, 3]


def test_entity_is_counted_once_at_each_aggregation_level(sales):
    assert values(SALES.query(sales)) == [(2, 7)]
    assert values(SALES.query(sales, ["buyers"], by=["item"])) == [
        ("tea", 2),
        (None, 1),
    ]
    assert values(SALES.cube(sales, by=["item"])) == [
        ("item", "tea", 2, 5),
        ("item", None, 1, 2),
        ("total", None, 2, 7),
    ]


def test_unknown_measures_and_dimensions_raise(sales):
    with pytest.raises(ValueError, match="choose from buyers, revenue"):
        SALES.query(sales, ["profit"])
    with pytest.raises(ValueError, match="Unknown dimension 'buyer'"):
        SALES.cube(sales, by=["buyer"])


def test_pii_tag_propagates_through_renames_and_joins(sales):
    tagged_df = tag_pii(sales, "buyer").withColumnRenamed("buyer", "who")
    joined_df = tagged_df.join(sales.select("shop").distinct(), "shop")

    assert personal_columns(joined_df) == ["who"]
    assert values(mask_pii(joined_df), "who") == [MASK] * 3
    assert values(mask_pii(joined_df, entitled=True), "who") == ["ann", "ann", "bo"]
    assert require_no_pii(joined_df.drop("who")).count() == 3
    with pytest.raises(PiiExposureError, match="who"):
        require_no_pii(joined_df)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(2)
    chain = rng.sample(range(1_000, 1_200), 200)
    edges = list(zip(chain, chain[1:]))
    edges += [(2_100, leaf) for leaf in range(2_000, 2_200)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )
    assert (
        values(component_roots(spark.createDataFrame(edges, "a int, b int")))
        == expected
    )


def test_missing_expected_count_defaults_to_zero(spark):
    df = spark.range(3)
    actual = [count_rows(df, "rows"), df.agg(F.max("id").alias("copies"))]
    checks = reconcile(actual, expected=[count_rows(df, "rows")])
    assert values(checks) == [("copies", 2, 0, "FAIL"), ("rows", 3, 3, "PASS")]
