"""Test each pipeline stage on targeted synthetic documents and edge-case rows."""

import re
from random import Random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from ringlake.llm.license_scan import scan_licenses
from ringlake.llm.quality import assess_quality
from ringlake.llm.sharding import assign_shards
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

RANDOM = Random(13)
CLEAN, COPIED, LEAKY, SECRETIVE, ITEM = (
    generate_text(RANDOM, n_words) for n_words in (90, 200, 80, 70, 25)
)
# The password is a dummy test value.
TEXTS = [
    f"Home | News | Contact\n{CLEAN}",
    "Too short.",
    COPIED,
    replace_random_words(RANDOM, COPIED, 2),
    f"{LEAKY} {ITEM}",
    f"{SECRETIVE} Use password=hunter22 there.",
]
CONFLICTING_COLUMNS = (
    "kept",
    "clean_text",
    "document",
    "contaminated",
    "secrets",
    "class_id",
    "piece",
    "ids",
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    table(spark, make_doc_rows(TEXTS)).withColumns(metadata_columns).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, [(1, ITEM)], "item_id").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_expected_content(spark, corpus):
    docs, ids_per_stage = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, corpus)
        assert result.dtypes == docs.dtypes
        docs = spark.createDataFrame(result.toArrow())
        ids_per_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_per_stage == [[0, 2, 3, 4, 5], [0, 2, 4, 5], [0, 2, 5], [0, 2, 5]]
    expected_texts = {0: CLEAN, 2: COPIED, 5: f"{SECRETIVE} Use [REDACTED] there."}
    assert sorted_tuples(docs.collect()) == [
        (id_, text, None, len(text)) for id_, text in expected_texts.items()
    ]


def test_pipeline_packs_retained_documents(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    assert sorted((row.doc_id, row.sequence_id) for row in rows) == [
        (0, 0),
        (2, 0),
        (5, 0),
    ]
    assert all(len(row.ids) == 4 * row.length for row in rows)


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [
        ("quality_rules", 3),
        ("near_dedup", 7),
        ("benchmark_decontamination", 10),
        ("secret_scan", 10),
        ("sequence_packing", 10),
    ],
)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus, name, rows_out
):
    rows = [*make_doc_rows(EDGE_CASE_TEXTS), (20, CLEAN), (20, CLEAN), (None, CLEAN)]
    docs = with_conflicting_columns(table(spark, rows), *CONFLICTING_COLUMNS)
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs, corpus).collect()
    assert len(result) == rows_out
    if name != "sequence_packing":
        assert all(row[2:] == ("extra",) * len(docs.columns[2:]) for row in result)
    assert stage(spark, docs.limit(0), corpus).collect() == []


@pytest.mark.parametrize("operator", [assess_quality, scan_licenses, assign_shards])
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, corpus, operator):
    plan = get_physical_plan(
        operator(spark.read.parquet(f"{corpus}/documents.parquet"))
    )
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)


def test_contamination_filter_evaluates_udf_once_without_shuffle(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    plan = get_physical_plan(corpus_pipeline.drop_contaminated(spark, docs, corpus))
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1
    assert "Exchange" not in plan
