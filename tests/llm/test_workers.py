"""Tests for Python worker setup, task retries and the CLI."""

import sys
from random import Random
from zipfile import ZipFile

from pyspark import TaskContext
from pyspark.sql.functions import udf

from ringlake.cli import main
from ringlake.llm import queries
from ringlake.llm.language_model import train_language_model
from ringlake.llm.near_dedup import NearDuplicateDetector
from ringlake.llm.substring_dedup import remove_duplicate_substrings
from ringlake.llm.workers import prepare_workers
from tests.llm.corpus import sorted_tuples, make_doc_rows, generate_text, table

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_library_is_shipped_to_workers_as_zip(spark):
    @udf("array<string>", useArrow=False)
    def list_archived_files() -> list[str]:
        zip_paths = (
            path for path in sys.path if path.endswith(".zip") and "userFiles" in path
        )
        return [name for path in zip_paths for name in ZipFile(path).namelist()]

    prepare_workers(spark)
    assert (
        "ringlake/llm/words.py"
        in spark.range(1).select(list_archived_files()).first()[0]
    )


def test_configured_batch_size_is_preserved(session_with):
    session = session_with({BATCH_SETTING: "1MB"})
    prepare_workers(session)
    assert session.conf.get(BATCH_SETTING) == "1MB"


def test_task_retries_do_not_change_results(spark):
    @udf("string", useArrow=False)
    def fail_first_attempt(text: str) -> str:
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")
        return text

    def run_operators(docs) -> list:
        scored = train_language_model(docs).score(docs)
        outputs = (
            remove_duplicate_substrings(docs),
            NearDuplicateDetector().classes(docs),
            scored,
        )
        return [sorted_tuples(df.collect()) for df in outputs]

    docs_df = table(
        spark, make_doc_rows(generate_text(Random(i % 7), 40) for i in range(20))
    )
    assert run_operators(
        docs_df.withColumn("text", fail_first_attempt("text"))
    ) == run_operators(docs_df)


def test_operator_runs_from_cli(spark, tmp_path):
    table(spark, [(1, "MIT License")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output = str(tmp_path / "licenses")
    main(["license_scan", "--data-dir", str(tmp_path), "--output", output], [queries])
    assert spark.read.parquet(output).first().labels == "mit"
