"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory of input tables.
All stages but the last preserve the input columns, and empty input produces empty output.
A stage that rewrites `text` also updates `n_chars`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ringlake.llm.decontamination import find_benchmark_overlap
from ringlake.llm.near_dedup import NearDuplicateDetector
from ringlake.llm.packing import pack_documents
from ringlake.llm.quality import assess_quality
from ringlake.llm.secret_scan import scan_secrets
from ringlake.llm.tables import read_table, repartition_if_small
from ringlake.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents and lines that fail the quality rules. Null and empty texts always fail."""
    return _unpack_document(
        assess_quality(_wrapped(docs)).filter("kept"), col("clean_text")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster, and all rows with a null id."""
    return NearDuplicateDetector().keep_first(repartition_if_small(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with `benchmark`. Null and empty texts are kept."""
    overlap_df = find_benchmark_overlap(
        _wrapped(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_document(overlap_df.filter("NOT contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping all documents. Null text stays null."""
    return _unpack_document(scan_secrets(_wrapped(docs)), col("redacted_text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position. Null text is one EOS token."""
    return pack_documents(repartition_if_small(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrapped(docs: DataFrame) -> DataFrame:
    """Select `text` plus the full row as a struct, so operators cannot overwrite input columns."""
    return repartition_if_small(docs).select("text", struct("*").alias("document"))


def _unpack_document(df: DataFrame, new_text: Column | None = None) -> DataFrame:
    document = col("document")
    if new_text is not None:
        document = document.withField("text", new_text)
        if "n_chars" in (document_schema := df.schema["document"].dataType).names:
            length = F.length(new_text).cast(document_schema["n_chars"].dataType)
            document = document.withField("n_chars", length)
    return df.select(document.alias("document")).select("document.*")
