"""Queries that run each operator on a table in a data directory and digest any large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from ringlake.llm.decontamination import find_benchmark_overlap
from ringlake.llm.expressions import total_span_length, text_or_empty
from ringlake.llm.html_extraction import extract_main_text
from ringlake.llm.language_model import train_language_model
from ringlake.llm.license_scan import scan_licenses
from ringlake.llm.near_dedup import NearDuplicateDetector
from ringlake.llm.packing import pack_documents
from ringlake.llm.quality import assess_quality
from ringlake.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from ringlake.llm.sharding import write_shards
from ringlake.llm.substring_dedup import remove_duplicate_substrings
from ringlake.llm.tables import read_table, repartition_if_small
from ringlake.scratch import new_scratch_dir


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length("removed").alias("n_removed"),
        _count("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after line filtering."""
    return assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        _join_with_commas("broken_rules").alias("broken_rules"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_overlap(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        sha2(_join_with_commas("item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on an 80% split of the documents."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 5
    docs = _read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = train_language_model(docs.filter(~col("held_out")))
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return _join_with_commas(spans)

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions and match positions for the four core phrases."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count("core_matches").alias("n_base"),
        array_min("core_matches.start").alias("first_word"),
        array_max("core_matches.start").alias("last_word"),
        _join_with_commas(sort_array(array_distinct("core_matches.label"))).alias(
            "base_labels"
        ),
        _join_with_commas("labels").alias("labels"),
        "score",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed 4096-token sequences."""
    return pack_documents(_read_documents(spark, data_dir), with_ids=False)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether its id is the canonical one."""
    clusters = NearDuplicateDetector().classes(_read_documents(spark, data_dir))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    ).select("page_id", "url", "text", length("text").cast("long").alias("n_chars"))


def sharding(
    spark: SparkSession, data_dir: str, shard_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 32 MiB of text and return the shard assignments."""
    docs = read_table(spark, data_dir, "documents")
    return write_shards(docs, shard_dir or new_scratch_dir(spark)).select(
        "doc_id",
        "shard",
        "depth",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "shard_bytes",
        "oversized",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _join_with_commas(values: Column | str) -> Column:
    return array_join(values, ",")


def _count(values: Column | str) -> Column:
    return size(values).cast("long")
