"""Data quality reports: rule failures, schema drift, orphan references and untagged PII."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    size,
    struct,
    to_date,
    when,
)

from ringlake.functions.json_text import RESCUED_DATA_COLUMN, sorted_json_keys
from ringlake.functions.values import sum_or_zero
from ringlake.operators.frames import literal_rows, stack
from ringlake.operators.privacy import personal_columns
from ringlake.plans.datasets import Datasets
from ringlake.plans.feeds import FEEDS, FILE_FEEDS, Feed
from ringlake.sources.schemas import RECORD_SCHEMAS

# Matches an email address anywhere in a string.
_CONTAINS_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2}"

# The parent table of each key, and the foreign keys of each child table.
_REFERENCED_TABLES = {
    "customer_id": "customer_current",
    "plan_id": "ref_plans",
    "tower_id": "ref_cell_towers",
    "invoice_id": "invoices_valid",
}
_FOREIGN_KEYS = {
    "subscription_current": ("customer_id", "plan_id"),
    "invoices_valid": ("customer_id",),
    "payments_valid": ("customer_id", "invoice_id"),
    "usage_events_clean": ("customer_id", "tower_id"),
    "digital_events_clean": ("customer_id",),
}


def evaluate_rule(feed: Feed, parsed_df: DataFrame) -> DataFrame:
    """Evaluate the feed's rule, returning each row's arrival date and 0/1 pass and fail flags."""
    passed = feed.rule.holds().cast("int")
    return parsed_df.select(
        lit(feed.rule.name).alias("rule_name"),
        to_date(feed.arrival).alias("arrival_date"),
        passed.alias("passed_rows"),
    ).withColumn("failed_rows", 1 - F.col("passed_rows"))


def aggregate_rule_results(results: DataFrame) -> DataFrame:
    """Sum row-level and previously aggregated results by rule and arrival date."""
    passed = F.sum("passed_rows")
    failed = F.sum("failed_rows")
    return results.groupBy("rule_name", "arrival_date").agg(
        passed.alias("passed_rows"),
        failed.alias("failed_rows"),
        (failed / (passed + failed)).alias("failed_share"),
    )


def reject_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per rule and failing column, and how many fail on that column alone."""
    datasets = Datasets(spark, data_dir)
    failures = stack(
        feed.rejected(datasets[feed.bronze]).select(
            lit(feed.rule.name).alias("rule_name"),
            feed.rule.failed_columns().alias("causes"),
        )
        for feed in FEEDS
    )
    return (
        failures.withColumn("column_name", explode_outer("causes"))
        .groupBy("rule_name", "column_name")
        .agg(
            count("*").alias("failed_rows"),
            count_if(size("causes") == 1).alias("sole_cause_rows"),
        )
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's undeclared or mistyped fields and malformed lines, and when they occur."""
    datasets = Datasets(spark, data_dir)
    field = F.col("member")

    def detect_drift(feed_name: str) -> DataFrame:
        drift_type = (
            when(field.isNull(), "MALFORMED")
            .when(field.isin(RECORD_SCHEMAS[feed_name].names), "MISTYPED")
            .otherwise("UNDECLARED")
        )
        fields = coalesce(
            sorted_json_keys(F.col(RESCUED_DATA_COLUMN)), array(lit(None))
        )
        return (
            datasets[feed_name]
            .filter(F.col(RESCUED_DATA_COLUMN).isNotNull())
            .withColumn("member", explode(fields))
            .select(
                lit(feed_name).alias("feed"),
                drift_type.alias("kind"),
                coalesce(field, lit("")).alias("field_name"),
                "_source_file",
                "_ingested_at",
            )
        )

    return (
        stack(map(detect_drift, RECORD_SCHEMAS))
        .groupBy("feed", "kind", "field_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("_source_file").alias("file_count"),
            F.min("_ingested_at").alias("first_seen"),
            F.max("_ingested_at").alias("last_seen"),
        )
    )


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean records that reference a missing customer, plan, tower or invoice."""
    datasets = Datasets(spark, data_dir)
    foreign_keys = stack(
        datasets[name].unpivot(
            lit(name).alias("dataset"), list(columns), "column_name", "id"
        )
        for name, columns in _FOREIGN_KEYS.items()
    )
    parent_keys = stack(
        datasets[parent_table].unpivot(
            lit(True).alias("found"), column, "column_name", "id"
        )
        for column, parent_table in _REFERENCED_TABLES.items()
    )
    reference_counts = (
        foreign_keys.groupBy("dataset", "column_name", "id")
        .agg(count("*").alias("rows"))
        .join(parent_keys.distinct(), ["column_name", "id"], "left")
    )
    all_checks = literal_rows(
        spark,
        (
            {"dataset": name, "column_name": key}
            for name, keys in _FOREIGN_KEYS.items()
            for key in keys
        ),
    )
    orphan_rows = when(F.col("found").isNull(), F.col("rows"))
    return (
        stack([reference_counts, all_checks])
        .groupBy("dataset", "column_name")
        .agg(
            sum_or_zero("rows").alias("checked_rows"),
            sum_or_zero(orphan_rows).alias("orphan_rows"),
            count(orphan_rows).alias("orphan_values"),
        )
    )


def scan_for_emails(df: DataFrame) -> DataFrame:
    """Count non-null values and values containing an email address in each string column.

    A column is `exposed` if it contains email addresses but is not tagged as PII.
    """
    pii_columns = personal_columns(df)

    def profile_column(name: str) -> Column:
        col = F.col(name)
        return struct(
            lit(name).alias("column_name"),
            count(col).alias("filled_count"),
            count_if(col.contains("@") & col.rlike(_CONTAINS_EMAIL_PATTERN)).alias(
                "email_count"
            ),
            lit(name in pii_columns).alias("tagged"),
        )

    profiles = array(
        *(profile_column(name) for name, dtype in df.dtypes if dtype == "string")
    )
    return (
        df.agg(profiles.alias("columns"))
        .select(inline("columns"))
        .withColumn("exposed", (F.col("email_count") > 0) & ~F.col("tagged"))
    )


def pii_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the file feeds' bronze tables for email addresses, flagging those without a PII tag."""
    datasets = Datasets(spark, data_dir)
    return stack(
        scan_for_emails(datasets[feed.bronze]).select(
            lit(feed.bronze).alias("table_name"), "*"
        )
        for feed in FILE_FEEDS
    )
