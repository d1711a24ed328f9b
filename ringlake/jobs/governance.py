"""Data privacy jobs: sharing data without PII and erasing deleted customers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from ringlake.functions.json_text import extract_text
from ringlake.functions.values import sum_or_zero
from ringlake.operators.cdc import DELETE, OP
from ringlake.operators.frames import literal_rows, stack
from ringlake.operators.joins import skew_join
from ringlake.plans.datasets import Datasets
from ringlake.plans.feeds import CUSTOMERS, DIGITAL, FILE_FEEDS
from ringlake.plans.products import SHARED_COLUMNS, shared_view
from ringlake.session import run_in_parallel
from ringlake.sources.schemas import EXTRACT_SCHEMAS, LOOKUP_SCHEMAS
from ringlake.tables.lake import writing_to


def customer_360_safe(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    columns: Sequence[str] = SHARED_COLUMNS,
) -> DataFrame:
    """Publish the customer view for external consumers and return the published data.

    The `sharing/customer_360_safe` directory is plain Parquet and contains only current rows.
    Raises `PiiExposureError` before writing anything if any of `columns` is tagged as PII.
    """
    shared_df = shared_view(Datasets(spark, data_dir)["customer_360"], columns)
    with writing_to(spark, lake_dir, track="sharing") as lake:
        lake.table("customer_360_safe").replace(shared_df)
    return lake.read("customer_360_safe")


def deleted_customer_erasure(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a copy of each raw table, excluding customers whose latest CDC record is a delete.

    The input is not modified. Only the id and delete sequence number of each erased customer are
    retained. Lookup tables are also copied, so `refresh` can build a complete lake from the
    `purged` directory. Returns the original, erased and remaining row counts and the number of
    erased customers for each table.
    """
    datasets = Datasets(spark, data_dir)
    table_names = [feed.bronze for feed in FILE_FEEDS]
    deletes = CUSTOMERS.log.winners(datasets[CUSTOMERS.silver]).filter(
        col(OP) == DELETE
    )

    def read_with_customer_id(name: str) -> DataFrame:
        if name == DIGITAL.bronze:
            return datasets[name].withColumn(
                "customer_id", extract_text("raw_event", "$.customer_id")
            )
        return datasets[name]

    def purge_table(name: str) -> None:
        retained_df = skew_join(
            read_with_customer_id(name), erased_customers, "customer_id", "left_anti"
        )
        lake.table(f"{name}_purged").replace(
            retained_df.select(*EXTRACT_SCHEMAS[name].names)
        )

    with writing_to(spark, lake_dir, track="erasure") as lake:
        erasure_table = lake.table("erased_customers")
        erasure_table.replace(
            deletes.select("customer_id", col("sequence").alias("delete_sequence"))
        )
        erased_customers = erasure_table.read()
        lookup_tables = {
            name: lake.table(f"{name}_purged")
            for name in LOOKUP_SCHEMAS
            if datasets.has_raw(name)
        }
        run_in_parallel(
            spark,
            *(partial(purge_table, name) for name in table_names),
            *(
                partial(table.replace, datasets[name])
                for name, table in lookup_tables.items()
            ),
        )

    before_df = stack(
        read_with_customer_id(n).select(lit(n).alias("table_name"), "customer_id")
        for n in table_names
    )
    after_df = stack(
        lake.read(f"{n}_purged").select(lit(n).alias("table_name")) for n in table_names
    )
    customer_row_counts = before_df.groupBy("table_name", "customer_id").agg(
        count("*").alias("rows")
    )
    erased_row_count = when(col("delete_sequence").isNotNull(), col("rows"))
    summary_dfs = [
        customer_row_counts.join(erased_customers, "customer_id", "left"),
        after_df.groupBy("table_name").agg(count("*").alias("stored")),
        literal_rows(spark, ({"table_name": name} for name in table_names)),
    ]
    return (
        stack(summary_dfs)
        .groupBy("table_name")
        .agg(
            sum_or_zero("rows").alias("rows_before"),
            sum_or_zero(erased_row_count).alias("rows_erased"),
            sum_or_zero("stored").alias("rows_after"),
            count(erased_row_count).alias("customers_erased"),
        )
    )
