"""Lake inspection: dataset inventory, unused folders and ad hoc SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from ringlake.operators.privacy import personal_columns
from ringlake.tables.lake import Lake

_INVENTORY_SCHEMA = (
    "dataset string, layer string, version int, personal_columns array<string>,"
    " input_versions map<string,int>, description string"
)


def inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List stored datasets with their layer, version, PII columns and, for gold, input versions."""
    lake = Lake(spark, lake_dir)

    def describe_dataset(name: str) -> tuple:
        version = lake.table(name).latest()
        layer, inputs, description = map(
            version.notes.get, ("layer", "inputs", "description")
        )
        return (
            name,
            layer,
            version.number,
            personal_columns(lake.read(name)),
            inputs,
            description,
        )

    return spark.createDataFrame(
        map(describe_dataset, lake.stored()), _INVENTORY_SCHEMA
    )


def unused_folders(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List folders left by old versions and abandoned writes, for a retention job to remove."""
    lake = Lake(spark, lake_dir)
    rows = [
        (name, folder.path)
        for name in lake.stored()
        for folder in lake.table(name).unused_folders()
    ]
    return spark.createDataFrame(rows, "dataset string, folder string")


def sql(
    spark: SparkSession, lake_dir: str, query: str, entitled: bool = False
) -> DataFrame:
    """Run Spark SQL over the stored datasets, masking PII unless `entitled` is true."""
    Lake(spark, lake_dir).create_views(entitled)
    return spark.sql(query)
