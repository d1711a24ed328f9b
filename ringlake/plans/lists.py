"""Reference table lookups, deduplicated by id to prevent join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, zeroifnull

from ringlake.functions.values import cents
from ringlake.operators.joins import skew_join
from ringlake.operators.ranking import first_per_key

BYTES_PER_GB = 1_000_000_000


def plan_terms(plans: DataFrame) -> DataFrame:
    """Return each plan's maximum `fee` and maximum `allowance` in bytes, each null if missing."""
    return plans.groupBy("plan_id").agg(
        cents(F.max("monthly_fee")).alias("fee"),
        (F.max("data_gb").cast("bigint") * BYTES_PER_GB).alias("allowance"),
    )


def with_plan_terms(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the plan's `fee` (0 if missing) and `allowance` (null if uncapped)."""
    return skew_join(df, plan_terms(plans), "plan_id").withColumn(
        "fee", zeroifnull("fee")
    )


def with_tower_site(df: DataFrame, towers: DataFrame) -> DataFrame:
    """Add the tower's `region_id`, `city` and `technology` as of its latest technology upgrade."""
    latest_first = [
        desc_nulls_last(name) for name in ("technology", "region_id", "city")
    ]
    return skew_join(df, first_per_key(towers, ["tower_id"], latest_first), "tower_id")
