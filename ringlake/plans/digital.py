"""Payload analysis and campaign attribution for app and web events."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    is_variant_null,
    left,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from ringlake.functions.json_text import json_shape, extract_number, extract_text
from ringlake.functions.values import sum_amounts
from ringlake.operators.joins import as_of_join
from ringlake.operators.ranking import first_per_key
from ringlake.plans.datasets import Datasets
from ringlake.plans.feeds import DIGITAL_FIELDS
from ringlake.plans.lists import with_plan_terms
from ringlake.plans.subscriptions import is_active, build_periods
from ringlake.scratch import materialize

ATTRIBUTION_WINDOW = "168 HOURS"

# JSON paths of the known payload attributes.
_TEXT_PATHS = {
    "channel": "$.channel",
    "device_id": "$.device.id",
    "campaign_id": "$.campaign.id",
    "campaign_source": "$.campaign.source",
    "city": "$.geo.city",
    "geo_region": "$.geo.region",
    "first_trial": "$.trials[0].name",
}
_NUMBER_PATHS = {"accuracy_m": "$.geo.accuracy_m"}

# The JSON parser accepts 1,000 levels of nesting. LIMIT ALL disables Spark's recursion row limit.
_PAYLOAD_PATHS_SQL = """
WITH RECURSIVE node MAX RECURSION LEVEL 1002 AS (
    SELECT events, '$' AS json_path, parse_json(shape) AS value FROM {shapes}
    UNION ALL
    SELECT events, json_path || coalesce('.' || child.key, '[]'), child.value
    FROM node JOIN LATERAL variant_explode(node.value) AS child
)
SELECT * FROM node LIMIT ALL
"""


def has_payload() -> Column:
    """Return whether the payload is neither SQL null nor JSON null."""
    return col("payload").isNotNull() & ~is_variant_null("payload")


def extract_payload_attributes(
    events: DataFrame,
    text_paths: Mapping[str, str] = _TEXT_PATHS,
    number_paths: Mapping[str, str] = _NUMBER_PATHS,
) -> DataFrame:
    """Extract payload paths as typed columns, with null for missing or mistyped values."""
    return events.select(
        *DIGITAL_FIELDS,
        *(
            extract_text("payload", path).alias(name)
            for name, path in text_paths.items()
        ),
        *(
            extract_number("payload", path).alias(name)
            for name, path in number_paths.items()
        ),
    )


def digital_payload_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each digital event's channel, device, campaign and location into columns."""
    return extract_payload_attributes(Datasets(spark, data_dir)["digital_events_clean"])


def digital_payload_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload schema: each JSON path and type, and when it was first and last seen.

    Events are pre-aggregated by payload shape, so only distinct shapes are traversed.
    """
    shapes = (
        Datasets(spark, data_dir)["digital_events_clean"]
        .filter(has_payload())
        .select(json_shape("payload").alias("shape"), "event_time")
        .groupBy("shape")
        .agg(
            struct(
                sha2("shape", 256).alias("shape_id"),
                count("*").alias("count"),
                F.min("event_time").alias("first"),
                F.max("event_time").alias("last"),
            ).alias("events")
        )
    )
    first_char = left(to_json("value"), lit(1))
    value_type = (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        spark.sql(_PAYLOAD_PATHS_SQL, shapes=shapes)
        .select("json_path", value_type.alias("value_type"), "events.*")
        .distinct()
        .groupBy("json_path", "value_type")
        .agg(
            F.sum("count").alias("event_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's reach and new subscriptions using last-touch attribution.

    A subscription is attributed at its first activation, if the last touch is at most a week old.
    """
    datasets = Datasets(spark, data_dir)
    touches = materialize(
        extract_payload_attributes(datasets["digital_events_clean"])
        .select("event_id", "event_time", "customer_id", "campaign_id")
        .filter("campaign_id IS NOT NULL")
    )
    last_touches = first_per_key(
        touches, ["customer_id", "event_time"], [desc("event_id")]
    )
    timeline = last_touches.select(
        "customer_id",
        col("event_time").alias("since"),
        struct("campaign_id", "event_time").alias("state"),
    )
    active_periods = build_periods(datasets["subscription_changes_valid"]).filter(
        is_active()
    )
    activations = first_per_key(active_periods, ["subscription_id"], ["valid_from"])
    with_touch = as_of_join(
        activations, timeline, "customer_id", "valid_from", "subscription_id"
    )
    attributed = with_touch.filter(
        f"state.event_time >= valid_from - INTERVAL {ATTRIBUTION_WINDOW}"
    )
    conversions = (
        with_plan_terms(attributed, datasets["ref_plans"])
        .groupBy(col("state.campaign_id").alias("campaign_id"))
        .agg(count("*").alias("activations"), sum_amounts("fee").alias("activated_mrr"))
    )
    reach = touches.groupBy("campaign_id").agg(
        count("*").alias("touch_count"),
        count_distinct("customer_id").alias("customers_reached"),
    )
    return reach.join(conversions, "campaign_id", "left").fillna(
        0, ["activations", "activated_mrr"]
    )
