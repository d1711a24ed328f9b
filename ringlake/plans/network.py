"""Network usage and traffic anomaly reports for cell towers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lead,
    least,
    sequence,
    sqrt,
    struct,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from ringlake.functions.traffic import total_event_bytes, usage_date
from ringlake.functions.values import sum_or_zero
from ringlake.plans.datasets import Datasets
from ringlake.plans.lists import with_tower_site
from ringlake.plans.products import with_current_region

BASELINE_DAYS = 28
MIN_EVENT_DEVIATION = 3
Z_SCORE_THRESHOLD = 3


def network_usage_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic and visitor events by tower region, city and technology.

    A visitor is a current customer whose region differs from the tower's.
    """
    datasets = Datasets(spark, data_dir)
    site_cols = ("region_id", "city", "technology")
    customer_usage = (
        with_tower_site(datasets["usage_events_clean"], datasets["ref_cell_towers"])
        .groupBy(usage_date(), *site_cols, "customer_id")
        .agg(F.count("*").alias("events"), F.sum(total_event_bytes()).alias("bytes"))
    )
    visitor_events = when(col("region") != col("region_id"), col("events"))
    metrics = {
        "event_count": F.sum("events"),
        "customer_count": F.count("*"),
        "total_bytes": F.sum("bytes"),
        "visitor_events": sum_or_zero(visitor_events),
    }
    regions = (
        datasets["ref_regions"]
        .groupBy("region_id")
        .agg(F.max("region_name").alias("region_name"))
    )
    return (
        with_current_region(customer_usage, datasets["customer_current"])
        .groupBy("usage_date", *site_cols)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(regions, "region_id", "left")
        .select(
            "usage_date", "region_id", "region_name", "city", "technology", *metrics
        )
    )


def tower_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous daily event counts per tower against a trailing four-week baseline.

    A day is flagged if it differs from the baseline mean by at least three events and more than
    three standard deviations. Days without events count as 0 so that outages are detected.
    """
    count = col("event_count").cast("decimal(15,0)")
    daily_counts = _daily_tower_counts(
        Datasets(spark, data_dir)["usage_events_clean"]
    ).withColumns(
        {"total": _baseline_sum(count), "squares": _baseline_sum(count * count)}
    )
    # Scaling by the baseline length keeps deviation and variance integral for exact comparisons.
    scaled_deviation = count * BASELINE_DAYS - col("total")
    scaled_variance = col("squares") * BASELINE_DAYS - col("total") * col("total")
    return daily_counts.filter(
        col("has_baseline")
        & (F.abs(scaled_deviation) >= MIN_EVENT_DEVIATION * BASELINE_DAYS)
        & (scaled_deviation * scaled_deviation > scaled_variance * Z_SCORE_THRESHOLD**2)
    ).select(
        "tower_id",
        date_from_unix_date("day").alias("usage_date"),
        "event_count",
        (col("total").cast("double") / BASELINE_DAYS).alias("baseline_mean"),
        (sqrt(scaled_variance) / BASELINE_DAYS).alias("baseline_stddev"),
        when(scaled_deviation > 0, "HIGH").otherwise("LOW").alias("direction"),
    )


def _baseline_sum(value: Column) -> Column:
    """Sum `value` per tower over the preceding `BASELINE_DAYS` days.

    Subtracts two cumulative sums because Spark would recompute a sliding frame for every row.
    """
    window = Window.partitionBy("tower_id").orderBy("day")

    def cumulative_sum(days_ago: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return zeroifnull(F.sum(value).over(frame))

    return cumulative_sum(1) - cumulative_sum(BASELINE_DAYS + 1)


def _daily_tower_counts(usage: DataFrame) -> DataFrame:
    """Count events per tower and epoch day, zero-filling missing days whose baseline has events."""
    day = col("day")
    event_days = usage.select("tower_id", unix_date(to_date("event_time")).alias("day"))
    bounds = event_days.agg(
        struct(F.min(day).alias("first"), F.max(day).alias("last"))
    ).scalar()
    next_active_day = lead(day).over(Window.partitionBy("tower_id").orderBy(day))
    return (
        event_days.groupBy("tower_id", "day")
        .agg(F.count("*").alias("events"))
        .withColumn("span", bounds)
        .withColumn(
            "through", least(next_active_day - 1, day + BASELINE_DAYS, "span.last")
        )
        .select("*", explode(sequence(day, "through")).alias("filled_day"))
        .select(
            "tower_id",
            col("filled_day").alias("day"),
            when(col("filled_day") == day, col("events"))
            .otherwise(0)
            .alias("event_count"),
            (col("filled_day") >= col("span.first") + BASELINE_DAYS).alias(
                "has_baseline"
            ),
        )
    )
