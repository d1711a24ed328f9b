"""Two-week forecast of daily events per network region and service, for capacity planning."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    dayofmonth,
    explode,
    last_day,
    least,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from ringlake.functions.traffic import usage_date
from ringlake.plans.datasets import Datasets
from ringlake.plans.lists import with_tower_site
from ringlake.scratch import materialize

# Half-life of the exponential decay applied to daily observation weights.
_HALF_LIFE_DAYS = 42
# Scale the trend to years, so that regularization prevents fitting a trend to just a few days.
_TREND_DAYS = 365
# History starts at this cumulative share of traffic; earlier events have faulty timestamps.
_OUTLIER_SHARE = 0.001
# Events per weekday at which a series' own seasonality has the same weight as the network's.
_SEASONALITY_PRIOR_EVENTS = 2_500


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 12, 15),
    days: int = 14,
) -> DataFrame:
    """Forecast daily events per tower region and service, starting at the cutoff.

    A Poisson regression fits the network-wide trend, weekly seasonality and month-boundary spikes,
    and the forecast is allocated top-down to each series. Pooling keeps small series from
    overfitting. Days without events count as 0, and there is no fallback for short histories.
    `actual_events` is the observed count and is never used as a model input.
    """
    datasets = Datasets(spark, data_dir)
    counts = materialize(
        with_tower_site(datasets["usage_events_clean"], datasets["ref_cell_towers"])
        .groupBy("region_id", "event_type", usage_date())
        .agg(count("*").alias("events"))
    ).select(struct("region_id", "event_type").alias("series"), "usage_date", "events")

    history = counts.filter(col("usage_date") < cutoff)
    age_days = datediff(history.agg(F.max("usage_date")).scalar(), "usage_date")
    history = history.withColumn("weight", F.pow(0.5, age_days / _HALF_LIFE_DAYS))
    forecast_dates = sequence(lit(cutoff), lit(cutoff + timedelta(days=days - 1)))
    future = _with_shares(history, explode(forecast_dates))
    return (
        _with_network_forecast(
            future,
            materialize(_aggregate_daily_network_events(history, cutoff)),
            cutoff,
        )
        .join(counts, ["series", "usage_date"], "left")
        .select(
            "series.*",
            "usage_date",
            (col("share") * col("prediction")).alias("forecast_events"),
            zeroifnull("events").alias("actual_events"),
        )
    )


def _with_shares(history: DataFrame, usage_dates: Column) -> DataFrame:
    """Estimate each series' `share` of network events on each date.

    Uses the series' share for that weekday, shrunk towards its overall share when volume is low.
    """
    weighted_sum = F.sum(col("events") * col("weight"))
    weekday = F.weekday("usage_date").alias("weekday")
    series_totals = history.groupBy("series").agg(weighted_sum.alias("overall"))
    overall_share = col("overall") / history.agg(weighted_sum).scalar()
    share = (zeroifnull("own") + _SEASONALITY_PRIOR_EVENTS) / (
        zeroifnull("network") + _SEASONALITY_PRIOR_EVENTS / overall_share
    )
    series_weekday_totals = history.groupBy("series", weekday).agg(
        weighted_sum.alias("own")
    )
    return (
        series_totals.withColumn("usage_date", usage_dates)
        .select("*", weekday)
        .join(series_weekday_totals, ["series", "weekday"], "left")
        .join(
            history.groupBy(weekday).agg(weighted_sum.alias("network")),
            "weekday",
            "left",
        )
        .select("series", "usage_date", share.alias("share"))
    )


def _aggregate_daily_network_events(history: DataFrame, cutoff: date) -> DataFrame:
    """Return daily event totals as `label`, zero-filled from the start of history to the cutoff."""
    daily = history.groupBy("usage_date", "weight").agg(F.sum("events").alias("label"))
    traffic = F.sum(col("label") * col("weight"))
    end_date = lit(cutoff - timedelta(days=1))
    # Unpartitioned windows are safe here because there is only one row per day.
    cum_share = traffic.over(Window.orderBy("usage_date")) / traffic.over(
        Window.partitionBy()
    )
    trimmed = daily.withColumn("passed", cum_share).filter(
        col("passed") >= _OUTLIER_SHARE
    )
    days = sequence(least(F.min("usage_date"), end_date), end_date)
    calendar = trimmed.agg(days.alias("days")).select(
        explode("days").alias("usage_date")
    )
    return calendar.join(daily, "usage_date", "left").select(
        "usage_date",
        zeroifnull("label").alias("label"),
        F.pow(0.5, datediff(end_date, "usage_date") / _HALF_LIFE_DAYS).alias("weight"),
    )


def _with_network_forecast(
    future: DataFrame, daily_totals: DataFrame, cutoff: date
) -> DataFrame:
    """Fit a Poisson regression and add the network-wide event forecast as `prediction`."""
    features = _build_calendar_features(cutoff)
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=1e-4, tol=1e-4
    )
    model = regression.fit(daily_totals.withColumn("features", features))
    return model.transform(future.withColumn("features", features))


def _build_calendar_features(cutoff: date) -> Column:
    day = col("usage_date")
    flags = [F.weekday(day) == weekday for weekday in range(7)]
    flags += [day == last_day(day), dayofmonth(day) == 1]
    trend = datediff(day, lit(cutoff)) / _TREND_DAYS
    return array_to_vector(array(trend, *(flag.cast("double") for flag in flags)))
