"""Monthly time series. Windows are safe from skew, as the number of months bounds rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    explode,
    lead,
    least,
    posexplode,
    when,
)

from ringlake.functions.months import month_range


def monthly_window(*keys: str) -> WindowSpec:
    """Return the window for a series with at most one row per key and `month_start`."""
    return Window.partitionBy(*keys).orderBy("month_start")


def forward_fill_months(
    df: DataFrame, keys: Sequence[str], last_month: Column, flows: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill missing months for each key, up to and including `last_month`.

    Filled rows copy the previous month's values, except for the columns in `flows`, which measure
    activity within a month and are set to 0.
    """
    gap_end = add_months(lead("month_start").over(monthly_window(*keys)), -1)
    months = month_range(col("month_start"), col("_through"))
    filled_df = df.withColumn("_through", least(gap_end, last_month)).select(
        *df.columns, posexplode(months).alias("_repeat", "_month")
    )
    flow_exprs = {
        name: when(col("_repeat") == 0, col(name)).otherwise(0) for name in flows
    }
    return filled_df.withColumns(flow_exprs | {"month_start": col("_month")}).select(
        *df.columns
    )


def explode_months(
    intervals: DataFrame, calendar: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Explode each interval into one row per `month_start` of `calendar` in [`start`, `end`).

    A null `end` means the interval is open-ended. Only months present in `calendar` are used, so
    an outlier date far in the future adds just one month.
    """
    months = calendar.agg(collect_set("month_start")).scalar()
    in_range = F.filter(
        "_months", lambda month: (month >= start) & (end.isNull() | (month < end))
    )
    return intervals.withColumn("_months", months).withColumn(
        "month_start", explode(in_range)
    )
