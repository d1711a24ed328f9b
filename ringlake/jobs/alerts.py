"""Alerts for customers who are approaching or have reached their data allowance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, unix_date

from ringlake.functions.months import month_of
from ringlake.functions.traffic import total_event_bytes
from ringlake.jobs.bronze import load_list
from ringlake.jobs.flows import refine_feed, track_current
from ringlake.operators.frames import stack
from ringlake.operators.joins import skew_join
from ringlake.operators.ordered import SkewAwareWindow, sum_before
from ringlake.plans.feeds import SUBSCRIPTIONS, USAGE
from ringlake.plans.lists import with_plan_terms
from ringlake.plans.subscriptions import is_active
from ringlake.plans.usage import null_if_uncapped
from ringlake.scratch import materialize
from ringlake.session import run_in_parallel
from ringlake.streaming.runs import run_available_now
from ringlake.tables.lake import Lake, writing_to
from ringlake.tables.merge import merge, read_rows_for_keys
from ringlake.tables.table import DAY, Batch, Table

THRESHOLDS_PCT = (80, 100)

_MONTH_KEYS = ["customer_id", "month_start"]
_ALERT_KEYS = [*_MONTH_KEYS, "threshold_pct"]


def get_current_allowances(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return `allowance_bytes` for customers whose active subscriptions total a positive cap."""
    return (
        with_plan_terms(subscriptions.filter(is_active()), plans)
        .groupBy("customer_id")
        .agg(null_if_uncapped(F.sum("allowance")).alias("allowance_bytes"))
        .filter(col("allowance_bytes") > 0)
    )


def allowance_alerts_stream(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Find the events at which each customer's monthly data usage hit 80% and 100% of the cap."""
    with writing_to(spark, lake_dir) as lake:
        run_in_parallel(
            spark,
            lambda: refine_feed(lake, USAGE, data_dir),
            lambda: refine_feed(lake, SUBSCRIPTIONS, data_dir, then=[track_current]),
            lambda: load_list(lake, "ref_plans", data_dir),
        )
        raise_alerts(lake)
    return lake.read("allowance_alerts")


def raise_alerts(lake: Lake) -> None:
    """Upsert alerts from the silver usage stream, keeping monthly customer totals across batches.

    The totals determine which alerts are due. Events are sorted only for those customer-months,
    to find the one that crossed the threshold. An alert is recomputed when a late-arriving event
    predates it, and all of a customer's months are re-evaluated when their allowance changes.
    The result is therefore independent of how the inputs were batched.
    """
    alerts_table = lake.table("allowance_alerts")
    totals_table = alerts_table.side_table("monthly_totals")
    allowances_table = alerts_table.side_table("allowances")
    _store_allowances(lake, allowances_table, alerts_table)
    allowances = (
        allowances_table.read().filter("allowance_bytes IS NOT NULL").drop("changed")
    )

    def process_batch(events: DataFrame, batch: Batch) -> None:
        batch_totals = materialize(
            _select_data_events(events)
            .groupBy(*_MONTH_KEYS)
            .agg(
                F.sum("bytes").alias("used_bytes"),
                F.min("event_time").alias("earliest_new"),
            )
        )
        merge(
            totals_table,
            "customer_id",
            batch_totals,
            lambda existing: _update_monthly_totals(batch_totals, existing),
            batch,
        )
        updated_totals = read_rows_for_keys(
            totals_table, "customer_id", batch_totals
        ).filter("earliest_new IS NOT NULL")
        due_alerts = materialize(
            _find_due_alerts(
                updated_totals,
                allowances,
                read_rows_for_keys(alerts_table, "customer_id", batch_totals),
            )
        )
        new_alerts = _find_threshold_crossings(lake.read(USAGE.silver), due_alerts)

        def upsert(existing: DataFrame | None) -> DataFrame:
            return (
                new_alerts
                if existing is None
                else stack([new_alerts, existing.join(due_alerts, _ALERT_KEYS, "anti")])
            )

        merge(alerts_table, "customer_id", due_alerts, upsert, batch)

    run_available_now(lake.stream(USAGE.silver), alerts_table, process_batch)

    changed_allowances = allowances_table.read().filter("changed")
    if (
        not alerts_table.latest().holds(_get_allowance_batch(allowances_table))
        and not changed_allowances.isEmpty()
    ):
        due_alerts = materialize(
            _find_due_alerts(
                read_rows_for_keys(totals_table, "customer_id", changed_allowances),
                allowances,
                None,
            )
        )
        new_alerts = _find_threshold_crossings(lake.read(USAGE.silver), due_alerts)
        merge(
            alerts_table,
            "customer_id",
            changed_allowances,
            lambda _: new_alerts,
            _get_allowance_batch(allowances_table),
        )


def _get_allowance_batch(allowances_table: Table) -> Batch:
    """Return the batch identifier used to apply the latest allowances version to the alerts."""
    return Batch("allowances", allowances_table.latest().number)


def _store_allowances(lake: Lake, allowances_table: Table, alerts_table: Table) -> None:
    """Store current allowances. A row stays flagged `changed` until its alerts are recomputed."""
    sources = (SUBSCRIPTIONS.current, "ref_plans")
    input_versions = {name: lake.table(name).latest().number for name in sources}
    if allowances_table.latest().notes.get("inputs") == input_versions:
        return
    current_df = get_current_allowances(*map(lake.read, input_versions))
    has_changed = lit(False)
    if allowances_table.exists():
        previous_df = allowances_table.read().toDF(
            "customer_id", "before", "was_changed"
        )
        current_df = current_df.join(previous_df, "customer_id", "full")
        is_pending = lit(
            not alerts_table.latest().holds(_get_allowance_batch(allowances_table))
        ) & col("was_changed")
        has_changed = ~col("allowance_bytes").eqNullSafe(col("before")) | is_pending
    flagged_df = current_df.select(
        "customer_id", "allowance_bytes", has_changed.alias("changed")
    )
    allowances_table.replace(
        flagged_df.filter("changed OR allowance_bytes IS NOT NULL"),
        notes={"inputs": input_versions},
    )


def _select_data_events(usage: DataFrame) -> DataFrame:
    return usage.filter(col("event_type") == "DATA").select(
        "customer_id",
        month_of("event_time").alias("month_start"),
        "event_time",
        "event_id",
        total_event_bytes().alias("bytes"),
    )


def _update_monthly_totals(
    batch_totals: DataFrame, existing_totals: DataFrame | None
) -> DataFrame:
    """Add a batch to the monthly totals. `earliest_new` is null for months not in the batch."""
    if existing_totals is None:
        return batch_totals
    return (
        stack([batch_totals, existing_totals.drop("earliest_new")])
        .groupBy(*_MONTH_KEYS)
        .agg(
            F.sum("used_bytes").alias("used_bytes"),
            F.min("earliest_new").alias("earliest_new"),
        )
    )


def _reaches_threshold(used_bytes: Column) -> Column:
    allowance = col("allowance_bytes").cast("decimal(20,0)")
    return used_bytes.cast("decimal(20,0)") * 100 >= allowance * col("threshold_pct")


def _find_due_alerts(
    monthly_totals: DataFrame, allowances: DataFrame, existing_alerts: DataFrame | None
) -> DataFrame:
    due_alerts = (
        monthly_totals.join(allowances, "customer_id")
        .withColumn("threshold_pct", explode(lit(list(THRESHOLDS_PCT))))
        .filter(_reaches_threshold(col("used_bytes")))
    )
    if existing_alerts is not None:
        due_alerts = due_alerts.join(
            existing_alerts.select(*_ALERT_KEYS, "event_time"), _ALERT_KEYS, "left"
        ).filter(
            col("event_time").isNull() | (col("earliest_new") <= col("event_time"))
        )
    return due_alerts.select(*_ALERT_KEYS, "allowance_bytes")


def _find_threshold_crossings(usage: DataFrame, due_alerts: DataFrame) -> DataFrame:
    """Find the first event at which the monthly running total reaches each alert's threshold."""
    # Collect the affected months as literals to enable partition pruning.
    (months,) = due_alerts.agg(collect_set(unix_date("month_start"))).first()
    events = _select_data_events(usage.filter(unix_date(month_of(DAY)).isin(months)))
    matched_events = materialize(
        skew_join(events, due_alerts.select(*_MONTH_KEYS), _MONTH_KEYS, "left_semi")
    )
    window = SkewAwareWindow(matched_events, _MONTH_KEYS, ["event_time", "event_id"])
    running_totals = window.annotate(
        matched_events, used_before=sum_before(col("bytes"))
    )
    used_bytes = col("used_before") + col("bytes")
    return (
        skew_join(running_totals, due_alerts, _MONTH_KEYS, "inner")
        .filter(
            _reaches_threshold(used_bytes) & ~_reaches_threshold(col("used_before"))
        )
        .select(
            *_ALERT_KEYS,
            "event_id",
            "event_time",
            used_bytes.alias("used_bytes"),
            "allowance_bytes"
        )
    )
