"""Incrementally maintain subscription counts and revenue per plan from the CDC stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from ringlake.functions.values import AMOUNT_TOTAL_TYPE
from ringlake.jobs.bronze import load_list, resolve_raw_source
from ringlake.operators.frames import stack
from ringlake.plans.feeds import SUBSCRIPTION_STATUSES, SUBSCRIPTIONS
from ringlake.plans.lists import with_plan_terms
from ringlake.streaming.cdc import apply_changes, merge_current
from ringlake.streaming.runs import run_available_now
from ringlake.tables.lake import writing_to
from ringlake.tables.merge import read_rows_for_keys
from ringlake.tables.table import Batch, Table, without_tombstones

_STATUS_COUNT_COLUMNS = {
    status: f"{status.lower()}_count" for status in SUBSCRIPTION_STATUSES
}


def plan_revenue_live(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Return each plan's current subscription counts by status and active monthly revenue."""
    with writing_to(spark, lake_dir) as lake:
        load_list(lake, "ref_plans", data_dir)
        source = resolve_raw_source(lake, SUBSCRIPTIONS.bronze, data_dir)
        changes_df = SUBSCRIPTIONS.cleaned(source(in_steps=True))
        track_plan_revenue(
            changes_df, lake.table("ref_plans"), lake.table("plan_revenue")
        )
    return lake.read("plan_revenue")


def track_plan_revenue(
    changes_df: DataFrame, plans_table: Table, summary_table: Table
) -> None:
    """Update the summary from a stream of valid changes without recounting all subscriptions.

    For each subscription in a batch, subtract its previous state from the counts and add its new
    state. If the plan lookup table has changed, recompute revenue from the stored counts.
    """
    plans_version = plans_table.latest()
    plans_df = plans_table.read(plans_version)
    lineage = {"inputs": {"ref_plans": plans_version.number}}
    change_log = SUBSCRIPTIONS.log
    state_table = summary_table.side_table("subscriptions")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        previous_df = read_rows_for_keys(state_table, change_log.key, batch_df)
        count_dfs = [
            _compute_count_deltas(apply_changes(change_log, previous_df, batch_df), 1)
        ]
        if previous_df is not None:
            count_dfs += [_compute_count_deltas(previous_df, -1), summary_table.read()]
        summary_table.replace(
            _aggregate_plan_revenue(stack(count_dfs), plans_df), batch, lineage
        )
        # Write state last so that a batch replayed before this point reads the same previous state.
        merge_current(state_table, change_log, batch_df, batch)

    run_available_now(changes_df, summary_table, write_batch)
    if summary_table.latest().notes.get("inputs") != lineage["inputs"]:
        summary_table.replace(
            _aggregate_plan_revenue(summary_table.read(), plans_df), notes=lineage
        )


def _compute_count_deltas(state_df: DataFrame, sign: int) -> DataFrame:
    delta_columns = [
        when(col("status") == status, sign).otherwise(0).alias(name)
        for status, name in _STATUS_COUNT_COLUMNS.items()
    ]
    return without_tombstones(state_df).select("plan_id", *delta_columns)


def _aggregate_plan_revenue(counts_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    count_columns = list(_STATUS_COUNT_COLUMNS.values())
    totals_df = counts_df.groupBy("plan_id").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    revenue = (col("active_count") * col("fee")).cast(AMOUNT_TOTAL_TYPE)
    return with_plan_terms(
        totals_df.filter(greatest(*count_columns) > 0), plans_df
    ).select("plan_id", *count_columns, revenue.alias("monthly_revenue"))
