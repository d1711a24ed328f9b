"""Match the payment stream to the invoice stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, to_date, unix_date

from ringlake.jobs.bronze import resolve_raw_source
from ringlake.operators.frames import cached, stack
from ringlake.operators.joins import skew_join
from ringlake.operators.layout import cluster_by_day
from ringlake.plans.billing import PAYMENT_TERM_DAYS
from ringlake.plans.feeds import INVOICES, PAYMENTS
from ringlake.streaming.runs import run_available_now
from ringlake.tables.lake import writing_to
from ringlake.tables.table import DAY, Batch, Table

_INVOICE_COLUMNS = ("invoice_id", "customer_id", "invoice_date", "invoice_amount")
_PAYMENT_COLUMNS = ("invoice_id", "payment_id", "payment_time", "payment_amount")


def invoice_payment_stream_match(
    spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Join each invoice row to the successful payments made on it within 30 days."""
    with writing_to(spark, lake_dir) as lake:
        invoices_df, payments_df = (
            feed.cleaned(resolve_raw_source(lake, feed.bronze, data_dir)(in_steps=True))
            for feed in (INVOICES, PAYMENTS)
        )
        match_payments(invoices_df, payments_df, lake.table("invoice_payment_matches"))
    return lake.read("invoice_payment_matches")


def match_payments(
    invoices_df: DataFrame, payments_df: DataFrame, matches_table: Table
) -> None:
    """Incrementally join the two streams and append new matches, regardless of arrival order.

    Either side can be months late, so no watermark could safely evict stream-stream join state.
    Rows are buffered in a state table instead, and each batch reads only the days it can match.
    """
    state_table = matches_table.side_table("waiting")
    billed_df = invoices_df.withColumnRenamed("amount", "invoice_amount")
    paid_df = payments_df.filter("status = 'SUCCESS'").withColumnRenamed(
        "amount", "payment_amount"
    )
    combined_df = stack(
        [
            billed_df.select(*_INVOICE_COLUMNS, col("invoice_date").alias(DAY)),
            paid_df.select(*_PAYMENT_COLUMNS, to_date("payment_time").alias(DAY)),
        ]
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df) as new_df:
            matches_df = _join_invoices_to_payments(new_df, new_df)
            if state_table.exists():
                state_df = state_table.read().filter(
                    unix_date(DAY).isin(_get_candidate_days(new_df))
                )
                matches_df = stack(
                    [
                        matches_df,
                        _join_invoices_to_payments(new_df, state_df),
                        _join_invoices_to_payments(state_df, new_df),
                    ]
                )
            matches_table.append(matches_df, batch)
            # Write state last so that a replayed batch does not match against its own stored rows.
            state_table.append(cluster_by_day(new_df, DAY, "invoice_id"), batch)

    run_available_now(combined_df, matches_table, write_batch)


def _get_candidate_days(df: DataFrame) -> list[int]:
    """Return the epoch days that could contain a match. The date range bounds the result size."""
    start_day = unix_date(DAY) - col("payment_id").isNotNull().cast("int") * (
        PAYMENT_TERM_DAYS - 1
    )
    start_days = df.select(start_day).distinct().collect()
    return sorted(
        {
            start + offset
            for (start,) in start_days
            for offset in range(PAYMENT_TERM_DAYS)
        }
    )


def _join_invoices_to_payments(
    invoice_source_df: DataFrame, payment_source_df: DataFrame
) -> DataFrame:
    invoices_df = invoice_source_df.filter("payment_id IS NULL").select(
        *_INVOICE_COLUMNS
    )
    payments_df = payment_source_df.filter("payment_id IS NOT NULL").select(
        *_PAYMENT_COLUMNS
    )
    return (
        skew_join(invoices_df, payments_df, "invoice_id", "inner")
        .withColumn("days_to_pay", datediff("payment_time", "invoice_date"))
        .filter(col("days_to_pay").between(0, PAYMENT_TERM_DAYS - 1))
    )
