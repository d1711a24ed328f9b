"""Predict which of a month's invoices will not be paid in full within 30 days."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    zeroifnull,
)

from ringlake.functions.months import first_month_from, month_of
from ringlake.models.scoring import score_unlabelled, smoothed_share
from ringlake.operators.frames import stack
from ringlake.operators.joins import skew_join
from ringlake.operators.series import monthly_window
from ringlake.plans.billing import PAYMENT_TERM_DAYS, settlements
from ringlake.plans.datasets import Datasets
from ringlake.scratch import materialize

_MONTH_KEYS = ["customer_id", "month_start"]
_HISTORY_COLUMNS = ("invoices", "late", "days_taken", "attempts", "failures")


def late_payment_risk(
    spark: SparkSession, data_dir: str, month: date = date(2025, 11, 1)
) -> DataFrame:
    """Predict the late-payment probability of each invoice in `month`, as of the month's start.

    The model is trained on earlier invoices that were due by then, each with the customer's
    payment history as of the start of its invoice month. `paid_late` is the actual outcome and is
    never used as a model input.
    """
    datasets = Datasets(spark, data_dir)
    cutoff = month.replace(day=1)
    invoices = datasets["invoices_valid"]
    payments = datasets["payments_valid"]
    known_payments = payments.filter(col("payment_time") < cutoff)
    training = (
        settlements(invoices.filter(col("invoice_date") < cutoff), known_payments)
        .filter(_due_date() <= cutoff)
        .withColumn("label", _is_late())
    )
    to_score = (
        settlements(invoices, payments)
        .filter(month_of("invoice_date") == cutoff)
        .withColumn("paid_late", _is_late())
        .select("invoice_id", "customer_id", "invoice_date", "amount", "paid_late")
    )
    invoice_month = month_of("invoice_date")
    examples = materialize(stack([training, to_score])).withColumn(
        "month_start", invoice_month
    )
    features = [
        smoothed_share("late", "invoices", 0.15),
        smoothed_share("days_taken", "invoices", PAYMENT_TERM_DAYS / 2),
        smoothed_share("failures", "attempts", 0.1),
        1 / (zeroifnull("invoices") + 1),
        log1p("amount"),
        col("amount") == 0,
    ]
    enriched = skew_join(
        examples, _build_payment_history(examples, known_payments), _MONTH_KEYS
    )
    return score_unlabelled(enriched, features).select(
        "invoice_id",
        "customer_id",
        "amount",
        col("score").alias("late_score"),
        "paid_late",
    )


def _due_date() -> Column:
    return date_add("invoice_date", PAYMENT_TERM_DAYS)


def _is_late() -> Column:
    return (col("amount") > 0) & coalesce(col("settled_at") >= _due_date(), lit(True))


def _build_payment_history(examples: DataFrame, payments: DataFrame) -> DataFrame:
    """Build each customer's cumulative payment history as of the start of each billing month."""
    days_to_pay = least(datediff("settled_at", "invoice_date"), lit(PAYMENT_TERM_DAYS))
    outcomes = examples.filter("label IS NOT NULL").select(
        "customer_id",
        first_month_from(_due_date()).alias("month_start"),
        lit(1).alias("invoices"),
        col("label").cast("int").alias("late"),
        greatest(days_to_pay, lit(0)).alias("days_taken"),
    )
    attempts = payments.select(
        "customer_id",
        add_months(month_of("payment_time"), 1).alias("month_start"),
        lit(1).alias("attempts"),
        (col("status") == "FAILED").cast("int").alias("failures"),
    )
    return (
        stack([outcomes, attempts, examples.select(*_MONTH_KEYS)])
        .groupBy(*_MONTH_KEYS)
        .agg(
            *(
                F.sum(F.sum(name)).over(monthly_window("customer_id")).alias(name)
                for name in _HISTORY_COLUMNS
            )
        )
    )
