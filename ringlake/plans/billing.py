"""Invoice reconciliation against payments and subscriptions, with re-sent records deduplicated."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    datediff,
    desc,
    explode,
    lead,
    lit,
    to_date,
    when,
    zeroifnull,
)

from ringlake.functions.months import month_of
from ringlake.functions.values import AMOUNT_TOTAL_TYPE, sum_amounts, sum_or_zero
from ringlake.operators.frames import stack
from ringlake.operators.joins import skew_join
from ringlake.operators.ordered import SkewAwareWindow, sum_before
from ringlake.operators.ranking import first_per_key
from ringlake.operators.series import monthly_window, explode_months
from ringlake.plans.datasets import Datasets
from ringlake.plans.subscriptions import customer_mrr, build_periods

PAYMENT_TERM_DAYS = 30


def latest_invoices(invoices: DataFrame) -> DataFrame:
    """Return the last ingested version of each invoice, since corrections reuse the invoice ID."""
    latest_first = [
        desc(name) for name in ("_ingested_at", "amount", "invoice_date", "customer_id")
    ]
    return first_per_key(invoices, ["invoice_id"], latest_first).select(
        "invoice_id", "customer_id", "invoice_date", "amount"
    )


def successful_payments(payments: DataFrame) -> DataFrame:
    """Return the earliest SUCCESS record for each payment."""
    earliest_first = ["payment_time", "amount", "invoice_id", "customer_id"]
    successful_df = payments.filter(col("status") == "SUCCESS")
    return first_per_key(successful_df, ["payment_id"], earliest_first).select(
        "payment_id", "invoice_id", "customer_id", "payment_time", "amount"
    )


def invoice_balances(
    invoices: DataFrame, payments: DataFrame, cutoff_date: date | None = None
) -> DataFrame:
    """Return each invoice with its `balance` after payments, through `cutoff_date` if given."""
    applied_payments = successful_payments(payments)
    if cutoff_date is not None:
        applied_payments = applied_payments.filter(
            to_date("payment_time") <= cutoff_date
        )
    payment_totals = applied_payments.groupBy("invoice_id").agg(
        F.sum("amount").alias("paid")
    )
    return (
        latest_invoices(invoices)
        .join(payment_totals, "invoice_id", "left")
        .withColumn(
            "balance", (col("amount") - zeroifnull("paid")).cast(AMOUNT_TOTAL_TYPE)
        )
    )


def settlements(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each invoice with its paid amount, balance, status and time first paid in full."""
    amount = col("amount")
    debits = latest_invoices(invoices).select(
        "*", col("invoice_id").alias("entry_id"), (-amount).alias("entry")
    )
    credits = successful_payments(payments).select(
        "invoice_id",
        "payment_time",
        col("payment_id").alias("entry_id"),
        amount.alias("entry"),
    )
    # An invoice has a null payment_time, so it sorts first, followed by its payments in order.
    ledger = stack([debits, credits])
    window = SkewAwareWindow(
        ledger, ["invoice_id"], ["payment_time", "entry_id"], sample_by=["entry_id"]
    )
    is_settled = col("brought_forward") + col("entry") >= 0
    invoice_totals = (
        window.annotate(ledger, brought_forward=sum_before(col("entry")))
        .groupBy("invoice_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("customer_id", "invoice_date", "amount")
            ),
            sum_amounts(when(amount.isNull(), col("entry"))).alias("paid_amount"),
            sum_amounts(-col("entry")).alias("balance"),
            F.min(when(is_settled, col("payment_time"))).alias("settled_at"),
        )
    )
    settlement_status = (
        when(col("balance") == 0, "PAID")
        .when(col("balance") < 0, "OVERPAID")
        .when(col("paid_amount") == 0, "UNPAID")
        .otherwise("PARTIAL")
    )
    return invoice_totals.filter(amount.isNotNull()).withColumn(
        "settlement", settlement_status
    )


def invoice_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's status (PAID, OVERPAID, PARTIAL or UNPAID) and settlement time."""
    data = Datasets(spark, data_dir)
    return settlements(data["invoices_valid"], data["payments_valid"])


def receivables_aging(
    spark: SparkSession, data_dir: str, closing_date: date = date(2025, 12, 31)
) -> DataFrame:
    """Return open receivables as of `closing_date` by age bucket, customer region and segment."""
    data = Datasets(spark, data_dir)
    age = datediff(lit(closing_date), "invoice_date")
    bucket = when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90")
    receivables = (
        invoice_balances(data["invoices_valid"], data["payments_valid"], closing_date)
        .filter((age >= 0) & (col("balance") > 0))
        .groupBy("customer_id", bucket.otherwise("91+").alias("age_bucket"))
        .agg(count("*").alias("invoices"), sum_amounts("balance").alias("owed"))
    )
    return (
        receivables.join(data["customer_current"], "customer_id", "left")
        .groupBy("region", "segment", "age_bucket")
        .agg(
            F.sum("invoices").alias("invoice_count"),
            count("*").alias("customer_count"),
            sum_amounts("owed").alias("open_amount"),
        )
    )


def payment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful payments that need manual review, with one row per payment and reason."""
    data = Datasets(spark, data_dir)
    invoices = settlements(data["invoices_valid"], data["payments_valid"]).select(
        "invoice_id",
        "invoice_date",
        "settled_at",
        col("customer_id").alias("billed_customer"),
    )
    checks = {
        "NO_INVOICE": col("billed_customer").isNull(),
        "OTHER_CUSTOMER": col("customer_id") != col("billed_customer"),
        "BEFORE_INVOICE": to_date("payment_time") < col("invoice_date"),
        "AFTER_SETTLEMENT": col("payment_time") > col("settled_at"),
    }
    reasons = array_compact(array(*(when(cond, name) for name, cond in checks.items())))
    return skew_join(
        successful_payments(data["payments_valid"]), invoices, "invoice_id"
    ).select(
        "payment_id",
        explode(reasons).alias("reason"),
        "invoice_id",
        "customer_id",
        "payment_time",
        "amount",
    )


def revenue_assurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer-months where the billed amount differs from the fees due at month start."""
    data = Datasets(spark, data_dir)
    billed_df = (
        latest_invoices(data["invoices_valid"])
        .groupBy("customer_id", month_of("invoice_date").alias("month_start"))
        .agg(F.sum("amount").alias("billed"), count("*").alias("invoices"))
    )
    mrr_intervals = (
        customer_mrr(
            build_periods(data["subscription_changes_valid"]), data["ref_plans"]
        )
        .select(
            "customer_id",
            "mrr",
            col("month_start").alias("since"),
            lead("month_start").over(monthly_window("customer_id")).alias("until"),
        )
        .filter(col("mrr") != 0)
    )
    expected_df = explode_months(mrr_intervals, billed_df, col("since"), col("until"))
    difference = (col("billed_amount") - col("expected_amount")).cast(AMOUNT_TOTAL_TYPE)
    finding = (
        when(col("invoice_count") == 0, "NOT_BILLED")
        .when(col("expected_amount") == 0, "NO_FEE_DUE")
        .when(difference < 0, "UNDER")
        .otherwise("OVER")
    )
    return (
        stack([billed_df, expected_df.select("customer_id", "month_start", "mrr")])
        .groupBy("customer_id", "month_start")
        .agg(
            sum_amounts("mrr").alias("expected_amount"),
            sum_amounts("billed").alias("billed_amount"),
            sum_or_zero("invoices").alias("invoice_count"),
        )
        .filter(difference != 0)
        .withColumns({"difference": difference, "finding": finding})
    )
