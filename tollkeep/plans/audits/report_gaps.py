"""Audits of the rows that the published reports silently exclude."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollkeep.functions.billing import is_on_time, total_amount
from tollkeep.operators.joins import null_safe_join
from tollkeep.plans.current import current_bills, get_current_customers
from tollkeep.plans.reports.bill_amounts import BILL_AMOUNTS
from tollkeep.plans.reports.late_payments import LATE_PAYMENTS
from tollkeep.sources.interfaces import HistorySource
from tollkeep.tables import CUSTOMERS, PLANS, RATINGS

_LATE_PAYMENT_OUTCOME = """
    CASE WHEN fully_described IS NULL THEN 'no customer'
         WHEN on_time THEN 'on time'
         WHEN NOT fully_described THEN 'null group key'
         ELSE 'counted' END"""
_BILL_AMOUNT_OUTCOME = """
    CASE WHEN fully_described IS NULL THEN 'no customer'
         WHEN value_segment IS NULL THEN 'null group key'
         WHEN tier IS NULL THEN 'no plan'
         WHEN no_amount THEN 'null amount'
         ELSE 'counted' END"""


def summarize_billing_report_outcomes(histories: HistorySource) -> DataFrame:
    """Count and sum the current bills by billing report and outcome (``counted`` or the exclusion reason)."""
    agg_exprs = [
        F.expr("sum(bill_count) AS bill_count"),
        total_amount("total_amount").alias("total_amount"),
    ]
    customer_totals = (
        current_bills(histories)
        .groupBy(
            "customer_id",
            is_on_time().alias("on_time"),
            F.isnull("bill_amount").alias("no_amount"),
        )
        .agg(F.expr("count(*) AS bill_count"), total_amount().alias("total_amount"))
    )
    customers = get_current_customers(histories).selectExpr(
        "customer_id",
        "value_segment",
        "customer_id IS NOT NULL AND value_segment IS NOT NULL AND connection_type IS NOT NULL AS fully_described",
    )
    outcomes_sql = f"'{LATE_PAYMENTS.name}', {_LATE_PAYMENT_OUTCOME}, '{BILL_AMOUNTS.name}', {_BILL_AMOUNT_OUTCOME}"
    return (
        null_safe_join(customer_totals, customers, ["customer_id"], "left")
        .groupBy("value_segment", "fully_described", "on_time", "no_amount")
        .agg(*agg_exprs)
        .join(
            histories.history(PLANS).select("tier").distinct(),
            F.expr("value_segment = tier"),
            "left",
        )
        .selectExpr(
            f"stack(2, {outcomes_sql}) AS (report, outcome)",
            "bill_count",
            "total_amount",
        )
        .groupBy("report", "outcome")
        .agg(*agg_exprs)
    )


def compute_rating_report_coverage(histories: HistorySource) -> DataFrame:
    """Count each run's distinct ratings by when their customer was backed up: same run, earlier, later or never.

    The rating report includes only the same-run ratings. Each customer's window partition has one row per run.
    """
    ratings = (
        histories.history(RATINGS)
        .distinct()
        .selectExpr("customer_id", "batch_ts", "true AS is_rating")
    )
    customers = histories.history(CUSTOMERS).selectExpr(
        "customer_id", "batch_ts", "false"
    )
    first_backup_ts = F.expr("min(IF(customer_changed, batch_ts, NULL))").over(
        Window.partitionBy("customer_id")
    )
    metric_conditions = {
        "rating_count": "true",
        "in_same_run": "customer_changed",
        "known_earlier": "NOT customer_changed AND first_known < batch_ts",
        "known_later": "first_known > batch_ts",
        "never_known": "first_known IS NULL",
    }
    return (
        ratings.union(customers)
        .groupBy("customer_id", "batch_ts")
        .agg(
            F.expr("count_if(is_rating) AS ratings"),
            F.expr("any(NOT is_rating) AS customer_changed"),
        )
        .withColumn("first_known", first_backup_ts)
        .filter("ratings > 0")
        .groupBy("batch_ts")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, ratings, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
        .withColumn("coverage", F.expr("in_same_run / rating_count"))
    )
