"""The billing amount report: average bill amount per plan tier."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tollkeep.functions.times import local_run_time
from tollkeep.operators.aggregates import (
    sum_partial_aggregates,
    finalize_mean,
    aggregate_partial_means,
)
from tollkeep.operators.joins import null_safe_join
from tollkeep.plans.current import (
    current_bills,
    get_current_customers,
    filter_to_plan_tiers,
)
from tollkeep.sources.interfaces import HistorySource
from tollkeep.sources.locations import open_history_source
from tollkeep.sources.published import ReportStore, ReportLayout
from tollkeep.tables import PLANS

BILL_AMOUNTS = ReportLayout(
    name="billing_amount_analysis",
    columns={"plan_tier": "string", "average_bill_amount": "double"},
    order_by=["plan_tier"],
    labels={"plan_tier": "Plan Tier", "average_bill_amount": "Average Bill Amount"},
)


def tier_averages(partial_aggregates: DataFrame, plans: DataFrame) -> DataFrame:
    """Combine partial bill amount aggregates by ``value_segment`` into a bill count and average per tier."""
    per_tier = filter_to_plan_tiers(
        sum_partial_aggregates(partial_aggregates, ["value_segment"]), plans
    )
    return per_tier.withColumnRenamed("row_count", "bill_count").select(
        "plan_tier", "bill_count", finalize_mean().alias("average_bill_amount")
    )


def average_bills_by_tier(histories: HistorySource) -> DataFrame:
    """Average all current bills, paid or unpaid, by the customer's current plan tier."""
    bills = current_bills(histories, ["customer_id", "bill_amount"])
    per_customer = aggregate_partial_means(bills, ["customer_id"], "bill_amount")
    customers = get_current_customers(histories, ["value_segment"])
    return tier_averages(
        null_safe_join(per_customer, customers, ["customer_id"]),
        histories.history(PLANS),
    )


def publish_average_bills(
    spark: SparkSession,
    history_dir: str,
    report_dir: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish the report from the full history under ``history_dir`` and return the published rows."""
    report = average_bills_by_tier(open_history_source(spark, history_dir))
    return ReportStore(spark, report_dir).publish(
        BILL_AMOUNTS, report, local_run_time(run_time)
    )
