"""Entry points that run the analytics queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tollkeep.functions.times import month_starts
from tollkeep.plans import year_end
from tollkeep.plans.analytics import accounts, amounts, payments, ratings, segments
from tollkeep.runtime import make_unique_path
from tollkeep.sources.locations import open_history_source
from tollkeep.sources.stored_table import StoredTable
from tollkeep.sources.warehouse import Warehouse
from tollkeep.tables import CUSTOMERS, DEVICES


def late_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late-payment rates by segment and connection type, with subtotals and a grand total."""
    return payments.compute_late_rates(open_history_source(spark, data_dir))


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each segment's unpaid bills into aging buckets by days past due."""
    return payments.compute_receivables_aging(
        open_history_source(spark, data_dir), year_end.AGING_DAY
    )


def daily_overdue_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overdue bill count, amount and customer count for each day of the year."""
    return payments.compute_overdue_balances(
        open_history_source(spark, data_dir), year_end.FIRST_DAY, year_end.LAST_DAY
    )


def late_payment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's streaks of consecutive late bills."""
    return payments.summarize_late_streaks(open_history_source(spark, data_dir))


def bill_plan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized fact table of current bills with their customer, plan and on-time flag."""
    facts = amounts.bill_facts(open_history_source(spark, data_dir))
    return StoredTable(spark, make_unique_path(spark, "bill-facts")).replace(facts)


def avg_bill_by_tier_when_issued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average bill amounts by the customer's tier at issue time."""
    return amounts.average_bills_by_tier_at_issue(open_history_source(spark, data_dir))


def monthly_billing_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly billed total and average bill amount per tier."""
    return amounts.compute_monthly_totals(open_history_source(spark, data_dir))


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 bill amounts per tier."""
    return amounts.estimate_tier_quantiles(open_history_source(spark, data_dir))


def bill_amount_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills that exceed three times their customer's median amount."""
    return amounts.find_amount_spikes(open_history_source(spark, data_dir))


def duplicate_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges issued under different bill IDs."""
    return amounts.find_duplicate_charges(open_history_source(spark, data_dir))


def avg_rating_over_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average all backed-up ratings by connection type."""
    return ratings.average_ratings_by_connection(open_history_source(spark, data_dir))


def rolling_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day moving average rating per connection type."""
    return ratings.compute_moving_averages(open_history_source(spark, data_dir))


def rating_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ratings by connection type and the customer's late bill count bucket."""
    return ratings.average_ratings_by_lateness(open_history_source(spark, data_dir))


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per customer with the plan fee and bill, late payment, rating and device metrics."""
    warehouse = Warehouse(spark, data_dir)
    summaries = accounts.summarize_customers(warehouse, warehouse.source(DEVICES.name))
    return StoredTable(spark, make_unique_path(spark, "customer-overview")).replace(
        summaries
    )


def linked_account_late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared handsets, and count each group's late bills."""
    warehouse = Warehouse(spark, data_dir)
    return accounts.group_linked_accounts(warehouse, warehouse.source(DEVICES.name))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between value segments since mid-year."""
    return segments.count_segment_transitions(
        open_history_source(spark, data_dir).history(CUSTOMERS), year_end.Q3_START
    )


def segment_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the customer count per value segment twelve months ahead."""
    snapshot_months = month_starts(year_end.Q2_START, year_end.DECEMBER_START)
    return segments.project_segment_mix(
        open_history_source(spark, data_dir).history(CUSTOMERS), snapshot_months
    )
