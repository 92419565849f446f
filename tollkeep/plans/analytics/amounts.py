"""Bill amount analytics: tier aggregates, monthly trends, outliers and duplicate charges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollkeep.functions.billing import MONEY_TOTAL_TYPE, is_on_time
from tollkeep.operators.aggregates import (
    sum_partial_aggregates,
    finalize_mean,
    aggregate_partial_means,
)
from tollkeep.operators.joins import salted_join
from tollkeep.operators.ordered import (
    last_before,
    compute_medians,
    group_aggregate,
    add_window_measures,
)
from tollkeep.operators.skew import repartition_unless_skewed, find_hot_keys
from tollkeep.plans.current import (
    join_bills_to_customers,
    current_bills,
    find_hot_customers,
    filter_to_plan_tiers,
    join_current_customers,
    join_current_plans,
)
from tollkeep.plans.history.changes import get_customer_versions
from tollkeep.plans.reports.bill_amounts import tier_averages
from tollkeep.sources.interfaces import HistorySource
from tollkeep.tables import BILLING, CUSTOMERS, PLANS

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_SKETCH_SIZE = 8192


def bill_facts(source: HistorySource) -> DataFrame:
    """Return one denormalized row per current bill that has a customer and a plan. The tier join is null-safe."""
    return join_current_plans(
        join_bills_to_customers(source), source, spread_by=["billing_id"]
    ).select(
        "billing_id",
        "customer_id",
        "bill_amount",
        "due_date",
        is_on_time().alias("on_time"),
        "connection_type",
        "tier",
        "monthly_fee",
    )


def join_segment_at_issue(source: HistorySource) -> DataFrame:
    """Join each current bill to its customer's ``value_segment`` as of the bill's creation time.

    The as-of join unions bills and customer versions into one timeline per customer and forward-fills the last
    version. This avoids joining each bill to all of a customer's versions. The segment is null if none is known.
    """
    customer_history = source.history(CUSTOMERS)
    customer_ids = (
        source.history(BILLING)
        .select("customer_id")
        .union(customer_history.select("customer_id"))
    )
    bills = (
        current_bills(source, ["customer_id", "bill_amount", "created_at"])
        .filter("created_at IS NOT NULL")
        .selectExpr(
            "customer_id",
            "created_at AS moment",
            "true AS is_bill",
            "billing_id",
            "bill_amount",
        )
    )
    versions = get_customer_versions(customer_history, ["value_segment"]).selectExpr(
        "customer_id",
        "change_time AS moment",
        "false AS is_bill",
        "struct(value_segment) AS version",
    )
    timeline = add_window_measures(
        bills.unionByName(versions, allowMissingColumns=True),
        find_hot_keys(customer_ids, ["customer_id"]),
        ["moment", "is_bill", "billing_id"],
        in_force=last_before("version"),
    )
    return timeline.filter("is_bill").select(
        "billing_id", "customer_id", "bill_amount", "in_force.value_segment"
    )


def average_bills_by_tier_at_issue(source: HistorySource) -> DataFrame:
    """Average the current bills by the customer's tier at issue time rather than their current tier."""
    segment_partials = aggregate_partial_means(
        join_segment_at_issue(source), ["value_segment"], "bill_amount"
    )
    return tier_averages(segment_partials, source.history(PLANS))


def compute_monthly_totals(source: HistorySource) -> DataFrame:
    """Compute the billed total per tier and issue month, with the previous month's total and a running total."""
    bills = current_bills(source, ["customer_id", "bill_amount", "created_at"]).filter(
        "created_at IS NOT NULL"
    )
    month = F.expr("trunc(date(created_at), 'month') AS bill_month")
    customer_partials = join_current_customers(
        aggregate_partial_means(bills, ["customer_id", month], "bill_amount"),
        source,
        ["value_segment"],
    )
    segment_partials = sum_partial_aggregates(
        customer_partials, ["value_segment", "bill_month"]
    )
    month_window = Window.partitionBy("plan_tier").orderBy(
        F.expr("year(bill_month) * 12 + month(bill_month)")
    )
    billed_total = F.sum("total_amount")
    return (
        filter_to_plan_tiers(segment_partials, source.history(PLANS))
        .withColumn(
            "total_amount",
            F.expr(f"CAST(coalesce(value_sum, 0) AS {MONEY_TOTAL_TYPE})"),
        )
        .select(
            "plan_tier",
            "bill_month",
            F.expr("row_count AS bill_count"),
            "total_amount",
            finalize_mean().alias("average_bill_amount"),
            billed_total.over(month_window.rangeBetween(-1, -1))
            .cast(MONEY_TOTAL_TYPE)
            .alias("previous_total"),
            billed_total.over(month_window)
            .cast(MONEY_TOTAL_TYPE)
            .alias("running_total"),
        )
    )


def estimate_tier_quantiles(source: HistorySource) -> DataFrame:
    """Estimate the p50, p90 and p99 bill amounts per tier, with a rank error of up to about 0.05%.

    The KLL sketch stores integer cents, so every estimate is an actual bill amount with no loss of precision.
    """
    bills = join_bills_to_customers(
        source, ["customer_id", "bill_amount"], ["value_segment"]
    )
    sketch = F.expr(
        f"kll_sketch_agg_bigint(bigint(bill_amount * 100), {_SKETCH_SIZE}) AS cents"
    )
    segment_sketches = (
        bills.dropna(subset=["bill_amount", "value_segment"])
        .groupBy("value_segment")
        .agg(F.expr("count(*) AS bill_count"), sketch)
    )
    estimates = (
        f"CAST(kll_sketch_get_quantile_bigint(cents, {quantile}D) * 0.01 AS {BILLING.columns['bill_amount']}) AS {name}"
        for name, quantile in QUANTILES.items()
    )
    return filter_to_plan_tiers(segment_sketches, source.history(PLANS)).selectExpr(
        "plan_tier", "bill_count", *estimates
    )


def find_amount_spikes(source: HistorySource, factor: int = 3) -> DataFrame:
    """Return the bills above ``factor`` times the exact median of their customer's positive amounts."""
    hot_keys = find_hot_customers(source)
    positive_bills = (
        current_bills(source, ["customer_id", "bill_amount"])
        .dropna()
        .filter("bill_amount > 0")
    )
    bills = repartition_unless_skewed(positive_bills, hot_keys)
    return (
        salted_join(
            bills,
            compute_medians(bills, hot_keys, "bill_amount"),
            hot_keys,
            spread_by=["billing_id"],
        )
        .filter(F.col("bill_amount") > factor * F.col("median"))
        .selectExpr(
            *positive_bills.columns,
            "double(median) AS median_amount",
            "double(bill_amount) / double(median) AS spike_ratio",
        )
    )


def find_duplicate_charges(source: HistorySource) -> DataFrame:
    """Return the bills that duplicate the customer, due date and amount of a bill with a lower ID."""
    charge_keys = ["customer_id", "due_date", "bill_amount"]
    with_group_stats = add_window_measures(
        current_bills(source, charge_keys).dropna(),
        find_hot_keys(source.history(BILLING), charge_keys),
        ["billing_id"],
        original_billing_id=group_aggregate(F.min, "billing_id"),
        group_size=group_aggregate(F.sum, "1"),
    )
    return with_group_stats.filter("billing_id <> original_billing_id")
