"""Payment analytics: late-payment rates and streaks, receivables aging and overdue balances."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollkeep.functions.billing import is_late, total_amount
from tollkeep.operators.joins import null_safe_join
from tollkeep.operators.ordered import next_value, add_window_measures, sum_before
from tollkeep.plans.current import (
    CUSTOMER_GROUP_COLUMNS,
    aggregate_bills_by_customer,
    current_bills,
    get_current_customers,
    find_hot_customers,
)
from tollkeep.sources.interfaces import HistorySource


def compute_late_rates(source: HistorySource) -> DataFrame:
    """Compute late-payment rates by segment and connection type, with subtotals and a grand total."""
    customers = get_current_customers(source).dropna()
    return (
        aggregate_bills_by_customer(current_bills(source))
        .join(customers, "customer_id")
        .cube(*CUSTOMER_GROUP_COLUMNS)
        .agg(
            F.expr(
                "array('both', 'segment', 'connection', 'all')[int(grouping_id())] AS grain"
            ),
            F.expr("sum(row_count) AS bill_count"),
            F.expr("sum(late_payment_count) AS late_count"),
            F.expr("count_if(late_payment_count > 0) AS late_customers"),
        )
        .selectExpr("grain", "* EXCEPT (grain)", "late_count / bill_count AS late_rate")
    )


def compute_receivables_aging(source: HistorySource, as_of_date: date) -> DataFrame:
    """Aggregate the bills unpaid on ``as_of_date`` by segment and aging bucket (days past due)."""
    age_band = """CASE WHEN age IS NULL THEN 'no due date'
                       WHEN age <= 0 THEN 'not due'
                       WHEN age <= 30 THEN '1-30'
                       WHEN age <= 60 THEN '31-60'
                       WHEN age <= 90 THEN '61-90'
                       ELSE 'over 90' END AS age_band"""
    customer_balances = (
        current_bills(source)
        .filter(
            f"bill_amount > 0 AND (payment_date IS NULL OR payment_date > DATE '{as_of_date}')"
        )
        .withColumn("age", F.expr(f"datediff(DATE '{as_of_date}', due_date)"))
        .groupBy("customer_id", F.expr(age_band))
        .agg(F.expr("count(*) AS bills"), total_amount().alias("amount"))
    )
    customers = get_current_customers(source, ["value_segment"])
    return (
        null_safe_join(customer_balances, customers, ["customer_id"], "left")
        .groupBy("value_segment", "age_band")
        .agg(
            F.expr("sum(bills) AS bill_count"),
            total_amount("amount").alias("open_amount"),
            F.expr("count(customer_id) AS customer_count"),
        )
    )


def compute_overdue_balances(
    source: HistorySource, start_date: date, end_date: date
) -> DataFrame:
    """Compute the daily overdue bill count, amount and customer count over an inclusive date range.

    A bill is overdue strictly between its due date and payment date. To avoid exploding bills into daily rows,
    each interval emits a positive delta at its start and a negative one at its end. To count a customer once,
    an interval contributes to the customer count only after that customer's earlier intervals end.
    """
    day_count = (end_date - start_date).days + 1
    intervals = (
        current_bills(source)
        .filter("bill_amount > 0 AND due_date IS NOT NULL")
        .groupBy(
            "customer_id",
            F.expr(
                f"greatest(datediff(due_date, DATE '{start_date}') + 1, 0) AS opens"
            ),
            F.expr(
                f"least(datediff(payment_date, DATE '{start_date}'), {day_count}) AS closes"
            ),
        )
        .agg(F.expr("count(*) AS bills"), total_amount().alias("amount"))
        .filter("opens < closes")
    )
    # Window partitions are bounded: after grouping, a customer has at most one row per pair of days in the range.
    preceding_window = (
        Window.partitionBy("customer_id")
        .orderBy("opens")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_from = F.least(
        F.greatest("opens", F.max("closes").over(preceding_window)), "closes"
    )
    deltas = intervals.withColumn("uncovered_from", uncovered_from).selectExpr(
        """
        stack(3, opens,          bills,  amount,  0,
                 uncovered_from, 0L,     NULL,    nvl2(customer_id, 1, 0),
                 closes,         -bills, -amount, nvl2(customer_id, -1, 0)) AS (day, bills, amount, customers)"""
    )
    opening_balance = deltas.sparkSession.range(1).selectExpr(
        "0 AS day", "0L AS bills", "0 AS customers"
    )
    return (
        deltas.unionByName(opening_balance, allowMissingColumns=True)
        .filter(f"day < {day_count}")
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in ("bills", "amount", "customers")))
        .withColumn("later_day", F.expr(f"explode(sequence(day, {day_count - 1}))"))
        .groupBy(F.expr(f"date_add(DATE '{start_date}', later_day) AS balance_date"))
        .agg(
            F.expr("sum(bills) AS overdue_bills"),
            total_amount("amount").alias("overdue_amount"),
            F.expr("sum(customers) AS overdue_customers"),
        )
    )


def summarize_late_streaks(source: HistorySource) -> DataFrame:
    """Summarize each customer's streaks of consecutive late bills, ordered by due date and bill ID.

    Uses gaps-and-islands grouping: bills in the same streak have the same number of preceding on-time bills.
    """
    bills = (
        current_bills(source)
        .select("customer_id", "due_date", "billing_id", is_late().alias("late"))
        .dropna()
    )
    with_streak_ids = add_window_measures(
        bills,
        find_hot_customers(source),
        ["due_date", "billing_id"],
        streak=sum_before("IF(late, 0, 1)"),
        next_bill=next_value("billing_id"),
    )
    streaks = (
        with_streak_ids.filter("late")
        .groupBy("customer_id", "streak")
        .agg(
            F.expr("count(*) AS bills"),
            F.expr(
                "struct(min(due_date) AS longest_from, max(due_date) AS longest_to) AS dates"
            ),
            F.expr("any(next_bill IS NULL) AS ongoing"),
        )
    )
    return (
        streaks.groupBy("customer_id")
        .agg(
            F.expr("count(*) AS streak_count"),
            F.expr("max(bills) AS longest_streak"),
            F.expr("max_by(dates, struct(bills, -streak)) AS dates"),
            F.expr("max(IF(ongoing, bills, 0)) AS current_streak"),
        )
        .select(
            "customer_id", "streak_count", "longest_streak", "dates.*", "current_streak"
        )
    )
