"""Rebuild and join the current state of bills, customers and plans from their histories.

Callers specify the columns they need so that long text columns are pruned from scans and shuffles.
"""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollkeep.errors import MissingHistoryError
from tollkeep.functions.billing import is_late
from tollkeep.operators.aggregates import aggregate_partial_means
from tollkeep.operators.deltas import union_by_name
from tollkeep.operators.joins import (
    null_safe_join,
    salted_join,
    broadcast_or_salted_join,
)
from tollkeep.operators.skew import HotKeys, find_hot_keys
from tollkeep.operators.versions import get_latest_per_key
from tollkeep.runtime import create_small_dataframe
from tollkeep.sources.interfaces import HistorySource
from tollkeep.tables import BILLING, CUSTOMERS, PLANS, Table

BILL_VALUE_COLUMNS = ("customer_id", "bill_amount", "due_date", "payment_date")
CUSTOMER_GROUP_COLUMNS = ("value_segment", "connection_type")


def get_current_rows(
    histories: HistorySource, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest row per key, with the key and ``columns`` (by default, all columns and ``batch_ts``)."""
    return get_latest_per_key(histories.history(table), [table.key], columns)


def current_bills(
    histories: HistorySource, columns: Sequence[str] = BILL_VALUE_COLUMNS
) -> DataFrame:
    """Return ``billing_id`` and ``columns`` from the latest version of each bill."""
    return get_current_rows(histories, BILLING, columns)


def get_current_customers(
    histories: HistorySource, columns: Sequence[str] = CUSTOMER_GROUP_COLUMNS
) -> DataFrame:
    """Return ``customer_id`` and ``columns`` from the latest version of each customer."""
    return get_current_rows(histories, CUSTOMERS, columns)


def aggregate_bills_by_customer(bills: DataFrame, sign: str | None = None) -> DataFrame:
    """Reduce bills to one row per customer: the mean parts of their amounts, and ``late_payment_count``.

    ``sign`` may name a column that is 1 for a bill to add and -1 for a bill to withdraw.
    """
    late_count = (
        F.sum(F.when(is_late(), F.col(sign)).otherwise(0))
        if sign
        else F.count_if(is_late())
    )
    return aggregate_partial_means(
        bills,
        ["customer_id"],
        "bill_amount",
        late_count.alias("late_payment_count"),
        sign=sign,
    )


def find_hot_customers(histories: HistorySource, table: Table = BILLING) -> HotKeys:
    """Find customer ids with too many rows for one task, using the history to avoid rebuilding current state."""
    return find_hot_keys(histories.history(table), ["customer_id"])


def join_bills_to_customers(
    histories: HistorySource,
    bill_columns: Sequence[str] = BILL_VALUE_COLUMNS,
    customer_columns: Sequence[str] = CUSTOMER_GROUP_COLUMNS,
) -> DataFrame:
    """Join current bills to current customers, dropping unmatched bills.

    Jobs that only need totals should instead aggregate per customer first and use :func:`join_current_customers`.
    """
    bills = current_bills(histories, bill_columns)
    customers = get_current_customers(histories, customer_columns)
    return salted_join(
        bills, customers, find_hot_customers(histories), spread_by=["billing_id"]
    )


def join_current_customers(
    totals: DataFrame,
    histories: HistorySource,
    columns: Sequence[str] = CUSTOMER_GROUP_COLUMNS,
) -> DataFrame:
    """Join ``totals`` to current customers, dropping unmatched rows. Assumes few rows per customer (no skew)."""
    return null_safe_join(
        totals, get_current_customers(histories, columns), ["customer_id"]
    )


def join_current_plans(
    df: DataFrame,
    histories: HistorySource,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to current plans on ``value_segment``, adding ``tier`` and ``monthly_fee``."""
    plans = get_current_rows(histories, PLANS, ["monthly_fee"]).selectExpr(
        "tier AS value_segment", "*"
    )
    return broadcast_or_salted_join(df, plans, ["value_segment"], spread_by, how)


def filter_to_plan_tiers(segment_summaries: DataFrame, plans: DataFrame) -> DataFrame:
    """Keep the summaries whose ``value_segment`` matches a plan tier, and rename that column to ``plan_tier``."""
    tiers = plans.select("tier").dropna()
    matched = null_safe_join(
        segment_summaries, tiers, ["value_segment"], "semi", right_on=["tier"]
    )
    return matched.withColumnRenamed("value_segment", "plan_tier")


def get_batch_rows(
    spark: SparkSession, histories: HistorySource, tables: Sequence[Table]
) -> DataFrame:
    """Return ``table_name`` and ``batch_ts`` for every backed-up row, skipping tables with no history."""
    dfs = [
        create_small_dataframe(spark, [], "table_name string, batch_ts timestamp_ntz")
    ]
    for table in tables:
        with suppress(MissingHistoryError):
            dfs.append(
                histories.history(table).select(
                    F.lit(table.name).alias("table_name"), "batch_ts"
                )
            )
    return union_by_name(dfs)
