"""Account-level analytics: customer summaries and groups of linked accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollkeep.functions.billing import MONEY_TOTAL_TYPE
from tollkeep.operators.components import connected_components
from tollkeep.operators.joins import salted_join
from tollkeep.operators.ordered import group_aggregate, add_window_measures
from tollkeep.operators.skew import find_hot_keys
from tollkeep.plans.analytics.ratings import (
    select_rating_metrics,
    aggregate_ratings_by_customer,
)
from tollkeep.plans.current import (
    CUSTOMER_GROUP_COLUMNS,
    aggregate_bills_by_customer,
    current_bills,
    get_current_customers,
    join_current_plans,
)
from tollkeep.runtime import materialize
from tollkeep.sources.interfaces import HistorySource


def summarize_customers(source: HistorySource, devices: DataFrame) -> DataFrame:
    """Return one row per customer with the plan fee and bill, late payment, rating and device metrics.

    Every input is pre-aggregated to one row per customer, and the joins reuse that partitioning.
    """
    device_counts = devices.groupBy("customer_id").agg(
        F.expr("count(DISTINCT device_id) AS device_count")
    )
    customers = get_current_customers(source).filter("customer_id IS NOT NULL")
    return (
        join_current_plans(customers, source, spread_by=["customer_id"], how="left")
        .join(aggregate_bills_by_customer(current_bills(source)), "customer_id", "left")
        .join(
            select_rating_metrics(aggregate_ratings_by_customer(source), "customer_id"),
            "customer_id",
            "left",
        )
        .join(device_counts, "customer_id", "left")
        .selectExpr(
            "customer_id",
            *CUSTOMER_GROUP_COLUMNS,
            "monthly_fee",
            "coalesce(row_count, 0) AS bill_count",
            "coalesce(late_payment_count, 0) AS late_payment_count",
            f"CAST(coalesce(value_sum, 0) AS {MONEY_TOTAL_TYPE}) AS total_billed",
            "coalesce(rating_count, 0) AS rating_count",
            "average_rating",
            "coalesce(device_count, 0) AS device_count",
        )
    )


def build_shared_handset_edges(devices: DataFrame) -> DataFrame:
    """Build an edge from each account to the lowest customer ID that has used the same handset.

    This connects a handset's users without generating every pair. Most handsets have one user and are filtered
    out before the join. Empty or all-zero serials are placeholders and are ignored. Edges are not deduplicated.
    """
    usage = (
        devices.select("handset_serial", "customer_id")
        .dropna()
        .filter("trim('0' FROM handset_serial) <> ''")
    )
    shared_handsets = (
        usage.groupBy("handset_serial")
        .agg(
            F.min("customer_id").alias("first_user"),
            F.max("customer_id").alias("last_user"),
        )
        .filter("first_user < last_user")
    )
    edges = salted_join(
        usage,
        shared_handsets,
        find_hot_keys(usage, ["handset_serial"]),
        ["customer_id"],
    )
    return edges.filter("customer_id <> first_user").select("customer_id", "first_user")


def group_linked_accounts(source: HistorySource, devices: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared handset, and count each group's late bills."""
    components = materialize(connected_components(build_shared_handset_edges(devices)))
    accounts = (
        devices.select("customer_id")
        .dropna()
        .distinct()
        .join(
            components.withColumnRenamed("vertex", "customer_id"), "customer_id", "left"
        )
        .join(aggregate_bills_by_customer(current_bills(source)), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(component, customer_id) AS component",
            "late_payment_count",
        )
    )
    with_group_stats = add_window_measures(
        accounts,
        find_hot_keys(components, ["component"]),
        ["customer_id"],
        group_id=group_aggregate(F.min, "customer_id"),
        group_size=group_aggregate(F.sum, "1"),
        group_late_count=group_aggregate(F.sum, "coalesce(late_payment_count, 0)"),
    )
    return with_group_stats.drop("component", "late_payment_count")
