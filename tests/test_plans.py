"""Tests for the physical plan properties that determine whether a job scales to 1000x the data."""

import re

import pytest

from tests.support import InMemoryTables, get_physical_plan
from tollkeep.catalog import discover_queries
from tollkeep.plans.audits.live_tables import profile_columns
from tollkeep.plans.reports.late_payments import late_payments
from tollkeep.runtime import override_spark_conf
from tollkeep.sources.warehouse import Warehouse
from tollkeep.tables import PLANS

QUERIES = discover_queries()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
AGGREGATE_SHUFFLE_COUNTS = {
    "group_count": 6,
    "group_mean": 6,
    "monthly_billing_by_tier": 9,
}


def count_shuffles(df):
    """Execute a DataFrame and count the shuffles in its final plan. A reused exchange counts once."""
    df.collect()
    final_plan = get_physical_plan(df).split("== Initial Plan ==")[0]
    return len(re.findall(r" Exchange \(\d+\)", final_plan))


def test_late_payment_report_prunes_text_columns_and_joins_without_extra_shuffle(
    spark, sample_tables
):
    with override_spark_conf(spark, NO_BROADCAST_CONF):
        report = late_payments(Warehouse(spark, sample_tables))
        assert count_shuffles(report) == 3
    plan = get_physical_plan(report)
    assert "billing_address" not in plan and "full_name" not in plan
    assert "partial_max" in plan and "partial_count" in plan


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("bill_change_feed", 1),
        ("version_conflicts", 1),
        ("batch_change_profile", 2),
        ("late_payment_streaks", 2),
        ("duplicate_bills", 2),
    ],
)
def test_chained_aggregations_reuse_partitioning(spark, sample_tables, name, count):
    assert count_shuffles(QUERIES[name](spark, sample_tables)) == count


@pytest.mark.parametrize(
    "name", ["group_count", "group_mean", "monthly_billing_by_tier"]
)
def test_bills_are_preaggregated_before_customer_join(spark, sample_tables, name):
    with override_spark_conf(spark, NO_BROADCAST_CONF):
        totals = QUERIES[name](spark, sample_tables)
        assert count_shuffles(totals) == AGGREGATE_SHUFFLE_COUNTS[name]
    assert re.search(
        r"Keys \[\d\]: \[customer_id#.*\nFunctions \[\d\]: \[partial_count",
        get_physical_plan(totals),
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_tables):
    assert "TakeOrderedAndProject" in get_physical_plan(
        QUERIES["top_late_payers"](spark, sample_tables)
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        QUERIES["top_late_payers_per_segment"](spark, sample_tables)
    )


@pytest.mark.parametrize(
    "name",
    [
        "join_segment_plan",
        "parse_updated_at",
        "daily_overdue_balance",
        "report_exclusions",
        "late_bill_details",
    ],
)
def test_large_inputs_avoid_broadcast_and_single_partition(
    spark, sample_tables, as_if_huge, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_tables))
    assert not re.search("Broadcast|SinglePartition|Cartesian|Python", plan)


@pytest.mark.parametrize(
    ("count", "length", "tasks"),
    [(1_200_000, 8, 2), (2_400_000, 8, 3), (60_000, 5000, 4)],
)
def test_profile_partitions_scale_with_row_count_and_value_length(
    spark, count, length, tasks
):
    plans_df = spark.range(count).selectExpr(f"lpad(id, {length}, '0') AS tier")
    profile = profile_columns(spark, InMemoryTables(plans=plans_df), [PLANS])
    assert f", {tasks}), REPARTITION_BY_NUM" in get_physical_plan(profile)
    assert profile.collect() == [("plans", "tier", count, 0, count, 0, length)]
