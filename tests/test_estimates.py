"""Test that sketch-based queries match exact results within their documented error bounds."""

from collections import Counter
from unittest.mock import patch

import pytest

from tests.support import connect_duckdb
from tollkeep.plans.analytics.amounts import QUANTILES
from tollkeep.plans.analytics.queries import approx_bill_quantiles
from tollkeep.plans.audits.queries import approx_changed_keys, approx_hot_customers
from tollkeep.plans.audits.sketches import find_heavy_hitter_customers
from tollkeep.plans.sql import bills_with_tier_sql
from tollkeep.runtime import override_spark_conf


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_finds_heavy_hitters(estimates, exact_counts):
    total_rows = sum(exact_counts.values())
    reported_ids = [row.customer_id for row in estimates]
    assert len(reported_ids) == len(set(reported_ids))
    assert {
        customer_id
        for customer_id, count in exact_counts.items()
        if count >= 0.002 * total_rows
    } <= set(reported_ids)
    for row in estimates:
        assert row.table_rows == total_rows
        assert exact_counts[row.customer_id] >= 0.001 * total_rows
        assert (
            abs(row.approx_rows - exact_counts[row.customer_id]) <= 0.001 * total_rows
        )


def test_approx_changed_key_counts_are_within_five_percent(spark, tables):
    periods = {
        "day": "batch_ts::DATE",
        "month": "date_trunc('month', batch_ts)::DATE",
        "all": "NULL::DATE",
    }
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', {start}, count(*), count(DISTINCT billing_id), count(DISTINCT customer_id)
            FROM billing_history GROUP BY 2"""
        for grain, start in periods.items()
    )
    expected = {row[:3]: row[3:] for row in run_reference_sql(tables, counts_sql)}
    estimates = approx_changed_keys(spark, tables).collect()
    assert Counter(row[:3] for row in estimates) == Counter(list(expected))
    for row in estimates:
        assert row[3:] == pytest.approx(expected[row[:3]], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, tables):
    amounts_sql = f"SELECT plan_tier, list(bill_amount) FROM {bills_with_tier_sql()} WHERE bill_amount IS NOT NULL GROUP BY 1"
    amounts_by_tier = dict(run_reference_sql(tables, amounts_sql))
    estimates = approx_bill_quantiles(spark, tables).collect()
    assert {row.plan_tier: row.bill_count for row in estimates} == {
        tier: len(amounts) for tier, amounts in amounts_by_tier.items()
    }
    for row in estimates:
        amounts = amounts_by_tier[row.plan_tier]
        for name, quantile in QUANTILES.items():
            assert row[name] in amounts
            assert (
                sum(amount < row[name] for amount in amounts) / len(amounts)
                <= quantile + 0.002
            )
            assert (
                sum(amount <= row[name] for amount in amounts) / len(amounts)
                >= quantile - 0.002
            )


def test_finds_heavy_hitters_in_billing_and_rating_histories(spark, tables):
    estimates = approx_hot_customers(spark, tables).collect()
    for name in ("billing", "customer_rating"):
        counts_sql = f"SELECT customer_id, count(*) FROM {name}_history WHERE customer_id IS NOT NULL GROUP BY 1"
        assert_finds_heavy_hitters(
            [row for row in estimates if row.table_name == name],
            dict(run_reference_sql(tables, counts_sql)),
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    customer_id_expr = "CASE WHEN id < 100000 THEN -1 WHEN id < 100600 THEN -2 WHEN id < 100899 THEN -3 ELSE id END"
    history_df = (
        spark.range(300_000)
        .selectExpr(f"{customer_id_expr} AS customer_id")
        .repartition(8)
    )
    exact_counts = {
        -1: 100_000,
        -2: 600,
        -3: 299,
        **dict.fromkeys(range(100_899, 300_000), 1),
    }
    keep_empty_partitions = override_spark_conf(
        spark, {"spark.sql.adaptive.enabled": False}
    )
    with keep_empty_partitions, patch(
        "tollkeep.plans.audits.sketches._SKETCHES_PER_MERGE", 3
    ):
        assert_finds_heavy_hitters(
            find_heavy_hitter_customers(history_df).collect(), exact_counts
        )
