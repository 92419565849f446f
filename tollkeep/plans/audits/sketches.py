"""Approximate aggregates over full histories, using fixed-size mergeable sketches to avoid shuffling by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%, and small counts are exact.
_HLL_PRECISION = 14

# This many counters limits the estimation error to 0.03% of the row count.
_TRACKED_CUSTOMERS = 10_000
_SKETCHES_PER_MERGE = 1000


def estimate_changed_keys(billing_history: DataFrame) -> DataFrame:
    """Estimate the number of distinct bills and customers backed up per day, per month and overall.

    Only the daily HyperLogLog sketches are built from rows. They are merged for the monthly and overall estimates.
    """
    key_by_metric = {"approx_bills": "billing_id", "approx_customers": "customer_id"}
    daily_sketches = billing_history.groupBy(F.expr("date(batch_ts) AS day")).agg(
        F.expr("count(*) AS row_count"),
        *(
            F.hll_sketch_agg(key, _HLL_PRECISION).alias(name)
            for name, key in key_by_metric.items()
        ),
    )
    return (
        daily_sketches.withColumn("month", F.trunc("day", "month"))
        .rollup("month", "day")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in key_by_metric
            ),
        )
        .selectExpr(
            "CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month' ELSE 'all' END AS grain",
            "coalesce(day, month) AS period_start",
            "row_count",
            *key_by_metric,
        )
    )


def find_heavy_hitter_customers(
    history: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the customers estimated to account for at least ``min_share`` of rows with a non-null ``customer_id``.

    The default includes every customer above 0.2% and none below 0.1%. Sketches are merged in two stages because
    merging the output of every scan task at once would overload a single task.
    """
    partial_sketches = (
        history.filter("customer_id IS NOT NULL")
        .selectExpr(
            "customer_id",
            f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS task_group",
        )
        .groupBy("task_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(customer_id, {_TRACKED_CUSTOMERS}) AS sketch"
            ),
            F.expr("count(*) AS row_count"),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_CUSTOMERS}), {int(1 / min_share) + 1})"
    # Without a grouping key even empty partitions would be combined, and approx_top_k_combine fails on those.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(F.expr(f"{top_k_sql} AS frequent"), F.expr("sum(row_count) AS table_rows"))
        .selectExpr("inline(frequent) AS (customer_id, approx_rows)", "table_rows")
        .filter(f"approx_rows >= {min_share} * table_rows")
    )
