"""The rating report: average rating per connection type for a single backup run.

It uses only that run's rating and customer deltas, so a rating counts only if its customer changed in the same
run. See ``tollkeep.plans.analytics.ratings`` for the average over all ratings.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tollkeep.functions.times import TimestampStyle
from tollkeep.operators.aggregates import (
    sum_partial_aggregates,
    finalize_mean,
    aggregate_partial_means,
)
from tollkeep.operators.joins import null_safe_join
from tollkeep.operators.versions import get_latest_per_key
from tollkeep.runtime import materialize
from tollkeep.sources.interfaces import HistorySource
from tollkeep.sources.locations import prune_batches
from tollkeep.sources.published import ReportStore, ReportLayout
from tollkeep.tables import CUSTOMERS, RATINGS

RATING_AVERAGES = ReportLayout(
    name="customer_rating_analyses",
    columns={"connection_type": "string", "average_rating": "double"},
    order_by=["connection_type"],
    labels={"connection_type": "Connection Type", "average_rating": "Average Rating"},
    stamp_style=TimestampStyle.DASHED,
)


def average_ratings_per_run(
    rating_deltas: DataFrame, customer_deltas: DataFrame
) -> DataFrame:
    """Compute the average rating per ``batch_ts`` and connection type, after dropping exact duplicate rows."""
    join_keys = ["batch_ts", "customer_id"]
    per_customer = aggregate_partial_means(
        rating_deltas.distinct(), join_keys, "rating"
    )
    customers = get_latest_per_key(customer_deltas, join_keys, ["connection_type"])
    joined = null_safe_join(per_customer, customers, join_keys)
    return sum_partial_aggregates(joined, ["batch_ts", "connection_type"]).select(
        "batch_ts", "connection_type", finalize_mean().alias("average_rating")
    )


def publish_run_ratings(
    histories: HistorySource,
    reports: ReportStore,
    run_times: Sequence[datetime] | None = None,
) -> DataFrame:
    """Publish one report per run and return all rows. ``run_times`` defaults to every run with both deltas."""
    if run_times is not None:
        histories = prune_batches(histories, frozenset(run_times).__contains__)
    ratings = histories.history(RATINGS)
    customers = histories.history(CUSTOMERS)
    if run_times is None:
        complete_runs = (
            ratings.select("batch_ts")
            .distinct()
            .intersect(customers.select("batch_ts").distinct())
        )
        run_times = [run.batch_ts for run in complete_runs.collect()]
    else:
        run_filter = f"""batch_ts IN ({", ".join(f"TIMESTAMP_NTZ '{run_time}'" for run_time in run_times) or "NULL"})"""
        ratings = ratings.filter(run_filter)
        customers = customers.filter(run_filter)
    report_rows = materialize(average_ratings_per_run(ratings, customers))
    reports.publish_runs(
        RATING_AVERAGES,
        report_rows.withColumnRenamed("batch_ts", "run_time"),
        run_times,
    )
    return report_rows
