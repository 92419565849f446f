"""Rating analytics over the full history. Edited ratings count once per version; resent rows are deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollkeep.operators.aggregates import (
    sum_partial_aggregates,
    finalize_mean,
    aggregate_partial_means,
)
from tollkeep.operators.deltas import deduplicate_row_images
from tollkeep.operators.joins import null_safe_join
from tollkeep.plans.current import (
    aggregate_bills_by_customer,
    current_bills,
    get_current_customers,
)
from tollkeep.sources.interfaces import HistorySource
from tollkeep.tables import RATINGS


def aggregate_ratings_by_customer(source: HistorySource) -> DataFrame:
    """Deduplicate ratings and compute partial aggregates (counts and sum) per customer."""
    return aggregate_partial_means(
        deduplicate_row_images(source.history(RATINGS)), ["customer_id"], "rating"
    )


def select_rating_metrics(partials: DataFrame, key: str) -> DataFrame:
    """Select the response count, non-null rating count and average rating from partial aggregates."""
    return partials.select(
        key,
        F.expr("row_count AS response_count"),
        F.expr("value_count AS rating_count"),
        finalize_mean().alias("average_rating"),
    )


def average_ratings_by_connection(source: HistorySource) -> DataFrame:
    """Average all ratings by their customer's current connection type."""
    customers = get_current_customers(source, ["connection_type"])
    joined = null_safe_join(
        aggregate_ratings_by_customer(source), customers, ["customer_id"]
    )
    return select_rating_metrics(
        sum_partial_aggregates(joined, ["connection_type"]), "connection_type"
    )


def compute_moving_averages(source: HistorySource, window_days: int = 30) -> DataFrame:
    """Average ratings per connection type over the trailing ``window_days`` calendar days, for each rating date."""
    ratings = deduplicate_row_images(
        source.history(RATINGS).dropna(subset=["rating", "created_at"])
    )
    customer_partials = aggregate_partial_means(
        ratings, ["customer_id", F.expr("date(created_at) AS rating_date")], "rating"
    )
    joined = null_safe_join(
        customer_partials,
        get_current_customers(source, ["connection_type"]),
        ["customer_id"],
    )
    window = (
        Window.partitionBy("connection_type")
        .orderBy(F.unix_date("rating_date"))
        .rangeBetween(1 - window_days, 0)
    )
    window_count = F.sum("value_count").over(window)
    return sum_partial_aggregates(joined, ["connection_type", "rating_date"]).select(
        "connection_type",
        "rating_date",
        F.expr("value_count AS day_count"),
        window_count.alias("window_count"),
        (F.sum("value_sum").over(window) / window_count).alias("window_average"),
    )


def average_ratings_by_lateness(source: HistorySource) -> DataFrame:
    """Average ratings by connection type and the customer's late bill count bucket."""
    late_band = """CASE WHEN late_payment_count >= 6 THEN '6+'
                        WHEN late_payment_count >= 3 THEN '3-5'
                        WHEN late_payment_count >= 1 THEN '1-2'
                        ELSE '0' END AS late_band"""
    late_counts = aggregate_bills_by_customer(current_bills(source)).select(
        "customer_id", "late_payment_count"
    )
    customers = (
        get_current_customers(source, ["connection_type"])
        .dropna()
        .join(late_counts, "customer_id", "left")
        .join(aggregate_ratings_by_customer(source), "customer_id", "left")
        .selectExpr("*", late_band, "1 AS customer_count")
    )
    band_partials = sum_partial_aggregates(
        customers,
        ["connection_type", "late_band"],
        ["customer_count", "value_count", "value_sum"],
    )
    return band_partials.select(
        "connection_type",
        "late_band",
        "customer_count",
        F.expr("value_count AS rating_count"),
        finalize_mean().alias("average_rating"),
    )
