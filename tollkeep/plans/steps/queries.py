"""Individual steps of the daily jobs, each applied to the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollkeep.functions import times
from tollkeep.functions.billing import is_late, is_on_time
from tollkeep.functions.csv_text import null_if_missing, parse_field
from tollkeep.operators import aggregates, deltas
from tollkeep.operators.joins import salted_join
from tollkeep.plans import current, year_end
from tollkeep.plans.analytics.ratings import average_ratings_by_connection
from tollkeep.plans.backup.queries import create_empty_store
from tollkeep.plans.reports.bill_amounts import BILL_AMOUNTS, average_bills_by_tier
from tollkeep.plans.reports.daily_runs import preview
from tollkeep.plans.reports.late_payments import LATE_PAYMENTS, late_payments
from tollkeep.plans.reports.queries import create_empty_report_folder
from tollkeep.plans.reports.ratings import RATING_AVERAGES
from tollkeep.sources.locations import open_history_source
from tollkeep.sources.raw_backups import RawBackups
from tollkeep.sources.warehouse import Warehouse
from tollkeep.sources.watermarks import build_manifest_df
from tollkeep.tables import BILLING, CUSTOMERS, DEVICES, RATINGS


def parse_updated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``updated_at`` text of each raw data record alongside its parsed timestamp."""
    backups = RawBackups(Warehouse(spark, data_dir).backup_records())
    return (
        backups.column_text("updated_at")
        .withColumn("updated_at", parse_field("text", "timestamp_ntz"))
        .withColumn(
            "malformed", F.isnull("updated_at") & null_if_missing("text").isNotNull()
        )
    )


def to_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each source bill's ``created_at`` to UTC, then from UTC to London time."""
    created_at_utc = times.to_utc(F.col("created_at"))
    return (
        Warehouse(spark, data_dir)
        .source(BILLING.name)
        .select("billing_id", "created_at")
        .withColumns(
            {
                "created_at_utc": created_at_utc,
                "created_at_london": times.to_local_time(
                    created_at_utc, "Europe/London"
                ),
            }
        )
    )


def batch_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billing history batch with its row count and its timestamp in both formats."""
    batches = aggregates.group_count(
        open_history_source(spark, data_dir).history(BILLING), ["batch_ts"]
    )
    timestamp_columns = {
        f"{style.name.lower()}_stamp": times.format_timestamp(F.col("batch_ts"), style)
        for style in times.TimestampStyle
    }
    return batches.withColumns(timestamp_columns)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer, with its ``batch_ts``."""
    return current.get_current_rows(open_history_source(spark, data_dir), CUSTOMERS)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rating history, removing redelivered and resubmitted rows."""
    return deltas.deduplicate_row_images(
        open_history_source(spark, data_dir).history(RATINGS)
    )


def on_time_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each current bill was paid on time."""
    return current.current_bills(open_history_source(spark, data_dir)).withColumn(
        "on_time", is_on_time()
    )


def late_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bills not paid on time, including those with no matching customer."""
    return current.current_bills(open_history_source(spark, data_dir)).filter(is_late())


def join_billing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current bills to current customers to add the segment and connection type."""
    return current.join_bills_to_customers(open_history_source(spark, data_dir))


def join_segment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current bill to the plan whose tier matches the customer's segment."""
    history_source = open_history_source(spark, data_dir)
    return current.join_current_plans(
        current.join_bills_to_customers(history_source),
        history_source,
        spread_by=["billing_id"],
    )


def join_rating_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deduplicated ratings to current customers to add the segment and connection type."""
    history_source = open_history_source(spark, data_dir)
    ratings = deltas.deduplicate_row_images(history_source.history(RATINGS))
    hot_keys = current.find_hot_customers(history_source, RATINGS)
    return salted_join(
        ratings,
        current.get_current_customers(history_source),
        hot_keys,
        spread_by=ratings.columns,
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current bills per segment and connection type."""
    history_source = open_history_source(spark, data_dir)
    bills = current.current_bills(history_source, ["customer_id"])
    counts_by_customer = current.join_current_customers(
        bills.groupBy("customer_id").agg(F.expr("count(*) AS bill_count")),
        history_source,
    )
    return aggregates.sum_partial_aggregates(
        counts_by_customer, current.CUSTOMER_GROUP_COLUMNS, ["bill_count"]
    )


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the current bill amounts per segment, including segments with no matching plan."""
    history_source = open_history_source(spark, data_dir)
    bills = current.current_bills(history_source, ["customer_id", "bill_amount"])
    customer_totals = aggregates.aggregate_partial_means(
        bills, ["customer_id"], "bill_amount"
    )
    segment_totals = aggregates.sum_partial_aggregates(
        current.join_current_customers(
            customer_totals, history_source, ["value_segment"]
        ),
        ["value_segment"],
    )
    return segment_totals.select(
        "value_segment", aggregates.finalize_mean().alias("average_bill_amount")
    )


def sort_by_late_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full late-payment report in its published sort order, without publishing it."""
    return late_payments(open_history_source(spark, data_dir)).orderBy(
        *LATE_PAYMENTS.order()
    )


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing amount report with its published column labels."""
    return BILL_AMOUNTS.labelled(
        average_bills_by_tier(open_history_source(spark, data_dir))
    )


def rating_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten rows of a rating report over the full history."""
    return RATING_AVERAGES.labelled(
        preview(
            RATING_AVERAGES,
            average_ratings_by_connection(open_history_source(spark, data_dir)),
        )
    )


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a rating report over the full history as timestamped CSV, and read it back."""
    averages = average_ratings_by_connection(open_history_source(spark, data_dir))
    return create_empty_report_folder(spark).publish(
        RATING_AVERAGES, averages, year_end.CLOSING_RUN
    )
