"""Report job entry points that read tables from a data directory and publish to a new output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollkeep.functions.times import TimestampStyle, month_starts, timestamp_literal
from tollkeep.operators.deltas import union_by_name
from tollkeep.plans import year_end
from tollkeep.plans.backup.queries import create_empty_store
from tollkeep.plans.history.sites import consolidate_sites
from tollkeep.plans.reports import late_payments
from tollkeep.plans.reports.bill_amounts import publish_average_bills
from tollkeep.plans.reports.daily_runs import (
    run_billing_day,
    run_billing_from_csv,
    run_rating_day,
)
from tollkeep.plans.reports.maintained import BillingState
from tollkeep.plans.reports.outcomes import publish_announced_runs
from tollkeep.plans.reports.ratings import publish_run_ratings
from tollkeep.runtime import make_unique_path
from tollkeep.sources.locations import StoredHistorySource, open_history_source
from tollkeep.sources.published import ReportStore
from tollkeep.sources.raw_backups import RawBackups
from tollkeep.sources.stored_table import StoredTable
from tollkeep.sources.warehouse import Warehouse
from tollkeep.tables import BILLING, CUSTOMERS


def create_empty_report_folder(spark: SparkSession) -> ReportStore:
    """Create an empty report store at a unique path."""
    return ReportStore(spark, make_unique_path(spark, "reports"))


def late_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the number of late bills per customer, in descending order."""
    return late_payments.publish_late_payments(
        spark, data_dir, make_unique_path(spark, "reports"), year_end.CLOSING_RUN
    )


def avg_bill_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average bill amount per plan tier."""
    return publish_average_bills(
        spark, data_dir, make_unique_path(spark, "reports"), year_end.CLOSING_RUN
    )


def avg_rating_by_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average rating per connection type for every backup run."""
    return publish_run_ratings(
        open_history_source(spark, data_dir), create_empty_report_folder(spark)
    )


def billing_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally back up the five tables on top of their existing histories, then publish both billing reports."""
    warehouse = Warehouse(spark, data_dir)
    return run_billing_day(
        warehouse,
        create_empty_store(warehouse, archive=warehouse),
        create_empty_report_folder(spark),
        year_end.CLOSING_RUN,
    )


def rating_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rating job on two consecutive days, publishing or skipping each day's report."""
    warehouse = Warehouse(spark, data_dir)
    store = create_empty_store(warehouse, stamp_style=TimestampStyle.DASHED)
    reports = create_empty_report_folder(spark)
    run_times = (year_end.CLOSING_RUN, year_end.NEW_YEAR_RUN)
    return union_by_name(
        [run_rating_day(warehouse, store, reports, run_time) for run_time in run_times]
    )


def rating_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rating report for every run with a delta notice, recording each as published, skipped or failed."""
    warehouse = Warehouse(spark, data_dir)
    return publish_announced_runs(
        warehouse.notices(), warehouse, create_empty_report_folder(spark)
    )


def multi_site_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the histories with the other sites' raw backups and publish the late-payment report across all sites."""
    warehouse = Warehouse(spark, data_dir)
    merged = StoredHistorySource(spark, make_unique_path(spark, "all-sites"))
    quarantine = StoredTable(spark, make_unique_path(spark, "quarantine"))
    consolidate_sites(
        {"main": warehouse}, RawBackups(warehouse.backup_records()), merged, quarantine
    )
    return late_payment_report(spark, merged.path)


def billing_reports_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both billing reports directly from the raw CSV backups."""
    backups = RawBackups(Warehouse(spark, data_dir).backup_records())
    quarantine = StoredTable(spark, make_unique_path(spark, "quarantine"))
    return run_billing_from_csv(
        backups, create_empty_report_folder(spark), quarantine, year_end.CLOSING_RUN
    )


def late_bill_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every late bill joined to its current customer record."""
    return late_payments.get_late_bill_details(open_history_source(spark, data_dir))


def top_late_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the most late payments."""
    return late_payments.rank_top_late_payers(
        late_payments.late_payments(open_history_source(spark, data_dir))
    )


def top_late_payers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the most late payments per segment and connection type."""
    return late_payments.rank_top_late_payers_per_segment(
        late_payments.late_payments(open_history_source(spark, data_dir))
    )


def late_payment_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the late-payment report as of the start of each month since April."""
    months = month_starts(year_end.Q2_START, year_end.NEXT_YEAR_START)
    report_rows = late_payments.publish_late_payments_backfill(
        open_history_source(spark, data_dir), create_empty_report_folder(spark), months
    )
    return report_rows.selectExpr(
        "date(run_time) AS as_of", *late_payments.LATE_PAYMENTS.columns
    )


def late_payment_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store November's late-payment report, apply December's batches, and return the changed rows."""
    histories = open_history_source(spark, data_dir)
    state = BillingState(spark, make_unique_path(spark, "billing-state"))
    is_new = F.col("batch_ts") >= timestamp_literal(year_end.DECEMBER_START)
    state.apply(
        {
            table: histories.history(table).filter(~is_new)
            for table in (BILLING, CUSTOMERS)
        }
    )
    state.refresh_late_payments()
    state.apply(
        {
            table: histories.history(table).filter(is_new)
            for table in (BILLING, CUSTOMERS)
        }
    )
    return state.refresh_late_payments()
