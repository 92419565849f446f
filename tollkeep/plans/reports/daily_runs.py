"""End-to-end jobs that publish reports from live tables or raw backup files."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollkeep.functions.times import LOCAL_ZONE, local_run_time
from tollkeep.operators.deltas import union_by_name
from tollkeep.operators.joins import null_safe_join
from tollkeep.plans.backup.incremental import back_up_tables
from tollkeep.plans.current import (
    aggregate_bills_by_customer,
    current_bills,
    get_current_customers,
)
from tollkeep.plans.reports.bill_amounts import BILL_AMOUNTS, tier_averages
from tollkeep.plans.reports.late_payments import LATE_PAYMENTS, filter_late_payers
from tollkeep.plans.reports.outcomes import NO_ANALYSIS, PUBLISHED, RatingOutcomes
from tollkeep.plans.reports.ratings import RATING_AVERAGES, average_ratings_per_run
from tollkeep.runtime import run_in_parallel, create_small_dataframe, materialize
from tollkeep.sources.backup_store import BackupStore
from tollkeep.sources.interfaces import HistorySource, LiveTableSource
from tollkeep.sources.published import ReportStore, ReportLayout
from tollkeep.sources.raw_backups import RawBackups
from tollkeep.sources.stored_table import StoredTable
from tollkeep.tables import BILLING, CUSTOMERS, DEFAULT_ID_TYPE, PLANS, RATINGS, to_ddl

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 10
BILLING_REPORTS = (LATE_PAYMENTS, BILL_AMOUNTS)
BILLING_INPUTS = (BILLING, CUSTOMERS, PLANS)


def preview(layout: ReportLayout, report: DataFrame) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` rows of a report, in its published sort order."""
    return report.orderBy(*layout.order()).limit(PREVIEW_ROWS)


def _log_preview(layout: ReportLayout, report: DataFrame) -> None:
    if logger.isEnabledFor(logging.INFO):
        lines = [layout.header, *preview(layout, report).collect()]
        logger.info(
            "%s begins:\n%s",
            layout.name,
            "\n".join(", ".join(map(str, line)) for line in lines),
        )


def read_billing_reports(
    reports: ReportStore, run_time: datetime, customers: DataFrame
) -> DataFrame:
    """Union a run's two billing reports, tagged by a ``report`` column, using the ID type of ``customers``."""
    return union_by_name(
        reports.read(layout.with_ids_of(customers), run_time)
        .withColumnRenamed("plan_tier", "value_segment")
        .select(F.lit(layout.name).alias("report"), "*")
        for layout in BILLING_REPORTS
    )


def publish_billing_reports(
    histories: HistorySource, reports: ReportStore, run_time: datetime
) -> DataFrame:
    """Publish and return the late-payment and billing amount reports, computing current bills and customers once."""
    totals = aggregate_bills_by_customer(current_bills(histories))
    plans = histories.history(PLANS)
    accounts = materialize(
        null_safe_join(totals, get_current_customers(histories), ["customer_id"])
    )
    outputs = [
        (LATE_PAYMENTS, filter_late_payers(accounts)),
        (BILL_AMOUNTS, tier_averages(accounts, plans)),
    ]
    late_payers, _ = run_in_parallel(
        reports.spark, lambda output: reports.publish(*output, run_time), outputs
    )
    _log_preview(LATE_PAYMENTS, late_payers)
    return read_billing_reports(reports, run_time, accounts)


def run_billing_day(
    source: LiveTableSource,
    store: BackupStore,
    reports: ReportStore,
    run_time: datetime | None = None,
    *,
    zone: str = LOCAL_ZONE,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Back up the five tables, then publish and return both billing reports from the updated history.

    The reports start only after every backup has committed. The job is idempotent: rerunning with the same
    run time completes any unfinished work and is otherwise a no-op.
    """
    run_time = local_run_time(run_time, zone)
    previous_manifest = store.manifest()
    manifest = back_up_tables(source, store, run_time, lookback=lookback)
    has_new_batches = any(entry not in previous_manifest for entry in manifest)
    if has_new_batches or not all(
        reports.is_published(layout, run_time) for layout in BILLING_REPORTS
    ):
        return publish_billing_reports(store, reports, run_time)
    return read_billing_reports(reports, run_time, store.history(CUSTOMERS))


def run_billing_from_csv(
    backups: RawBackups,
    reports: ReportStore,
    quarantine: StoredTable,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish and return both billing reports from raw backup files, quarantining invalid records."""
    backups.require(BILLING_INPUTS)
    parsed = backups.parse(BILLING_INPUTS).materialized()
    quarantine.replace(parsed.rejected())
    return publish_billing_reports(parsed, reports, local_run_time(run_time))


def run_billing_from_folder(
    spark: SparkSession,
    backup_dir: str,
    report_dir: str,
    quarantine_dir: str,
    run_time: datetime | None = None,
    id_type: str = DEFAULT_ID_TYPE,
) -> DataFrame:
    """Run :func:`run_billing_from_csv` over the files under ``backup_dir``, which has one folder per site."""
    backups = RawBackups.from_folder(
        spark, backup_dir, tables=BILLING_INPUTS, id_type=id_type
    )
    reports = ReportStore(spark, report_dir)
    quarantine = StoredTable(spark, quarantine_dir)
    return run_billing_from_csv(backups, reports, quarantine, run_time)


def run_rating_day(
    source: LiveTableSource,
    store: BackupStore,
    reports: ReportStore,
    run_time: datetime | None = None,
    *,
    zone: str = LOCAL_ZONE,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Extract the five tables, then publish the rating report from this run's rating and customer deltas.

    ``store`` must be dedicated to this job, because jobs that share watermarks consume each other's changes.
    Returns the report rows with ``batch_id`` and ``status``. If either delta is empty, nothing is published
    and a single status row is returned. Either outcome is recorded in :class:`RatingOutcomes`.
    """
    run_time = local_run_time(run_time, zone)
    manifest = {
        entry.table_name: entry
        for entry in back_up_tables(source, store, run_time, lookback=lookback)
    }
    rating_entry = manifest[RATINGS.name]
    customer_entry = manifest[CUSTOMERS.name]
    if rating_entry.row_count and customer_entry.row_count:
        averages = average_ratings_per_run(
            store.read_batches([rating_entry]), store.read_batches([customer_entry])
        )
        status = PUBLISHED
        report = reports.publish(RATING_AVERAGES, averages, run_time)
        _log_preview(RATING_AVERAGES, report)
    else:
        logger.info("No new ratings or no changed customers: %s", NO_ANALYSIS)
        status = NO_ANALYSIS
        report = create_small_dataframe(
            store.spark, [(None, None)], to_ddl(RATING_AVERAGES.columns)
        )
    RatingOutcomes(reports).record(
        {run_time: status}, {run_time: report.count()} if status == PUBLISHED else {}
    )
    return report.select(
        F.lit(rating_entry.batch_id).alias("batch_id"),
        "connection_type",
        F.lit(status).alias("status"),
        "average_rating",
    )
