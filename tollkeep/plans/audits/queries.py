"""Entry points that run the audits against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollkeep.operators.deltas import union_by_name
from tollkeep.plans.audits import backups, live_tables, report_gaps, sketches
from tollkeep.sources.locations import open_history_source
from tollkeep.sources.warehouse import Warehouse
from tollkeep.tables import BILLING, CUSTOMERS, PLANS, RATINGS


def delta_notice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's delta notices against the batches in the histories."""
    warehouse = Warehouse(spark, data_dir)
    return backups.audit_notices(
        warehouse.notices(), warehouse, (BILLING, CUSTOMERS, RATINGS, PLANS)
    )


def batch_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed, resent, stale and repeated rows of each billing batch."""
    return backups.profile_batches(
        open_history_source(spark, data_dir).history(BILLING), BILLING
    )


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bills whose latest version is ambiguous."""
    return backups.find_version_conflicts(
        open_history_source(spark, data_dir).history(BILLING), BILLING
    )


def report_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bill counts and amounts that each billing report includes or excludes, by reason."""
    return report_gaps.summarize_billing_report_outcomes(
        open_history_source(spark, data_dir)
    )


def rating_delta_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each run's ratings included in its rating report."""
    return report_gaps.compute_rating_report_coverage(
        open_history_source(spark, data_dir)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer ids referenced by live bills, ratings or devices but missing from the customer table."""
    warehouse = Warehouse(spark, data_dir)
    return live_tables.find_orphan_customer_ids(warehouse, warehouse)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five live tables."""
    return live_tables.profile_columns(spark, Warehouse(spark, data_dir))


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bills and customers backed up per day, per month and overall."""
    return sketches.estimate_changed_keys(
        open_history_source(spark, data_dir).history(BILLING)
    )


def approx_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter customers in the billing and rating histories."""
    histories = open_history_source(spark, data_dir)
    return union_by_name(
        sketches.find_heavy_hitter_customers(histories.history(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in (BILLING, RATINGS)
    )
