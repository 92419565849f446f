"""History job entry points. Each reads one data directory and writes any output to a unique path."""

from pyspark.sql import DataFrame, SparkSession

from tollkeep.functions.times import timestamp_literal
from tollkeep.plans import year_end
from tollkeep.plans.current import get_current_rows
from tollkeep.plans.history import changes, erasure, state, upkeep
from tollkeep.runtime import make_unique_path
from tollkeep.sources.locations import StoredHistorySource, open_history_source
from tollkeep.sources.stored_table import StoredTable
from tollkeep.sources.warehouse import Warehouse
from tollkeep.tables import BILLING, CUSTOMERS


def current_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the current billing table from its full history."""
    history = open_history_source(spark, data_dir).history(BILLING)
    return state.rebuild_state(
        history, BILLING, StoredTable(spark, make_unique_path(spark, "current-bills"))
    )


def current_customers_by_change_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest row by change time, flagging differences from the default version rule."""
    return state.compare_version_rules(
        open_history_source(spark, data_dir).history(CUSTOMERS), CUSTOMERS
    )


def point_in_time_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore bills and customers as of mid-year, and enrich each bill with customer attributes."""
    histories = open_history_source(spark, data_dir)
    bills, customers = state.restore_tables(
        spark, histories, year_end.Q3_START, make_unique_path(spark, "restore")
    )
    return state.enrich_restored_bills(bills, customers)


def customer_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validity intervals (SCD Type 2) of each customer's segment and connection type."""
    intervals = changes.customer_intervals(
        open_history_source(spark, data_dir).history(CUSTOMERS)
    )
    return StoredTable(spark, make_unique_path(spark, "customer-intervals")).replace(
        intervals
    )


def bill_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of bill inserts and updates, with before and after values."""
    return changes.build_bill_change_feed(
        open_history_source(spark, data_dir).history(BILLING)
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the billing history by deduplicating identical row versions."""
    history = open_history_source(spark, data_dir, discover_columns=True).history(
        BILLING
    )
    return upkeep.compact_history(
        history, StoredTable(spark, make_unique_path(spark, "compacted-history"))
    )


def history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the billing batches from before the last quarter into one base snapshot."""
    history = open_history_source(spark, data_dir, discover_columns=True).history(
        BILLING
    )
    destination = StoredTable(spark, make_unique_path(spark, "retained-history"))
    return upkeep.apply_history_retention(
        history, BILLING, year_end.Q4_START, destination
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the histories without accounts deleted from the live table, and return per-batch audit counts."""
    warehouse = Warehouse(spark, data_dir, discover_columns=True)
    return erasure.erase_closed_accounts(
        warehouse,
        warehouse,
        StoredHistorySource(spark, make_unique_path(spark, "erased-history")),
    )
