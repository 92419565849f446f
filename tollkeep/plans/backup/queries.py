"""Entry points that back up the tables in a data directory to a new backup store."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollkeep.functions.times import EPOCH, timestamp_literal
from tollkeep.operators.deltas import is_changed_since
from tollkeep.plans import year_end
from tollkeep.plans.backup.backfill import (
    WeekdaySchedule,
    compute_billing_control_totals,
    catch_up,
)
from tollkeep.runtime import make_unique_path
from tollkeep.sources.backup_store import BackupStore
from tollkeep.sources.warehouse import Warehouse
from tollkeep.sources.watermarks import build_manifest_df
from tollkeep.tables import BILLING, RATINGS


def create_empty_store(warehouse: Warehouse, **options) -> BackupStore:
    """Create an empty store with a copy of the warehouse's watermarks, which can be rewound to replay any day."""
    store = BackupStore(
        warehouse.spark,
        make_unique_path(warehouse.spark, "backup"),
        allow_rewind=True,
        **options
    )
    store.watermarks.start_from(warehouse.watermarks())
    return store


def backup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill four months of missed weekday billing backups, with one batch per run."""
    store = BackupStore(spark, make_unique_path(spark, "backup"))
    missed_runs = WeekdaySchedule(year_end.FIRST_MISSED_RUN_DAY, year_end.LAST_DAY)
    catch_up(BILLING, Warehouse(spark, data_dir), store, missed_runs)
    return compute_billing_control_totals(store)


def csv_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ratings, including their free text, as one CSV batch and read it back."""
    store = BackupStore(spark, make_unique_path(spark, "backup"))
    ratings = Warehouse(spark, data_dir).source(RATINGS.name)
    return store.read_batch(
        store.write_batch(RATINGS.name, ratings, EPOCH, year_end.CLOSING_RUN)
    )
