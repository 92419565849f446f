"""Raw-file job entry points. Each reads the ``backup_files`` table of one data directory."""

from pyspark.sql import DataFrame, SparkSession

from tollkeep.plans.rawfiles import inspection, scans
from tollkeep.runtime import make_unique_path
from tollkeep.sources.raw_backups import RawBackups
from tollkeep.sources.stored_table import StoredTable
from tollkeep.sources.warehouse import Warehouse
from tollkeep.tables import BILLING, CUSTOMERS, RATINGS


def _load_raw_backups(spark: SparkSession, data_dir: str) -> RawBackups:
    return RawBackups(Warehouse(spark, data_dir).backup_records())


def csv_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all billing CSV batches into one typed history."""
    quarantine = StoredTable(spark, make_unique_path(spark, "quarantine"))
    return scans.scan_history(_load_raw_backups(spark, data_dir), BILLING, quarantine)


def csv_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each site's latest batch of ratings."""
    return scans.scan_latest_batches(_load_raw_backups(spark, data_dir), RATINGS)


def csv_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the customer batches by column name, allowing their schemas to differ."""
    destination = StoredTable(spark, make_unique_path(spark, "combined-customers"))
    combined = scans.union_batches_by_name(
        _load_raw_backups(spark, data_dir), CUSTOMERS, destination, ["contact_channel"]
    )
    return combined.select("object_key", *CUSTOMERS.columns, "contact_channel")


def csv_history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors per history file and quarantine invalid records."""
    return inspection.validate_history_files(
        _load_raw_backups(spark, data_dir),
        StoredTable(spark, make_unique_path(spark, "quarantine")),
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each history file's column types from its own values."""
    return inspection.infer_types(_load_raw_backups(spark, data_dir))


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the history files in which columns were added, removed or reordered."""
    return inspection.detect_schema_drift(_load_raw_backups(spark, data_dir))


def backup_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object in the backup store with its kind, table, batch and size."""
    return inspection.build_catalog(_load_raw_backups(spark, data_dir))
