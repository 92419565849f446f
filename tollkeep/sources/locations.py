"""Open a history source by detecting its storage layout."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tollkeep.errors import MissingHistoryError
from tollkeep.sources.backup_store import WATERMARK_DIR, BackupStore
from tollkeep.sources.files import HadoopPath
from tollkeep.sources.interfaces import HistorySource
from tollkeep.sources.stored_table import COMMIT_FOLDER, StoredTable
from tollkeep.sources.warehouse import Warehouse
from tollkeep.tables import DEFAULT_ID_TYPE, TABLES_BY_NAME, Table


class StoredHistorySource:
    """One stored table per business table under ``path``, as written by streaming, compaction and retention jobs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def stored(self, table: Table) -> StoredTable:
        """Open the stored table that holds a table's history."""
        return StoredTable(self.spark, f"{self.path}/{table.name}")

    def history(self, table: Table) -> DataFrame:
        """Read a table's history. Compacted row images use their last ``batch_ts``, so current rows are unchanged."""
        stored_table = self.stored(table)
        if not stored_table.version_count:
            raise MissingHistoryError(f"No history of {table.name} under {self.path}")
        return (
            stored_table.read()
            .withColumnRenamed("last_batch_ts", "batch_ts")
            .drop("first_batch_ts", "copies", "in_base")
        )


def open_history_source(
    spark: SparkSession,
    location: str,
    *,
    discover_columns: bool = False,
    id_type: str = DEFAULT_ID_TYPE,
) -> HistorySource:
    """Open ``location`` as a backup store, a directory of stored histories, or a directory of Parquet history tables.

    The options apply only to :class:`Warehouse`. The other sources store their own schemas.
    """
    root_dir = HadoopPath(spark, location)
    if not root_dir.exists():
        raise MissingHistoryError(f"There is no history at {root_dir.path}")
    if root_dir.has(WATERMARK_DIR):
        return BackupStore(spark, root_dir.path)
    if any(root_dir.has(f"{name}/{COMMIT_FOLDER}") for name in TABLES_BY_NAME):
        return StoredHistorySource(spark, root_dir.path)
    return Warehouse(
        spark, root_dir.path, discover_columns=discover_columns, id_type=id_type
    )


def prune_batches(
    history_source: HistorySource, run_filter: Callable[[datetime], bool]
) -> HistorySource:
    """Prune a backup store's batches by run time before file listing. Callers must still filter by ``batch_ts``."""
    return (
        history_source.only_runs(run_filter)
        if isinstance(history_source, BackupStore)
        else history_source
    )


def exclude_lost_runs(history_source: HistorySource) -> HistorySource:
    """Exclude runs with a batch missing from the backup store, so the remaining runs can be read."""
    incomplete_runs = (
        {entry.new_watermark for entry in history_source.lost_batches()}
        if isinstance(history_source, BackupStore)
        else ()
    )
    return prune_batches(
        history_source, lambda run_time: run_time not in incomplete_runs
    )
