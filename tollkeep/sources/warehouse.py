"""A directory of Parquet tables: source table exports, their histories and backup metadata."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tollkeep.errors import MissingHistoryError
from tollkeep.operators.deltas import filter_changed_since
from tollkeep.sources.files import HadoopPath
from tollkeep.tables import (
    DEFAULT_ID_TYPE,
    NOTIFICATION_SCHEMA,
    RECORD_SCHEMA,
    WATERMARK_SCHEMA,
    WATERMARK_TABLE,
    Table,
)


class Warehouse:
    """Reads tables stored as ``<name>.parquet`` files or directories under ``path``.

    History tables are read with their declared schemas to avoid schema inference from file footers. Pass
    ``discover_columns=True`` if they have extra columns that must be preserved or compared, and ``id_type="string"``
    if their IDs are strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        discover_columns: bool = False,
        id_type: str = DEFAULT_ID_TYPE,
    ):
        self.spark = spark
        self._folder = HadoopPath(spark, path)
        self._discover_columns = discover_columns
        self._id_type = id_type
        self._opened: dict[str, DataFrame] = {}

    def source(self, table_name: str) -> DataFrame:
        """Read ``<table_name>_source`` with all of its columns."""
        return self._read(f"{table_name}_source")

    def changed_rows(self, table_name: str, watermark: datetime) -> DataFrame:
        """Read the rows of ``<table_name>_source`` created or updated after ``watermark``."""
        return filter_changed_since(self.source(table_name), watermark)

    def history(self, table: Table) -> DataFrame:
        """Read ``<table>_history``."""
        name = f"{table.name}_history"
        if not self._folder.has(f"{name}.parquet"):
            raise MissingHistoryError(
                f"No history of {table.name} under {self._folder.path}"
            )
        return self._read(
            name,
            (
                None
                if self._discover_columns
                else table.with_ids(self._id_type).history_schema
            ),
        )

    def watermarks(self) -> DataFrame:
        """Read the timestamp of each table's last backup."""
        return self._read(WATERMARK_TABLE, WATERMARK_SCHEMA)

    def notices(self) -> DataFrame:
        """Read the notifications for each backup run and table."""
        return self._read("delta_notices", NOTIFICATION_SCHEMA)

    def backup_records(self) -> DataFrame:
        """Read raw CSV backups stored as one row per record."""
        return self._read("backup_files", RECORD_SCHEMA)

    def _read(self, name: str, schema: str | None = None) -> DataFrame:
        """Load a table once and reuse the DataFrame, so the whole job sees the same file listing."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.load(
                self._folder.child(f"{name}.parquet"), "parquet", schema
            )
        return self._opened[name]
