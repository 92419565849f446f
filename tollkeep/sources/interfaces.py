"""Storage-agnostic protocols for reading live tables and backup histories."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame

from tollkeep.tables import Table


class LiveTableSource(Protocol):
    """A source of current table data, such as a database or a database export."""

    def source(self, table_name: str) -> DataFrame:
        """Read all columns of a live table, including those outside the declared schema."""

    def changed_rows(self, table_name: str, watermark: datetime) -> DataFrame:
        """Read only the rows created or updated strictly after ``watermark``."""


class HistorySource(Protocol):
    """A source of all rows backed up so far."""

    def history(self, table: Table) -> DataFrame:
        """Read every backed-up row image of a table, each with the ``batch_ts`` of its run.

        Raises:
            MissingHistoryError: If the table has never been backed up.
        """
