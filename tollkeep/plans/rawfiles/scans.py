"""Read raw backup files into typed tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollkeep.errors import MissingHistoryError
from tollkeep.operators.joins import broadcast_or_salted_join
from tollkeep.sources.raw_backups import PARSED_COLUMNS, RawBackups, extract_root_dir
from tollkeep.sources.stored_table import StoredTable
from tollkeep.tables import Table


def scan_history(
    backups: RawBackups, table: Table, quarantine: StoredTable
) -> DataFrame:
    """Read a table's valid records with their ``object_key`` and ``batch_ts``, and quarantine invalid records."""
    backups.require([table])
    parsed = backups.parse([table]).materialized()
    quarantine.replace(parsed.rejected())
    return parsed.valid(table, "object_key", "batch_ts")


def scan_batch(backups: RawBackups, table: Table, object_key: str) -> DataFrame:
    """Read the valid records from the history file at ``object_key``, which must exist."""
    batch = RawBackups(
        backups.records.filter(F.col("object_key") == object_key), backups.id_type
    )
    if not batch.has_history(table):
        raise MissingHistoryError(f"There is no batch {object_key} of {table.name}")
    return batch.parse([table]).valid(table, "object_key")


def scan_latest_batches(backups: RawBackups, table: Table) -> DataFrame:
    """Read a table's valid records from each site's latest history file."""
    latest_files = (
        backups.files([table])
        .groupBy(extract_root_dir())
        .agg(F.expr("max(struct(batch_ts, object_key)).object_key AS object_key"))
        .select("object_key")
    )
    batches = RawBackups(
        broadcast_or_salted_join(
            backups.records, latest_files, ["object_key"], ["record_no"]
        ),
        backups.id_type,
    )
    return batches.parse([table]).valid(table, "object_key")


def union_batches_by_name(
    backups: RawBackups,
    table: Table,
    destination: StoredTable,
    expected_columns: Sequence[str] = (),
) -> DataFrame:
    """Write and return a table's valid records with the union of all header columns.

    Columns outside the table's schema are kept as strings. Those in ``expected_columns`` are included even if no
    file has them.
    """
    header_names = (
        backups.headers([table]).select(F.explode("names").alias("name")).distinct()
    )
    discovered_columns = sorted(row.name for row in header_names.collect())
    extra_columns = [
        name
        for name in dict.fromkeys([*expected_columns, *discovered_columns])
        if name not in table.columns
    ]
    text_columns = _deduplicate_column_names(
        extra_columns, taken=[*table.columns, *PARSED_COLUMNS]
    )
    return destination.replace(
        backups.parse([table], text_columns).valid(table, *text_columns, "object_key")
    )


def _deduplicate_column_names(
    header_names: Sequence[str], taken: Iterable[str]
) -> dict[str, str]:
    """Map unique column names to header names, adding a numeric suffix on collision (case-insensitive, like Spark)."""
    used_names = {name.lower() for name in taken} | {""}
    column_to_header = {}
    for header_name in header_names:
        name, suffix = header_name, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{header_name}_{suffix}"
        used_names.add(name.lower())
        column_to_header[name] = header_name
    return column_to_header
