"""Consolidate backups from multiple sites with overlapping bill and customer IDs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollkeep.operators.deltas import union_by_name
from tollkeep.runtime import run_in_parallel
from tollkeep.sources.interfaces import HistorySource
from tollkeep.sources.locations import StoredHistorySource
from tollkeep.sources.raw_backups import RawBackups, extract_root_dir
from tollkeep.sources.stored_table import StoredTable
from tollkeep.tables import BILLING, CUSTOMERS, Table


def consolidate_sites(
    sites: Mapping[str, HistorySource],
    raw_sites: RawBackups,
    destination: StoredHistorySource,
    quarantine: StoredTable,
    tables: Sequence[Table] = (BILLING, CUSTOMERS),
) -> None:
    """Write one history per table, with IDs converted to ``<site>-<id>`` strings. Null IDs stay null.

    ``sites`` maps site names to typed histories. Each root directory of ``raw_sites`` is an additional site, whose
    invalid records are written to ``quarantine``.
    """
    parsed = raw_sites.parse(tables).materialized()
    quarantine.replace(parsed.rejected())

    def consolidate_table(table: Table) -> None:
        typed_dfs = (
            _prefix_ids_with_site(histories.history(table), table, F.lit(site))
            for site, histories in sites.items()
        )
        raw_df = _prefix_ids_with_site(
            parsed.valid(table, "batch_ts", "object_key"), table, extract_root_dir()
        )
        destination.stored(table).replace(union_by_name([*typed_dfs, raw_df]))

    run_in_parallel(destination.spark, consolidate_table, tables)


def _prefix_ids_with_site(df: DataFrame, table: Table, site: Column) -> DataFrame:
    prefixed_ids = {
        name: F.concat(site, F.lit("-"), F.col(name).cast("string"))
        for name in table.id_columns
    }
    return df.withColumns(prefixed_ids).select(*table.history_columns)
