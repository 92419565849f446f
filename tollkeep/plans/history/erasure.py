"""Erase closed accounts from the backups, since incremental backups do not capture source deletes."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollkeep.operators.deltas import union_by_name
from tollkeep.operators.joins import broadcast_or_salted_join
from tollkeep.plans.current import current_bills
from tollkeep.runtime import run_in_parallel, materialize
from tollkeep.sources.interfaces import HistorySource, LiveTableSource
from tollkeep.sources.locations import StoredHistorySource
from tollkeep.tables import BILLING, CUSTOMERS, RATINGS, Table

logger = logging.getLogger(__name__)


def erase_closed_accounts(
    histories: HistorySource, source: LiveTableSource, destination: StoredHistorySource
) -> DataFrame:
    """Rewrite the customer, billing and rating histories without the accounts deleted from ``source``.

    Removes all rows of a closed account and every version of the bills it currently owns, since an older version
    would otherwise become current. Returns ``rows_erased`` and ``rows_kept`` per ``table_name`` and original
    ``batch_ts``.

    Erased rows are never written, so no file in a new ``destination`` contains them. Each table is replaced
    atomically and the customer table is processed last, so an interrupted run is safe to retry, even in place.
    Files left in ``destination`` by earlier runs are reported in a warning and must be removed by their owner.
    """
    backup_ids = histories.history(CUSTOMERS).select("customer_id").dropna().distinct()
    live_ids = source.source(CUSTOMERS.name).select("customer_id").distinct()
    closed_accounts = materialize(backup_ids.join(live_ids, "customer_id", "anti"))
    bill_owners = current_bills(histories, ["customer_id"]).dropna()
    bills_to_erase = broadcast_or_salted_join(
        bill_owners, closed_accounts, ["customer_id"], ["billing_id"], "semi"
    ).select("billing_id")

    def erase_from_table(table: Table) -> DataFrame:
        history = histories.history(table)
        salt_columns = [table.key, "updated_at", "batch_ts"]
        counts_before = materialize(
            history.groupBy("batch_ts").agg(F.expr("count(*) AS rows_before"))
        )
        retained_rows = broadcast_or_salted_join(
            history, closed_accounts, ["customer_id"], salt_columns, "anti"
        )
        if table is BILLING:
            retained_rows = broadcast_or_salted_join(
                retained_rows, bills_to_erase, ["billing_id"], salt_columns, "anti"
            )
        target_table = destination.stored(table)
        counts_after = (
            target_table.replace(retained_rows)
            .groupBy("batch_ts")
            .agg(F.expr("count(*) AS rows_kept"))
        )
        if superseded_folders := target_table.superseded_folders():
            logger.warning(
                "These superseded folders may still hold erased rows: %s",
                ", ".join(superseded_folders),
            )
        counts = counts_before.join(counts_after, "batch_ts", "left").fillna(
            {"rows_kept": 0}
        )
        return counts.selectExpr(
            f"'{table.name}' AS table_name",
            "batch_ts",
            "rows_before - rows_kept AS rows_erased",
            "rows_kept",
        )

    return union_by_name(
        [
            *run_in_parallel(destination.spark, erase_from_table, [BILLING, RATINGS]),
            erase_from_table(CUSTOMERS),
        ]
    )
