"""Incremental maintenance of the billing reports from new batches, avoiding a full rebuild from history.

The state is a pipeline of stored tables::

    current bills ──> totals per customer ──┬──> late-payment report
    current customers ──────────────────────┴──> averages per tier <── current plans

Merging row versions into the current tables is idempotent, and every downstream table records how many versions
of its inputs it has processed. Batches can therefore be applied out of order, replayed, or retried after any failure.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollkeep.functions.billing import MONEY_TOTAL_TYPE
from tollkeep.operators.deltas import union_by_name
from tollkeep.operators.joins import null_safe_join
from tollkeep.plans.current import (
    BILL_VALUE_COLUMNS,
    CUSTOMER_GROUP_COLUMNS,
    aggregate_bills_by_customer,
)
from tollkeep.plans.history.state import merge_delta
from tollkeep.plans.reports.bill_amounts import tier_averages
from tollkeep.plans.reports.late_payments import LATE_PAYMENTS, filter_late_payers
from tollkeep.runtime import run_in_parallel
from tollkeep.sources.stored_table import DELETED, StoredTable
from tollkeep.tables import BILLING, CUSTOMERS, DEFAULT_ID_TYPE, PLANS, Table, to_ddl

_TOTALS_COLUMN_TYPES = {
    "row_count": "bigint",
    "value_count": "bigint",
    "value_sum": MONEY_TOTAL_TYPE,
    "late_payment_count": "bigint",
}

# These columns come first in their schemas, so the omitted ones could only break ties that don't affect the reports.
_REPORT_COLUMNS_BY_TABLE = {
    BILLING: BILL_VALUE_COLUMNS,
    CUSTOMERS: CUSTOMER_GROUP_COLUMNS,
    PLANS: (),
}


def get_state_columns(table: Table) -> dict[str, str]:
    """Return the names and types of the table's history columns that the reports require."""
    names = (table.key, *_REPORT_COLUMNS_BY_TABLE[table], "updated_at", "batch_ts")
    return {name: table.history_columns[name] for name in names}


class BillingState:
    """State tables for the incrementally maintained billing reports, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, id_type: str = DEFAULT_ID_TYPE):
        self.spark = spark
        self.current = {
            table: StoredTable(
                spark,
                f"{path}/{table.name}",
                to_ddl(get_state_columns(table)),
                [table.key],
            )
            for table in (
                base_table.with_ids(id_type) for base_table in _REPORT_COLUMNS_BY_TABLE
            )
        }
        self.totals = StoredTable(
            spark,
            f"{path}/customer_totals",
            to_ddl({"customer_id": id_type, **_TOTALS_COLUMN_TYPES}),
            ["customer_id"],
        )
        report_schema = to_ddl({**LATE_PAYMENTS.columns, "customer_id": id_type})
        self.late_payments = StoredTable(
            spark, f"{path}/{LATE_PAYMENTS.name}", report_schema, ["customer_id"]
        )

    @property
    def tables(self) -> list[StoredTable]:
        """All state tables."""
        return [*self.current.values(), self.totals, self.late_payments]

    def apply(
        self, deltas: Mapping[Table, DataFrame], *, may_be_empty: bool = True
    ) -> None:
        """Merge bill, customer or plan deltas into the current tables and update the affected customer totals.

        If every delta is known to have rows, pass ``may_be_empty=False`` to skip the ``isEmpty`` checks.
        """

        def merge_table(table: Table) -> None:
            if not (may_be_empty and deltas[table].isEmpty()):
                merge_delta(self.current[table], deltas[table])

        run_in_parallel(self.spark, merge_table, deltas)
        if self.totals.progress("bills") < self.current[BILLING].version_count:
            self._update_totals()

    def refresh_late_payments(self) -> DataFrame:
        """Recompute the stored report rows for customers affected by changes since the last refresh.

        Returns the rows that changed, each with its ``action``, ``old_count`` and ``new_count``.
        """
        customers = self.current[CUSTOMERS]
        report = self.late_payments
        inputs = {"totals": self.totals, "customers": customers}
        changed_ids = union_by_name(
            table.changes(report.progress(name)).select("customer_id")
            for name, table in inputs.items()
        )
        accounts = self.totals.rows_for(changed_ids, exact=False).join(
            customers.rows_for(changed_ids), "customer_id"
        )
        new_rows = filter_late_payers(accounts)
        start_version = report.version_count
        progress = {name: table.version_count for name, table in inputs.items()}
        report.upsert(
            _diff_report_rows(report.rows_for(changed_ids), new_rows), progress
        )
        return report.changes(start_version).selectExpr(
            "customer_id",
            "action",
            *CUSTOMER_GROUP_COLUMNS,
            "old_count",
            "late_payment_count AS new_count",
        )

    def tier_averages(self) -> DataFrame:
        """Compute each tier's bill count and average from the customer totals, without scanning the bills."""
        customers = (
            self.current[CUSTOMERS].read().select("customer_id", "value_segment")
        )
        accounts = null_safe_join(
            self.totals.read().filter("row_count > 0"), customers, ["customer_id"]
        )
        return tier_averages(accounts, self.current[PLANS].read())

    def _update_totals(self) -> None:
        """Add each changed bill to its customer's totals and subtract the version it replaced."""
        bills = self.current[BILLING]
        changes = bills.changes(self.totals.progress("bills"))
        increments = aggregate_bills_by_customer(
            _build_signed_bill_deltas(changes), sign="sign"
        )
        self.totals.increment(increments, {"bills": bills.version_count})


def _build_signed_bill_deltas(changes: DataFrame) -> DataFrame:
    """Emit each changed bill with ``sign`` 1 and any version it replaced with ``sign`` -1, in a single scan."""
    old_values = {f"old_{name}": F.col("replaced")[name] for name in BILL_VALUE_COLUMNS}
    signs = {"added": F.lit(1), "withdrawn": F.when(F.col("replaced").isNotNull(), -1)}
    return (
        changes.withColumns(old_values | signs)
        .unpivot([*BILL_VALUE_COLUMNS, *old_values], list(signs), "action", "sign")
        .filter("sign IS NOT NULL")
        .selectExpr(
            "sign",
            *(
                f"IF(sign > 0, {name}, old_{name}) AS {name}"
                for name in BILL_VALUE_COLUMNS
            ),
        )
    )


def _diff_report_rows(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Compute the upserts and deletes that transform ``old_rows`` into ``new_rows``."""
    values_struct = f"struct({', '.join(CUSTOMER_GROUP_COLUMNS)}, late_payment_count)"
    return (
        old_rows.selectExpr("customer_id", f"{values_struct} AS old")
        .join(
            new_rows.selectExpr("customer_id", f"{values_struct} AS new"),
            "customer_id",
            "full",
        )
        .filter("NOT old <=> new")
        .selectExpr(
            "customer_id",
            *(
                f"coalesce(new.{name}, old.{name}) AS {name}"
                for name in CUSTOMER_GROUP_COLUMNS
            ),
            "coalesce(new.late_payment_count, 0) AS late_payment_count",
            "coalesce(old.late_payment_count, 0) AS old_count",
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS action",
            f"new IS NULL AS {DELETED}",
        )
    )
