"""Incremental maintenance of the two billing reports from streaming deltas.

A paid or corrected bill must be retracted from the aggregates that included it, which a chained streaming
aggregation cannot do. Each micro-batch is therefore applied to a :class:`BillingState`.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollkeep.functions.times import local_run_time
from tollkeep.operators.deltas import union_by_name
from tollkeep.plans.reports.bill_amounts import BILL_AMOUNTS
from tollkeep.plans.reports.maintained import BillingState, get_state_columns
from tollkeep.runtime import materialize, scratch_scope
from tollkeep.sources.published import ReportStore
from tollkeep.sources.stored_table import StoredTable
from tollkeep.streaming.runner import StreamingJob, expire_old_versions
from tollkeep.tables import BILLING, CUSTOMERS, DEFAULT_ID_TYPE, PLANS, Table


def _split_by_table(
    batch_df: DataFrame, tables: Iterable[Table]
) -> dict[Table, DataFrame]:
    """Split a micro-batch by table, omitting tables with no rows.

    Filters are not pushed down to a micro-batch's source files, so every use of it scans all of its bills. A single
    pass therefore counts each table's rows and materializes the smaller tables. Bills make up most of the data and
    are not materialized.
    """
    filters = {table: F.col("table_name") == table.name for table in tables}
    row_counts = Observation()
    observed_df = batch_df.observe(
        row_counts, *(F.count_if(filters[table]).alias(table.name) for table in filters)
    )
    non_billing_df = materialize(observed_df.filter(~filters[BILLING]))
    non_empty = [table for table in filters if row_counts.get[table.name]]
    return {
        table: (batch_df if table == BILLING else non_billing_df).filter(filters[table])
        for table in non_empty
    }


class _BillingJob(StreamingJob):
    def __init__(
        self, spark: SparkSession, state_dir: str, id_type: str = DEFAULT_ID_TYPE
    ):
        super().__init__(spark, state_dir)
        self._state = BillingState(spark, state_dir, id_type)

    def _maintain(
        self,
        streams: Mapping[Table, DataFrame],
        refresh_report: Callable[[], object],
        poll: bool,
    ) -> StreamingQuery:
        """Run all streams as one query, so that they share a checkpoint and the state has a single writer."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self._state.apply(
                    _split_by_table(batch_df, streams), may_be_empty=False
                )
            refresh_report()
            expire_old_versions(self._state.tables, batch_id)

        union_df = union_by_name(
            df.select(*get_state_columns(table), F.lit(table.name).alias("table_name"))
            for table, df in streams.items()
        )
        return self._run(union_df.writeStream.foreachBatch(process_batch), poll)


class LiveLatePayments(_BillingJob):
    """Maintains the late-payment report as a stored table, updated from bill and customer deltas."""

    def start(
        self, bills_df: DataFrame, customers_df: DataFrame, *, poll: bool = False
    ) -> StreamingQuery:
        """Process the available deltas, and keep polling for new ones if ``poll`` is set."""
        return self._maintain(
            {BILLING: bills_df, CUSTOMERS: customers_df},
            self._state.refresh_late_payments,
            poll,
        )

    def read(self) -> DataFrame:
        """Read the current report."""
        return self._state.late_payments.read()


class LiveTierAverages(_BillingJob):
    """Stores and republishes the average bill per tier after every non-empty micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        reports: ReportStore,
        id_type: str = DEFAULT_ID_TYPE,
    ):
        super().__init__(spark, state_dir, id_type)
        self._reports = reports
        self._averages = StoredTable(
            spark,
            f"{state_dir}/{BILL_AMOUNTS.name}",
            "plan_tier string, bill_count bigint, average_bill_amount double",
        )

    def start(
        self,
        bills_df: DataFrame,
        customers_df: DataFrame,
        plans_df: DataFrame,
        *,
        poll: bool = False,
    ) -> StreamingQuery:
        """Process the available deltas, and keep polling for new ones if ``poll`` is set."""
        return self._maintain(
            {BILLING: bills_df, CUSTOMERS: customers_df, PLANS: plans_df},
            self._publish,
            poll,
        )

    def read(self) -> DataFrame:
        """Read the current bill count and average bill amount per tier."""
        return self._averages.read()

    def _publish(self) -> None:
        averages_df = self._averages.replace(self._state.tier_averages())
        self._reports.publish(BILL_AMOUNTS, averages_df, local_run_time())
