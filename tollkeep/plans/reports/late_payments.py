"""The late-payment report: late bill count per customer, in descending order."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollkeep.functions.billing import is_late
from tollkeep.functions.times import local_run_time, timestamp_literal
from tollkeep.operators.aggregates import group_count
from tollkeep.operators.versions import build_snapshot_intervals
from tollkeep.plans.current import (
    BILL_VALUE_COLUMNS,
    CUSTOMER_GROUP_COLUMNS,
    join_bills_to_customers,
    current_bills,
    get_current_customers,
)
from tollkeep.runtime import materialize
from tollkeep.sources.interfaces import HistorySource
from tollkeep.sources.locations import open_history_source
from tollkeep.sources.published import ReportStore, ReportLayout
from tollkeep.tables import BILLING, CUSTOMERS

LATE_PAYMENTS = ReportLayout(
    name="late_payment_analyses",
    columns={
        "customer_id": "bigint",
        "value_segment": "string",
        "connection_type": "string",
        "late_payment_count": "bigint",
    },
    order_by=["late_payment_count", "customer_id"],
    descending=["late_payment_count"],
)


def filter_late_payers(accounts: DataFrame, *extra_columns: str) -> DataFrame:
    """Pick the report's rows from customers with their ``late_payment_count``, keeping ``more`` columns.

    Customers without late bills, or with a null id, segment or connection type, are left out.
    """
    valid_accounts = accounts.dropna(subset=["customer_id", *CUSTOMER_GROUP_COLUMNS])
    return valid_accounts.filter("late_payment_count > 0").select(
        *extra_columns, *LATE_PAYMENTS.columns
    )


def late_payments(histories: HistorySource) -> DataFrame:
    """Count each customer's late current bills. Aggregating before the join limits skew from large accounts."""
    late_counts = group_count(
        current_bills(histories).filter(is_late()),
        ["customer_id"],
        "late_payment_count",
    )
    return filter_late_payers(
        late_counts.join(get_current_customers(histories), "customer_id")
    )


def publish_late_payments(
    spark: SparkSession,
    history_dir: str,
    report_dir: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish the report from the full history under ``history_dir`` and return the published rows."""
    report = late_payments(open_history_source(spark, history_dir))
    return ReportStore(spark, report_dir).publish(
        LATE_PAYMENTS, report, local_run_time(run_time)
    )


def backfill_late_payments(
    histories: HistorySource, run_times: Sequence[datetime]
) -> DataFrame:
    """Recompute the report as of each of ``run_times``, using only the batches before that time.

    Each history is scanned once, regardless of the number of run times.
    """
    run_times = sorted(set(run_times))
    snapshot = F.expr("explode(sequence(first_snapshot, last_snapshot)) AS snapshot")
    bills = build_snapshot_intervals(
        histories.history(BILLING), BILLING.key, run_times, BILL_VALUE_COLUMNS
    )
    customers = build_snapshot_intervals(
        histories.history(CUSTOMERS), CUSTOMERS.key, run_times, CUSTOMER_GROUP_COLUMNS
    )
    late_bills = bills.filter(is_late()).select("customer_id", snapshot)
    late_counts = group_count(
        late_bills, ["customer_id", "snapshot"], "late_payment_count"
    )
    accounts = late_counts.join(
        customers.select("*", snapshot), ["customer_id", "snapshot"]
    )
    run_time = F.get(F.array(*map(timestamp_literal, run_times)), "snapshot")
    return filter_late_payers(accounts.withColumn("run_time", run_time), "run_time")


def publish_late_payments_backfill(
    histories: HistorySource, reports: ReportStore, run_times: Sequence[datetime]
) -> DataFrame:
    """Publish :func:`backfill_late_payments` as one report per run time and return all rows."""
    report_rows = materialize(backfill_late_payments(histories, run_times))
    reports.publish_runs(LATE_PAYMENTS, report_rows, run_times)
    return report_rows


def get_late_bill_details(histories: HistorySource) -> DataFrame:
    """List the bills behind the report, including those that it omits for a null group key.

    ``updated_at_x`` is the bill's last change and ``updated_at_y`` the customer's.
    """
    bills = join_bills_to_customers(
        histories,
        [*BILL_VALUE_COLUMNS, "updated_at"],
        [*CUSTOMER_GROUP_COLUMNS, "updated_at"],
    )
    return bills.filter(is_late()).selectExpr(
        "billing_id",
        *BILL_VALUE_COLUMNS,
        *CUSTOMER_GROUP_COLUMNS,
        "updated_at_x",
        "updated_at_y",
        "datediff(payment_date, due_date) AS days_late",
    )


def rank_top_late_payers(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the report's first ``top_n`` rows with their rank. Each task keeps only its local top N."""
    sorted_payers_sql = (
        "sort_array(collect_list(struct(-late_payment_count AS lateness, *)))"
    )
    return (
        report.orderBy(*LATE_PAYMENTS.order())
        .limit(top_n)
        .selectExpr(f"posexplode({sorted_payers_sql}) AS (position, payer)")
        .selectExpr(
            "position + 1 AS late_rank", *(f"payer.{name}" for name in report.columns)
        )
    )


def rank_top_late_payers_per_segment(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the ``top_n`` late payers per segment and connection type, with their share of the group's late bills.

    Totals come from an aggregate rather than the window, which lets Spark limit every group to ``top_n`` rows
    per task before the shuffle.
    """
    window = Window.partitionBy(*CUSTOMER_GROUP_COLUMNS).orderBy(*LATE_PAYMENTS.order())
    top_payers = report.withColumn("late_rank", F.row_number().over(window)).filter(
        F.col("late_rank") <= top_n
    )
    totals = report.groupBy(*CUSTOMER_GROUP_COLUMNS).agg(
        F.expr("sum(late_payment_count) AS group_total")
    )
    return top_payers.join(totals, list(CUSTOMER_GROUP_COLUMNS)).selectExpr(
        *top_payers.columns, "late_payment_count / group_total AS late_share"
    )
