"""Tests for computing and publishing the three reports, using datasets small enough to verify by hand."""

import logging
import shutil
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import (
    InMemoryTables,
    SimulatedCrash,
    assert_same_rows,
    read_csv_lines,
    get_file_mtimes,
    make_df,
)
from tollkeep.errors import MissingHistoryError
from tollkeep.functions.times import TimestampStyle, timestamp_literal
from tollkeep.plans.reports.bill_amounts import (
    average_bills_by_tier,
    publish_average_bills,
)
from tollkeep.plans.reports.daily_runs import run_billing_day, run_rating_day
from tollkeep.plans.reports.late_payments import (
    LATE_PAYMENTS,
    late_payments,
    publish_late_payments,
)
from tollkeep.plans.reports.maintained import BillingState
from tollkeep.plans.reports.outcomes import RatingOutcomes
from tollkeep.plans.reports.ratings import RATING_AVERAGES, publish_run_ratings
from tollkeep.runtime import override_spark_conf
from tollkeep.sources.backup_store import BackupStore
from tollkeep.sources.published import ReportStore
from tollkeep.sources.stored_table import StoredTable
from tollkeep.sources.warehouse import Warehouse
from tollkeep.tables import BILLING, CUSTOMERS, DEVICES, PLANS, RATINGS

RUN, NEXT_RUN, THIRD_RUN = (datetime(2024, 4, day, 10) for day in (1, 2, 3))


@pytest.fixture
def reports(spark, tmp_path):
    return ReportStore(spark, str(tmp_path / "reports"))


@pytest.fixture
def live(spark):
    def make_table_df(table, column_names, *rows):
        records = (
            {
                "created_at": "2024-01-01",
                **dict(zip(column_names.split(), row, strict=True)),
            }
            for row in rows
        )
        return make_df(spark, table.columns, *records)

    customers_df = make_table_df(
        CUSTOMERS,
        "customer_id value_segment connection_type updated_at",
        (1, "Silver", "Prepaid", "2024-01-01"),  # Superseded by the next row
        (1, "Gold", "Postpaid", "2024-02-01"),
        (
            2,
            "Silver",
            "Prepaid",
            None,
        ),  # Null updated_at takes precedence over the next row
        (2, "Gold", "Postpaid", "2024-02-01"),
        (3, "Gold", None, "2024-01-01"),
        (4, "Bronze", "Prepaid", "2024-01-01"),  # No matching plan tier
        (None, "Silver", "Prepaid", "2024-01-01"),
    )
    bills_df = make_table_df(
        BILLING,
        "billing_id customer_id bill_amount due_date payment_date updated_at",
        (10, 1, 100, "2024-01-31", None, "2024-01-01"),
        (
            10,
            1,
            110,
            "2024-01-31",
            "2024-01-31",
            "2024-01-31",
        ),  # Payment on the due date is on time
        (11, 1, 200, "2024-02-29", "2024-03-01", "2024-03-01"),
        (
            12,
            1,
            None,
            "2024-12-31",
            None,
            "2024-03-01",
        ),  # Unpaid bills count as late even before the due date
        (13, 2, 50, None, "2024-01-15", "2024-01-15"),
        (14, 3, 80, "2024-01-31", "2024-02-10", "2024-02-10"),
        (15, 4, 70, "2024-01-31", "2024-01-10", "2024-01-10"),
        (16, 99, 999, "2024-01-31", None, "2024-01-01"),  # Unknown customer
        (
            17,
            None,
            30,
            "2024-01-31",
            None,
            "2024-01-01",
        ),  # Null-safe join matches the customer with a null ID
    )
    ratings_df = make_table_df(
        RATINGS,
        "customer_id rating updated_at",
        *[(1, 5, "2024-02-01")] * 2,
        (1, 2, "2024-02-02"),
        (2, 3, "2024-02-01"),
        (3, 4, "2024-02-01"),
        (4, None, "2024-02-01"),
        (None, 1, NEXT_RUN),  # The only row in the next run's deltas
    )
    plans_df = make_table_df(
        PLANS,
        "tier updated_at",
        ("Gold", "2024-01-01"),
        ("Gold", "2024-02-01"),
        ("Silver", None),
    )
    return InMemoryTables(
        customer_information=customers_df,
        billing=bills_df,
        customer_rating=ratings_df,
        plans=plans_df,
        device_information=make_table_df(DEVICES, ""),
    )


def test_daily_billing_run_publishes_both_reports_idempotently(
    spark, live, reports, tmp_path
):
    run_billing_day(live, BackupStore(spark, str(tmp_path / "store")), reports, RUN)
    assert read_csv_lines(
        tmp_path / "reports/late_payment_analyses/run_stamp=20240401_100000"
    ) == [
        "customer_id,value_segment,connection_type,late_payment_count",
        "1,Gold,Postpaid,2",
        "2,Silver,Prepaid,1",
    ]
    assert read_csv_lines(
        tmp_path / "reports/billing_amount_analysis/run_stamp=20240401_100000"
    ) == [
        "Plan Tier,Average Bill Amount",
        "Gold,130.0",
        "Silver,40.0",
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        run_billing_day(
            live, BackupStore(spark, str(tmp_path / "store")), reports, RUN
        ).count()
        == 4
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_no_report_is_published_until_every_backup_has_succeeded(
    spark, live, reports, tmp_path
):
    del live.frames[DEVICES.name]
    with pytest.raises(KeyError):
        run_billing_day(live, BackupStore(spark, str(tmp_path / "store")), reports, RUN)
    assert get_file_mtimes(reports.path) == {}


def test_daily_rating_run_records_published_and_skipped_outcomes(
    spark, live, reports, tmp_path, caplog
):
    store = BackupStore(
        spark, str(tmp_path / "store"), stamp_style=TimestampStyle.DASHED
    )
    with caplog.at_level(logging.INFO, "tollkeep"):
        run_rating_day(live, store, reports, RUN)
    report_dir = (
        tmp_path / "reports/customer_rating_analyses/run_stamp=2024-04-01_10-00-00"
    )
    assert read_csv_lines(report_dir) == [
        "Connection Type,Average Rating",
        "Postpaid,3.5",
        "Prepaid,2.0",
    ]
    assert "Postpaid, 3.5\nPrepaid, 2.0" in "\n".join(caplog.messages)

    skipped_df = run_rating_day(live, store, reports, NEXT_RUN)
    assert_same_rows(
        skipped_df.collect(),
        [("2024-04-02_10-00-00", None, "no analysis performed", None)],
    )
    assert list(report_dir.parent.iterdir()) == [report_dir]
    expected_outcomes = [
        (RUN, "published", 2, str(report_dir)),
        (NEXT_RUN, "no analysis performed", None, None),
    ]
    assert_same_rows(RatingOutcomes(reports).read().collect(), expected_outcomes)


def test_billing_reports_support_string_ids(spark, live, reports, tmp_path):
    for table_name, df in live.frames.items():
        id_columns = [column for column in df.columns if column.endswith("_id")]
        live.frames[table_name] = df.withColumns(
            {column: F.expr(f"'C-' || {column}") for column in id_columns}
        )
    store = BackupStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        result_df = run_billing_day(live, store, reports, RUN).select(
            "customer_id", "average_bill_amount"
        )
        assert_same_rows(
            result_df.collect(),
            [("C-1", None), ("C-2", None), (None, 130.0), (None, 40.0)],
        )

    state = BillingState(spark, str(tmp_path / "state"), id_type="string")
    state.apply({table: store.history(table) for table in (BILLING, CUSTOMERS)})
    assert dict(
        state.refresh_late_payments().select("customer_id", "new_count").collect()
    ) == {"C-1": 2, "C-2": 1}


def test_rating_report_requires_both_rating_and_customer_deltas(spark, reports):
    ratings = (
        {"customer_id": 1, "rating": 4, "batch_ts": run_time}
        for run_time in (RUN, NEXT_RUN, THIRD_RUN)
    )
    customers = [
        {"customer_id": 1, "connection_type": "Fibre", "batch_ts": RUN},
        {"customer_id": 2, "connection_type": "Fibre", "batch_ts": NEXT_RUN},
    ]
    histories = InMemoryTables(
        customer_rating=make_df(spark, RATINGS.history_columns, *ratings),
        customer_information=make_df(spark, CUSTOMERS.history_columns, *customers),
    )
    publish_run_ratings(histories, reports)
    assert read_csv_lines(reports.run_path(RATING_AVERAGES, RUN))[1:] == ["Fibre,4.0"]
    assert read_csv_lines(reports.run_path(RATING_AVERAGES, NEXT_RUN)) == [
        "Connection Type,Average Rating"
    ]
    assert get_file_mtimes(reports.run_path(RATING_AVERAGES, THIRD_RUN)) == {}


@pytest.mark.parametrize("publish", [publish_late_payments, publish_average_bills])
def test_publish_raises_on_missing_history(spark, tmp_path, publish):
    with pytest.raises(MissingHistoryError):
        publish(spark, str(tmp_path / "nothing"), str(tmp_path / "reports"), RUN)


@pytest.mark.parametrize("at_once", [False, True])
def test_reports_are_sorted_across_files_and_overwrite_only_their_run_partition(
    spark, reports, at_once
):
    def publish(row_count, run_times):
        report_df = spark.range(row_count).selectExpr(
            "id AS customer_id",
            "'a' AS value_segment",
            "'b' AS connection_type",
            "id & 15 AS late_payment_count",
        )
        if at_once:
            per_run_df = report_df.withColumn(
                "run_time", F.explode(F.array(*map(timestamp_literal, run_times)))
            )
            reports.publish_runs(LATE_PAYMENTS, per_run_df, run_times)
        else:
            for run_time in run_times:
                reports.publish(LATE_PAYMENTS, report_df, run_time)

    def read_published_ids(run_time):
        return [
            int(line.split(",")[0])
            for line in read_csv_lines(reports.run_path(LATE_PAYMENTS, run_time))[1:]
        ]

    def count_part_files(run_time):
        return len(
            list(Path(reports.run_path(LATE_PAYMENTS, run_time)).glob("part-*.csv"))
        )

    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        publish(500, [RUN, NEXT_RUN, THIRD_RUN])
    publish(2, [NEXT_RUN])
    publish(0, [THIRD_RUN])
    assert count_part_files(RUN) > count_part_files(NEXT_RUN) == (2 if at_once else 1)
    assert read_published_ids(RUN) == sorted(
        range(500), key=lambda customer_id: (-(customer_id & 15), customer_id)
    )
    assert (read_published_ids(NEXT_RUN), read_published_ids(THIRD_RUN)) == ([1, 0], [])


def test_incremental_reports_match_rebuild_after_late_batches_failure_and_replay(
    spark, awkward_tables, tmp_path
):
    warehouse = Warehouse(spark, awkward_tables)
    state = BillingState(spark, str(tmp_path))

    def filter_batches(condition):
        return {
            table: warehouse.history(table).filter(condition)
            for table in (BILLING, CUSTOMERS, PLANS)
        }

    state.apply(filter_batches("month(batch_ts) BETWEEN 5 AND 10"))
    state.refresh_late_payments()
    with patch.object(
        StoredTable, "increment", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        state.apply(filter_batches("month(batch_ts) > 10"))
    state = BillingState(spark, str(tmp_path))
    state.apply(filter_batches("month(batch_ts) < 5"))
    assert {row.action for row in state.refresh_late_payments().collect()} == {
        "inserted",
        "updated",
        "deleted",
    }

    state.apply(filter_batches("true"))
    assert state.refresh_late_payments().collect() == []
    assert_same_rows(
        state.late_payments.read().collect(), late_payments(warehouse).collect()
    )
    assert_same_rows(
        state.tier_averages().collect(), average_bills_by_tier(warehouse).collect()
    )
