"""Tests for streaming jobs, restarted between input batches and checked against hand-computed results."""

import re
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    read_csv_lines,
    get_file_mtimes,
    make_df,
    write_files,
)
from tollkeep.runtime import create_small_dataframe, get_shared_dir
from tollkeep.sources.csv_files import build_csv_writer
from tollkeep.sources.published import ReportStore
from tollkeep.sources.stored_table import StoredTable
from tollkeep.streaming.billing import LiveLatePayments, LiveTierAverages
from tollkeep.streaming.current_state import LatestState
from tollkeep.streaming.ingest import CsvRouter
from tollkeep.streaming.notices import InputTimeoutMonitor
from tollkeep.streaming.ratings import DailyRatings
from tollkeep.streaming.runner import (
    ROCKSDB_STATE_STORE_CONF,
    read_csv_stream,
    read_parquet_stream,
)
from tollkeep.tables import BILLING, CUSTOMERS, NOTIFICATION_SCHEMA, PLANS, RATINGS

MONDAY = datetime(2024, 9, 2, 10)
TUESDAY = datetime(2024, 9, 3, 10)


@pytest.fixture
def state_dir(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def land(spark, tmp_path):
    def land_batch(table, *rows):
        """Write history rows as a CSV file in the table's landing directory and return a stream over that directory."""
        landing_dir = str(tmp_path / "landing" / table.name)
        records = ({"batch_ts": MONDAY, "updated_at": MONDAY, **row} for row in rows)
        build_csv_writer(
            make_df(spark, table.history_columns, *records).coalesce(1)
        ).mode("append").save(landing_dir)
        return read_csv_stream(spark, landing_dir, table.history_schema)

    return land_batch


def make_customer(customer_id, segment, **overrides):
    return {
        "customer_id": customer_id,
        "value_segment": segment,
        "connection_type": "Fibre",
        **overrides,
    }


def make_bill(billing_id, customer_id, **overrides):
    return {
        "billing_id": billing_id,
        "customer_id": customer_id,
        "due_date": "2024-09-30",
        **overrides,
    }


def test_router_retries_failed_micro_batch_idempotently(spark, tmp_path, state_dir):
    # The input files are synthetic and include one corrupt record.
    raw_dir = tmp_path / "raw"
    write_files(
        raw_dir,
        {
            "a b/plans/plans_20240902_100000.csv": "tier,monthly_fee\nGold,1\nGold,1\nBad,x\n"
        },
    )
    failing_job = CsvRouter(spark, state_dir)
    with patch.object(
        failing_job.quarantine, "append", side_effect=SimulatedCrash
    ), pytest.raises(StreamingQueryException):
        failing_job.watch(str(raw_dir))

    new_files = {
        "a b/billing/billing_20240903_100000.csv": "updated_at,billing_id\n2024-09-02 10:00:00,7.0\n",
        "a b/billing/billing_20240904_100000.csv.tmp": "billing_id\n8\n",
        "a b/billing_old/billing_old_20240903_100000.csv": "billing_id\n9\n",
    }
    job = CsvRouter(spark, state_dir)
    job.watch(write_files(raw_dir, new_files))
    assert_same_rows(
        job.summary().collect(),
        [("plans", MONDAY, 2, 1, None), ("billing", TUESDAY, 1, 0, MONDAY)],
    )
    assert [row.record_text for row in job.quarantine.read().collect()] == ["Bad,x"]
    assert [row.billing_id for row in job.history(BILLING).collect()] == [7]


def test_latest_state_ignores_stale_and_duplicate_records(spark, land, state_dir):
    first_batch = [
        make_customer(1, "new", updated_at=TUESDAY),
        make_customer(2, "old"),
        make_customer(None, "", updated_at=None),
    ]
    LatestState(spark, state_dir, CUSTOMERS).start(land(CUSTOMERS, *first_batch))
    second_batch = [
        make_customer(1, "old", batch_ts=TUESDAY),
        make_customer(2, "N/A", updated_at=TUESDAY),
        make_customer(None, "dated"),
    ]
    job = LatestState(spark, state_dir, CUSTOMERS)
    job.start(land(CUSTOMERS, *second_batch, first_batch[1]))
    assert_same_rows(
        job.read().select("customer_id", "value_segment").collect(),
        [(1, "new"), (2, "N/A"), (None, "")],
    )
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_STORE_CONF)


def test_late_payments_wait_for_customers_and_retract_paid_and_reassigned_bills(
    spark, land, state_dir
):
    def run_and_collect_counts(bills, customers):
        job = LiveLatePayments(spark, state_dir)
        job.start(land(BILLING, *bills), land(CUSTOMERS, *customers))
        return sorted(job.read().select("customer_id", "late_payment_count").collect())

    unpaid_bills = [make_bill(1, 1), make_bill(2, 1), make_bill(3, 2)]
    assert run_and_collect_counts(unpaid_bills, [make_customer(1, "Gold")]) == [(1, 2)]
    updated_bills = [
        make_bill(1, 1, payment_date="2024-09-03", updated_at=TUESDAY),
        make_bill(2, 2, updated_at=TUESDAY),
    ]
    assert run_and_collect_counts(updated_bills, [make_customer(2, "Gold")]) == [(2, 2)]
    assert run_and_collect_counts(unpaid_bills, []) == [(2, 2)]


def test_tier_averages_reflect_bill_corrections_tier_changes_and_new_plans(
    spark, land, state_dir, tmp_path
):
    def run_and_collect_averages(bills, customers, plans):
        job = LiveTierAverages(
            spark, state_dir, ReportStore(spark, str(tmp_path / "reports"))
        )
        job.start(
            land(BILLING, *bills), land(CUSTOMERS, *customers), land(PLANS, *plans)
        )
        return sorted(job.read().collect())

    bills = [
        make_bill(1, 1, bill_amount=10),
        make_bill(2, 1),
        make_bill(3, None, bill_amount=60),
    ]
    customers = [make_customer(1, "Gold"), make_customer(None, "Silver")]
    assert run_and_collect_averages(bills, customers, [{"tier": "Gold"}]) == [
        ("Gold", 2, 10.0)
    ]
    updated_bill = make_bill(1, 1, bill_amount=20, updated_at=TUESDAY)
    updated_customer = make_customer(1, "Silver", updated_at=TUESDAY)
    assert run_and_collect_averages(
        [updated_bill], [updated_customer], [{"tier": "Silver"}]
    ) == [("Silver", 3, 40.0)]
    latest_report_dir = max((tmp_path / "reports/billing_amount_analysis").iterdir())
    assert read_csv_lines(latest_report_dir) == [
        "Plan Tier,Average Bill Amount",
        "Silver,40.0",
    ]


def test_customers_and_plans_add_one_micro_batch_scan_and_leave_no_scratch_files(
    spark, land, state_dir, tmp_path
):
    scratch_dir = urlparse(get_shared_dir(spark)).path
    mtimes_before = get_file_mtimes(scratch_dir)
    for updated_at in (MONDAY, TUESDAY):
        bills = [
            make_bill(billing_id, 1, bill_amount=updated_at.day, updated_at=updated_at)
            for billing_id in range(8)
        ]
        job = LiveTierAverages(
            spark, state_dir, ReportStore(spark, str(tmp_path / "reports"))
        )
        query = job.start(
            land(BILLING, *bills),
            land(CUSTOMERS, make_customer(1, "Gold")),
            land(PLANS, {"tier": "Gold"}),
        )
        assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * (
            len(bills) + 2
        )
        assert job.read().collect() == [("Gold", 8, updated_at.day)]
    assert get_file_mtimes(scratch_dir) == mtimes_before


def test_tier_averages_handle_empty_and_single_table_batches_with_nulls_and_duplicates(
    spark, land, state_dir, tmp_path
):
    streams = [land(table) for table in (BILLING, CUSTOMERS, PLANS)]

    def run_and_collect_averages(table, *rows):
        land(table, *rows, *rows)
        job = LiveTierAverages(
            spark, state_dir, ReportStore(spark, str(tmp_path / "reports"))
        )
        job.start(*streams)
        return job.read().collect()

    assert run_and_collect_averages(BILLING) == []
    assert run_and_collect_averages(PLANS, {"tier": ""}, {"tier": None}) == []
    assert (
        run_and_collect_averages(
            CUSTOMERS, make_customer(None, ""), make_customer(1, None)
        )
        == []
    )
    bills = [
        make_bill(None, None, bill_amount=6),
        make_bill(1, None),
        make_bill(2, 1, bill_amount=9),
    ]
    assert run_and_collect_averages(BILLING, *bills) == [("", 2, 6.0)]
    for table in (BILLING, CUSTOMERS, PLANS):
        assert StoredTable(spark, f"{state_dir}/{table.name}").version_count == 1


def test_daily_ratings_count_each_response_exactly_once_after_failure(
    spark, land, state_dir
):
    response = {"rating_id": 1, "rating": 4, "created_at": MONDAY}
    with patch.object(
        StoredTable, "increment", side_effect=SimulatedCrash
    ), pytest.raises(StreamingQueryException):
        DailyRatings(spark, state_dir).start(
            land(RATINGS, response, response, {"rating_id": 2})
        )

    updates = [
        {"feedback": "", "rating": 1},
        {"updated_at": MONDAY + timedelta(microseconds=1)},
    ]
    job = DailyRatings(spark, state_dir)
    job.start(
        land(
            RATINGS,
            {**response, "batch_ts": TUESDAY},
            *(response | update for update in updates),
        )
    )
    assert_same_rows(
        job.read().collect(), [(MONDAY.date(), 3, 3, 3.0), (None, 1, 0, None)]
    )
    assert job.responses.read().count() == 4


def test_daily_ratings_deduplicate_after_clock_rollback(spark, land, state_dir):
    response = {"rating_id": 1, "rating": 4, "created_at": MONDAY}
    DailyRatings(spark, state_dir).start(land(RATINGS, response))
    with patch.object(StoredTable, "append", side_effect=SimulatedCrash), pytest.raises(
        StreamingQueryException
    ):
        DailyRatings(spark, state_dir).start(ratings_stream := land(RATINGS, response))
    # Spark replays the failed micro-batch with its checkpointed timestamp, so set that timestamp back to 1970.
    offset_file = Path(state_dir, "checkpoint/offsets/1")
    offset_file.write_text(
        re.sub(
            r'"batchTimestampMs":\d+', '"batchTimestampMs":1', offset_file.read_text()
        )
    )
    offset_file.with_name(".1.crc").unlink()

    job = DailyRatings(spark, state_dir)
    job.start(ratings_stream)
    assert job.read().collect() == [(MONDAY.date(), 1, 1, 4.0)]


def test_input_status_updates_as_notifications_arrive(spark, tmp_path, state_dir):
    def run_and_collect_statuses(*notifications):
        start_utc = datetime(2024, 9, 2, 4, 30)
        rows = [
            (MONDAY, table.name, "path", start_utc + timedelta(seconds=delay))
            for table, delay in notifications
        ]
        create_small_dataframe(spark, rows, NOTIFICATION_SCHEMA).write.parquet(
            str(tmp_path / "notices"), mode="append"
        )
        job = InputTimeoutMonitor(spark, state_dir)
        job.start(
            read_parquet_stream(spark, str(tmp_path / "notices"), NOTIFICATION_SCHEMA)
        )
        return [row.status for row in job.read().orderBy("table_name").collect()]

    assert run_and_collect_statuses((BILLING, 1), (RATINGS, 300.000001)) == [
        "missing",
        "timed out",
    ]
    assert run_and_collect_statuses((CUSTOMERS, 4000), (RATINGS, 300)) == [
        "timed out",
        "in time",
    ]
