"""Test backups across watermark boundaries, failures, restarts and schema changes."""

import json
import shutil
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest

from tests.support import InMemoryTables, SimulatedCrash, assert_same_rows, make_df
from tollkeep.plans.backup.backfill import WeekdaySchedule, catch_up
from tollkeep.plans.current import current_bills
from tollkeep.plans.history.state import restore_tables
from tollkeep.sources.backup_store import BackupStore
from tollkeep.tables import BILLING, PLANS

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 9, day, 10) for day in (2, 3, 4))
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def store(spark, tmp_path):
    return BackupStore(spark, str(tmp_path))


@pytest.fixture
def live(spark):
    def make_source(*bills):
        plans_df = make_df(
            spark, PLANS.columns, {"tier": "Gold", "created_at": "2020-01-01"}
        )
        return InMemoryTables(
            billing=make_df(spark, BILLING.columns, *bills), plans=plans_df
        )

    return make_source


def make_bill(billing_id, updated_at, created_at=None, amount=None):
    return {
        "billing_id": billing_id,
        "bill_amount": amount,
        "created_at": created_at,
        "updated_at": updated_at,
    }


def read_backed_up_ids(store):
    """Return the sorted billing IDs in the history, read through a new ``BackupStore`` instance."""
    return sorted(
        row.billing_id
        for row in BackupStore(store.spark, store.path).history(BILLING).collect()
    )


def test_interrupted_backfill_resumes_without_duplicates(store, live):
    friday = datetime(2024, 8, 30, 10)
    source = live(
        make_bill(1, friday),
        make_bill(2, friday + ONE_MICROSECOND),
        make_bill(3, friday, MONDAY + ONE_MICROSECOND),
        make_bill(4, WEDNESDAY + ONE_MICROSECOND),
    )
    catch_up(
        BILLING, source, store, WeekdaySchedule(date(2024, 8, 30), date(2024, 8, 31))
    )
    schedule = WeekdaySchedule(date(2024, 8, 30), WEDNESDAY.date())
    with patch.object(store, "commit", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        catch_up(BILLING, source, store, schedule)

    assert [
        entry.row_count for entry in catch_up(BILLING, source, store, schedule)
    ] == [1, 1, 0]
    assert catch_up(BILLING, source, store, schedule) == []
    history_df = store.history(BILLING).select("billing_id", "batch_ts")
    assert_same_rows(history_df.collect(), [(1, friday), (2, MONDAY), (3, TUESDAY)])
    assert store.watermarks.get("billing") == WEDNESDAY


def test_backfill_after_watermark_rewind_does_not_duplicate_runs(store, live):
    schedule = WeekdaySchedule(MONDAY.date(), TUESDAY.date())
    catch_up(
        BILLING, live(make_bill(1, MONDAY), make_bill(2, TUESDAY)), store, schedule
    )
    store.watermarks.upsert({"billing": MONDAY})
    catch_up(
        BILLING,
        live(make_bill(1, MONDAY), make_bill(2, TUESDAY), make_bill(3, TUESDAY)),
        store,
        schedule,
    )
    assert read_backed_up_ids(store) == [1, 2, 3]
    assert [
        entry.row_count for entry in BackupStore(store.spark, store.path).manifest()
    ] == [1, 2]
