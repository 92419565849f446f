"""Tests for invariants across history merge, restore, compaction, retention and erasure."""

from datetime import datetime
from unittest.mock import patch

import pytest

from tests.support import InMemoryTables, SimulatedCrash, assert_same_rows, make_df
from tollkeep.errors import RowCountMismatchError
from tollkeep.operators.versions import get_latest_per_key
from tollkeep.plans.current import BILL_VALUE_COLUMNS
from tollkeep.plans.history.changes import build_bill_change_feed
from tollkeep.plans.history.erasure import erase_closed_accounts
from tollkeep.plans.history.state import (
    open_current_state_table,
    merge_delta_with_actions,
    merge_delta,
    restore_tables,
)
from tollkeep.plans.history.upkeep import compact_history, apply_history_retention
from tollkeep.sources.locations import StoredHistorySource
from tollkeep.sources.stored_table import StoredTable
from tollkeep.sources.warehouse import Warehouse
from tollkeep.tables import BILLING, CUSTOMERS, RATINGS

CUTOFF = datetime(2024, 10, 1)


@pytest.fixture
def history(spark, awkward_tables):
    return Warehouse(spark, awkward_tables).history(BILLING)


def current(df):
    return get_latest_per_key(
        df.select(*BILLING.history_columns), [BILLING.key]
    ).collect()


def test_merge_matches_full_rebuild_and_is_idempotent(spark, history, tmp_path):
    state = open_current_state_table(spark, str(tmp_path), BILLING)
    merge_delta(state, history.filter("month(batch_ts) > 6"))
    merge_delta(state, history.filter("month(batch_ts) <= 6"))
    rerun_rows = merge_delta_with_actions(state, history).collect()
    assert_same_rows(rerun_rows, [(*row, "kept") for row in current(history)])


def test_restored_tables_match_source_schemas(spark, awkward_tables, tmp_path):
    restore_tables(spark, Warehouse(spark, awkward_tables), CUTOFF, str(tmp_path))
    for table in (BILLING, CUSTOMERS):
        assert StoredTable(spark, str(tmp_path / table.name)).read().dtypes == list(
            table.columns.items()
        )


def test_change_feed_replay_reproduces_current_bills(history):
    replayed = {}
    for change in build_bill_change_feed(history).orderBy("batch_ts").collect():
        assert [change[f"old_{name}"] for name in BILL_VALUE_COLUMNS] == replayed.get(
            change.billing_id, [None] * 4
        )
        replayed[change.billing_id] = [
            change[f"new_{name}"] for name in BILL_VALUE_COLUMNS
        ]
    assert replayed == {
        row.billing_id: [row[name] for name in BILL_VALUE_COLUMNS]
        for row in current(history)
    }


def test_compaction_preserves_current_bills(spark, history, tmp_path):
    compacted_df = compact_history(history, StoredTable(spark, str(tmp_path)))
    assert_same_rows(
        current(compacted_df.withColumnRenamed("last_batch_ts", "batch_ts")),
        current(history),
    )


def test_compaction_is_not_published_on_row_count_mismatch(spark, history, tmp_path):
    destination = StoredTable(spark, str(tmp_path))
    with patch.object(
        history, "count", return_value=history.count() + 1
    ), pytest.raises(RowCountMismatchError):
        compact_history(history, destination)
    assert destination.version_count == 0


def test_retention_preserves_restores_from_cutoff_and_can_run_in_place(
    spark, history, tmp_path
):
    destination = StoredTable(spark, str(tmp_path))
    retained_df = apply_history_retention(history, BILLING, CUTOFF, destination)
    for as_of in (CUTOFF, datetime(2024, 12, 1), datetime(2030, 1, 1)):
        as_of_filter = f"batch_ts <= TIMESTAMP_NTZ '{as_of}'"
        assert_same_rows(
            current(retained_df.filter(as_of_filter)),
            current(history.filter(as_of_filter)),
        )
    assert_same_rows(
        apply_history_retention(
            destination.read(), BILLING, CUTOFF, destination
        ).collect(),
        retained_df.collect(),
    )


def test_erasure_removes_all_bill_versions_purges_files_and_is_resumable(
    spark, tmp_path
):
    def make_history_df(table, *versions):
        rows = (
            {table.key: key, "customer_id": customer_id, "batch_ts": f"2024-01-0{day}"}
            for key, customer_id, day in versions
        )
        return make_df(spark, table.history_columns, *rows)

    # Account 2 is closed. Bill 10 was reassigned to it, and bill 11 was reassigned from it.
    histories = InMemoryTables(
        customer_information=make_history_df(
            CUSTOMERS, (1, 1, 1), (2, 2, 1), (None, None, 1)
        ),
        billing=make_history_df(
            BILLING,
            (10, 1, 1),
            (10, 2, 2),
            (11, 2, 1),
            (11, 1, 2),
            (None, 9, 1),
            (None, 2, 2),
        ),
        customer_rating=make_history_df(RATINGS, (5, 2, 1)),
    )
    live_source = InMemoryTables(
        customer_information=make_df(spark, CUSTOMERS.columns, {"customer_id": 1})
    )
    destination = StoredHistorySource(spark, str(tmp_path))
    original_stored = destination.stored

    def crash_on_customers(table):
        if table == CUSTOMERS:
            raise SimulatedCrash
        return original_stored(table)

    with patch.object(destination, "stored", crash_on_customers), pytest.raises(
        SimulatedCrash
    ):
        erase_closed_accounts(histories, live_source, destination)
    summary = sorted(
        erase_closed_accounts(histories, live_source, destination).collect()
    )
    assert [row[2:] for row in summary] == [(2, 1), (2, 1), (1, 2), (1, 0)]
    on_disk_df = spark.read.parquet(f"{tmp_path}/billing/data/*").select(
        "billing_id", "customer_id"
    )
    assert set(on_disk_df.collect()) == {(11, 1), (None, 9)}
    assert not any(
        row.rows_erased
        for row in erase_closed_accounts(
            destination, live_source, destination
        ).collect()
    )
