"""Tests for the incremental billing report state: scans per update and handling of edge-case rows."""

from datetime import datetime
from unittest.mock import patch

import pytest

from tests.support import assert_same_rows, make_df, get_physical_plan
from tollkeep.plans.reports.maintained import BillingState
from tollkeep.tables import BILLING

MONDAY = datetime(2024, 9, 2, 10)
TUESDAY = datetime(2024, 9, 3, 10)
ON_TIME_DATE = "2024-09-01"


@pytest.fixture
def state(spark, tmp_path):
    return BillingState(spark, str(tmp_path))


def bills(spark, batch_ts, *rows):
    columns = ("billing_id", "customer_id", "bill_amount", "payment_date")
    common_fields = {
        "due_date": "2024-09-30",
        "updated_at": batch_ts,
        "batch_ts": batch_ts,
    }
    return make_df(
        spark,
        BILLING.history_columns,
        *(dict(zip(columns, row, strict=True)) | common_fields for row in rows)
    )


def test_additions_and_retractions_are_netted_in_one_scan(spark, state):
    state.apply({BILLING: bills(spark, MONDAY, (1, 7, 10, None))})
    with patch.object(state.totals, "increment") as mock_increment:
        state.apply(
            {
                BILLING: bills(
                    spark, TUESDAY, (1, 7, 15, ON_TIME_DATE), (2, 7, 1, ON_TIME_DATE)
                )
            }
        )
    net_changes_df = mock_increment.call_args.args[0]
    assert get_physical_plan(net_changes_df).count(") Scan parquet") == 1
    assert net_changes_df.collect() == [(7, 1, 1, 6, -1)]


def test_totals_handle_null_keys_null_amounts_duplicates_and_empty_deltas(spark, state):
    initial_rows = [
        (1, 7, 10, None),
        (1, 7, 10, None),
        (2, None, None, None),
        (None, 8, -5, ON_TIME_DATE),
        (3, 9, 4, None),
    ]
    state.apply({BILLING: bills(spark, MONDAY, *initial_rows)})
    expected = [(7, 1, 1, 10, 1), (None, 1, 0, 0, 1), (8, 1, 1, -5, 0), (9, 1, 1, 4, 1)]
    assert_same_rows(state.totals.read().collect(), expected)

    corrections = [
        (1, 7, None, ON_TIME_DATE),
        (2, 7, 3, None),
        (None, None, -5, ON_TIME_DATE),
    ]
    expected = [(7, 2, 1, 3, 1), (None, 1, 1, -5, 0), (8, 0, 0, 0, 0), (9, 1, 1, 4, 1)]
    for rows in (corrections * 2, [], corrections):
        state.apply({BILLING: bills(spark, TUESDAY, *rows)})
        assert_same_rows(state.totals.read().collect(), expected)
