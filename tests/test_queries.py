"""Compare every query that has an exact result against its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from itertools import product

import pytest

from tests.support import assert_matches_sql, read_csv_lines, get_physical_plan
from tollkeep.catalog import SUBJECTS, discover_queries
from tollkeep.errors import MissingHistoryError
from tollkeep.plans.reports.sql import RATING_RUN_STATUSES

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: getattr(import_module(f"tollkeep.plans.{subject}.sql"), name.upper())
    for subject in SUBJECTS
    if subject != "models"
    for name in discover_queries(subject)
    if not name.startswith("approx_") and name != "rating_run_outcomes"
}

SKEW_AWARE_QUERIES = [
    "avg_bill_by_tier_when_issued",
    "backup_backfill",
    "batch_change_profile",
    "bill_amount_spikes",
    "bill_change_feed",
    "bill_plan_facts",
    "csv_batch_scan",
    "csv_history_validation",
    "customer_erasure",
    "customer_overview",
    "customer_version_intervals",
    "duplicate_bills",
    "join_rating_customer",
    "late_bill_details",
    "late_payment_streaks",
    "linked_account_late_payments",
    "point_in_time_restore",
    "version_conflicts",
]
HISTORY_FILE_QUERIES = ["csv_history_scan", "billing_reports_from_csv"]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one alone leaves most cores idle."""

    def compare(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, REFERENCE_SQL[name]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_matches_its_sql
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(
                compare, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        *product(REFERENCE_SQL, ["sample_tables", "awkward_tables"]),
        *(
            (name, "empty_tables")
            for name in REFERENCE_SQL
            if name not in HISTORY_FILE_QUERIES
        ),
    ],
)
def test_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_matches_sql_with_skew_handling(spark, awkward_tables, as_if_huge, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_tables), awkward_tables, REFERENCE_SQL[name]
    )


def test_repartitioned_column_profile_matches_sql(
    spark, awkward_tables, as_if_huge, monkeypatch
):
    monkeypatch.setattr("tollkeep.plans.audits.live_tables._BYTES_PER_TASK", 4096)
    profile_df = QUERIES["source_column_profile"](spark, awkward_tables)
    assert "REPARTITION_BY_NUM" in get_physical_plan(profile_df)
    assert_matches_sql(
        profile_df, awkward_tables, REFERENCE_SQL["source_column_profile"]
    )


@pytest.mark.parametrize("name", HISTORY_FILE_QUERIES)
def test_raises_when_history_files_are_missing(spark, empty_tables, name):
    with pytest.raises(MissingHistoryError, match="billing"):
        QUERIES[name](spark, empty_tables)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_rating_outcomes_match_sql_and_report_row_counts(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    outcomes_df = QUERIES["rating_run_outcomes"](spark, data_dir)
    assert_matches_sql(outcomes_df.drop("report_path"), data_dir, RATING_RUN_STATUSES)
    for run in outcomes_df.collect():
        assert run.report_rows == (
            run.report_path and len(read_csv_lines(run.report_path)) - 1
        )


def test_report_is_sorted_by_late_count_desc_then_customer_id(spark, sample_tables):
    rows = QUERIES["sort_by_late_count"](spark, sample_tables).collect()
    assert rows == sorted(
        rows, key=lambda row: (-row.late_payment_count, row.customer_id)
    )
