"""Edge-case tests for analytics and audits, with manually computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import InMemoryTables, assert_same_rows, make_df
from tollkeep.plans.analytics import amounts, payments, ratings, segments
from tollkeep.plans.analytics.accounts import summarize_customers, group_linked_accounts
from tollkeep.plans.audits import backups, live_tables, report_gaps
from tollkeep.runtime import create_small_dataframe
from tollkeep.tables import (
    BILLING,
    CUSTOMERS,
    DEVICES,
    NOTIFICATION_SCHEMA,
    PLANS,
    RATINGS,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (
    datetime(2024, 9, day, 10) for day in (2, 3, 4, 5)
)
ONE_MICROSECOND = timedelta(microseconds=1)
ON_TIME_PAYMENT = {"due_date": "2024-01-01", "payment_date": "2024-01-01"}


def make_customer(number, segment="Gold", connection="Fibre", **more):
    return {
        "customer_id": number,
        "value_segment": segment,
        "connection_type": connection,
        **more,
    }


@pytest.fixture
def billed(spark):
    def make_history_df(table, rows):
        rows_with_defaults = (
            {table.key: index, "customer_id": 1, **row}
            for index, row in enumerate(rows)
        )
        return make_df(spark, table.history_columns, *rows_with_defaults)

    def make_histories(
        *bills,
        customers=(make_customer(1), make_customer(2)),
        tiers=("Gold",),
        answers=()
    ):
        """Build history tables. Bills and survey answers default to sequential IDs and customer 1."""
        return InMemoryTables(
            billing=make_history_df(BILLING, bills),
            customer_rating=make_history_df(RATINGS, answers),
            customer_information=make_df(spark, CUSTOMERS.history_columns, *customers),
            plans=make_df(
                spark,
                PLANS.history_columns,
                *({"tier": tier, "monthly_fee": 50} for tier in tiers),
            ),
        )

    return make_histories


def test_aging_buckets_end_at_30_60_and_90_days(billed):
    as_of = date(2024, 12, 13)
    unpaid_bills = [
        {"bill_amount": 100 + age, "due_date": as_of - timedelta(age)}
        for age in (0, 1, 30, 31, 60, 61, 90, 91)
    ]
    paid_same_day, paid_next_day = (
        {"bill_amount": 7, "payment_date": as_of + timedelta(delay)} for delay in (0, 1)
    )
    result = payments.compute_receivables_aging(
        billed(*unpaid_bills, paid_same_day, paid_next_day, {"bill_amount": 0}), as_of
    )
    buckets = [
        ("not due", 1, 100),
        ("1-30", 2, 231),
        ("31-60", 2, 291),
        ("61-90", 2, 351),
        ("over 90", 1, 191),
    ]
    assert_same_rows(
        result.collect(),
        [("Gold", *bucket, 1) for bucket in [*buckets, ("no due date", 1, 7)]],
    )


def test_bill_is_overdue_strictly_between_due_and_payment_dates(billed):
    histories = billed(
        {"bill_amount": 10, "due_date": "2024-01-01", "payment_date": "2024-01-04"},
        {"bill_amount": 5, "due_date": "2024-01-02"},
        {
            "bill_amount": 99,
            "due_date": "2024-01-02",
            "payment_date": "2024-01-03",
            "customer_id": 2,
        },
    )
    result = sorted(
        payments.compute_overdue_balances(
            histories, date(2024, 1, 1), date(2024, 1, 4)
        ).collect()
    )
    assert [row[1:] for row in result] == [(0, 0, 0), (1, 10, 1), (2, 15, 1), (1, 5, 1)]


def test_longest_streak_tie_resolves_to_earliest(billed):
    bills = (
        {
            "due_date": date(2024, month, 1),
            "payment_date": None if is_late else date(2024, month, 1),
        }
        for month, is_late in enumerate([True, True, False, True, True, False, True], 1)
    )
    assert payments.summarize_late_streaks(billed(*bills)).collect() == [
        (1, 3, 2, date(2024, 1, 1), date(2024, 2, 1), 1)
    ]


def test_spike_must_exceed_three_times_median(billed):
    histories = billed(
        *({"bill_amount": amount} for amount in (-50, 0, 1, 2, 9, 11, "30.00", "30.01"))
    )
    assert_same_rows(
        amounts.find_amount_spikes(histories).collect(),
        [(7, 1, Decimal("30.01"), 10.0, 3.001)],
    )


def test_previous_total_is_null_after_month_without_bills(billed):
    issued = [
        ("2023-12-31 23:59:59", 10),
        ("2024-01-01", 20),
        ("2024-01-31", None),
        ("2024-03-01", 5),
        (None, 99),
    ]
    histories = billed(
        *({"created_at": ts, "bill_amount": amount} for ts, amount in issued)
    )
    assert sorted(amounts.compute_monthly_totals(histories).collect()) == [
        ("Gold", date(2023, 12, 1), 1, 10, 10.0, None, 10),
        ("Gold", date(2024, 1, 1), 2, 20, 20.0, 10, 30),
        ("Gold", date(2024, 3, 1), 1, 5, 5.0, None, 35),
    ]


def test_quantiles_preserve_18_digit_precision(billed):
    median = Decimal("1234567890123456.78")
    max_amount = Decimal("9999999999999999.99")
    histories = billed(
        *({"bill_amount": amount} for amount in (-max_amount, median, max_amount))
    )
    assert amounts.estimate_tier_quantiles(histories).collect() == [
        ("Gold", 3, median, max_amount, max_amount)
    ]


def test_account_linking_is_transitive_and_ignores_placeholder_serials(spark, billed):
    customer_serials = [
        (3, "A"),
        (2, "A"),
        (2, "B"),
        (1, "B"),
        (3, "000"),
        (4, "000"),
        (None, "A"),
    ]
    devices = make_df(
        spark,
        DEVICES.columns,
        *(
            {"customer_id": key, "handset_serial": serial}
            for key, serial in customer_serials
        ),
    )
    result = group_linked_accounts(billed({}, {"customer_id": 3}), devices)
    assert sorted(result.collect()) == [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 0),
    ]


def test_change_is_missed_at_watermark_and_pending_after_it(spark):
    changes = [
        (1, MONDAY),
        (2, TUESDAY),
        (3, TUESDAY + ONE_MICROSECOND),
        (3, TUESDAY + ONE_MICROSECOND),
        (None, None),
    ]
    live_df = make_df(
        spark,
        BILLING.columns,
        *({"billing_id": key, "updated_at": ts} for key, ts in changes),
    )
    backup_rows = (
        {"billing_id": key, "updated_at": MONDAY, "batch_ts": MONDAY}
        for key in (1, 2, 4)
    )
    result = backups.reconcile(
        live_df, make_df(spark, BILLING.history_columns, *backup_rows), BILLING, TUESDAY
    )
    expected = [
        (2, "missed", 1, 1, 1),
        (3, "pending", 2, 0, 2),
        (4, "deleted", 0, 1, 0),
        (None, "missed", 1, 0, 1),
    ]
    assert_same_rows(result.collect(), expected)


def test_version_conflicts_flag_ties_and_shadowed_versions_but_not_duplicates(spark):
    versions = [
        (1, 5, MONDAY),
        (1, 5, MONDAY),
        (2, 5, MONDAY),
        (2, 6, MONDAY),
        (3, 5, MONDAY),
        (3, 6, MONDAY + ONE_MICROSECOND),
    ]
    rows = (
        {
            "billing_id": key,
            "bill_amount": amount,
            "updated_at": ts,
            "batch_ts": MONDAY + timedelta(index),
        }
        for index, (key, amount, ts) in enumerate(
            [*versions, (4, 5, None), (4, 5, TUESDAY)]
        )
    )
    result = backups.find_version_conflicts(
        make_df(spark, BILLING.history_columns, *rows), BILLING
    )
    assert sorted(result.collect()) == [(2, 2, 2, 0, MONDAY), (4, 2, 1, 1, TUESDAY)]


def test_audit_status_for_each_notification_and_batch_combination(spark, billed):
    messages = [
        (MONDAY, "no new data"),
        (MONDAY, "path"),
        (TUESDAY, "No new data"),
        (THURSDAY, "no new data"),
    ]
    notifications = create_small_dataframe(
        spark, [(ts, "billing", path, ts) for ts, path in messages], NOTIFICATION_SCHEMA
    )
    result = backups.audit_notices(
        notifications, billed({"batch_ts": MONDAY}, {"batch_ts": WEDNESDAY}), [BILLING]
    )
    expected = [
        (2, 1, "ok"),
        (1, 0, "missing file"),
        (0, 1, "unannounced"),
        (1, 0, "no new data"),
    ]
    assert [row[2:] for row in sorted(result.collect())] == expected


def test_orphan_audit_flags_customers_recoverable_from_backup(spark, billed):
    live_source = InMemoryTables(
        customer_information=make_df(spark, CUSTOMERS.columns, {"customer_id": 1}),
        billing=make_df(
            spark,
            BILLING.columns,
            {"customer_id": 1},
            *[{"customer_id": 2, "created_at": MONDAY}] * 2,
        ),
        customer_rating=make_df(spark, RATINGS.columns, {"customer_id": 3}),
        device_information=make_df(spark, DEVICES.columns, {}),
    )
    assert_same_rows(
        live_tables.find_orphan_customer_ids(live_source, billed()).collect(),
        [
            ("billing", 2, 2, MONDAY, True),
            ("customer_rating", 3, 1, None, False),
            ("device_information", None, 1, None, False),
        ],
    )


def test_late_rates_exclude_customers_with_missing_attributes_at_every_grain(billed):
    one_day_late = {**ON_TIME_PAYMENT, "payment_date": "2024-01-02", "customer_id": 2}
    customers = [
        make_customer(1),
        make_customer(2, connection="Prepaid"),
        make_customer(3, connection=None),
    ]
    histories = billed(
        ON_TIME_PAYMENT,
        {},
        {},
        one_day_late,
        {"customer_id": 3},
        {"customer_id": 9},
        customers=customers,
    )
    fibre = (3, 2, 1, 2 / 3)
    prepaid = (1, 1, 1, 1.0)
    combined = (4, 3, 2, 0.75)
    assert_same_rows(
        payments.compute_late_rates(histories).collect(),
        [
            ("both", "Gold", "Fibre", *fibre),
            ("both", "Gold", "Prepaid", *prepaid),
            ("segment", "Gold", None, *combined),
            ("connection", None, "Fibre", *fibre),
            ("connection", None, "Prepaid", *prepaid),
            ("all", None, None, *combined),
        ],
    )


def test_segment_to_tier_join_is_null_safe_and_case_sensitive(billed):
    customers = [make_customer(None, None), make_customer(1, "gold")]
    histories = billed(
        {"customer_id": None, "bill_amount": 7},
        {},
        customers=customers,
        tiers=["Gold", None],
    )
    assert amounts.bill_facts(histories).collect() == [
        (0, None, 7, None, False, "Fibre", None, 50)
    ]


def test_bill_issued_at_tier_change_uses_new_tier(billed):
    customers = [
        make_customer(1, "Silver", created_at=MONDAY),
        make_customer(1, created_at=MONDAY, updated_at=WEDNESDAY),
    ]
    issued = [
        (MONDAY - ONE_MICROSECOND, 99),
        (WEDNESDAY - ONE_MICROSECOND, 10),
        (WEDNESDAY, 20),
        (THURSDAY, None),
        (None, 99),
    ]
    bills = ({"created_at": ts, "bill_amount": amount} for ts, amount in issued)
    result = amounts.average_bills_by_tier_at_issue(
        billed(*bills, customers=customers, tiers=["Gold", "Silver"])
    )
    assert sorted(result.collect()) == [("Gold", 2, 20.0), ("Silver", 1, 10.0)]


def test_duplicate_charges_require_distinct_ids_and_non_null_fields(billed):
    charges = [(1, 0), (1, 0), (2, 0), (3, 0), (None, 0), (4, "0.01")]
    bills = (
        {**ON_TIME_PAYMENT, "billing_id": key, "bill_amount": amount}
        for key, amount in charges
    )
    undated_bills = ({"billing_id": key, "bill_amount": 0} for key in (5, 6))
    result = amounts.find_duplicate_charges(billed(*bills, *undated_bills))
    assert sorted(result.collect()) == [
        (key, 1, date(2024, 1, 1), 0, 1, 3) for key in (2, 3)
    ]


def test_average_rating_counts_each_distinct_version_once(billed):
    versions = [
        (1, 5, MONDAY),
        (1, 5, TUESDAY),
        (1, 2, TUESDAY),
        (2, None, MONDAY),
        (3, 11, MONDAY),
    ]
    answers = [
        {"rating_id": key, "rating": rating, "batch_ts": ts}
        for key, rating, ts in versions
    ]
    histories = billed(answers=[*answers, {"rating": 1, "customer_id": 9}])
    assert ratings.average_ratings_by_connection(histories).collect() == [
        ("Fibre", 4, 3, 6.0)
    ]


def test_rating_moving_average_uses_30_day_window(billed):
    daily_ratings = [(1, 1), (1, 2), (30, 3), (31, 5), (31, None)]
    histories = billed(
        answers=[
            {"created_at": datetime(2024, 1, day, 23), "rating": rating}
            for day, rating in daily_ratings
        ]
    )
    assert sorted(ratings.compute_moving_averages(histories).collect()) == [
        ("Fibre", date(2024, 1, 1), 2, 2, 1.5),
        ("Fibre", date(2024, 1, 30), 1, 3, 2.0),
        ("Fibre", date(2024, 1, 31), 1, 2, 4.0),
    ]


def test_lateness_buckets_end_at_two_and_five_late_bills(billed):
    late_counts = (0, 1, 2, 3, 5, 6)
    histories = billed(
        *({"customer_id": count} for count in late_counts for _ in range(count)),
        customers=map(make_customer, late_counts),
        answers=({"customer_id": count, "rating": count} for count in (1, 2, 6)),
    )
    buckets = [
        ("0", 1, 0, None),
        ("1-2", 2, 2, 1.5),
        ("3-5", 2, 0, None),
        ("6+", 1, 1, 6.0),
    ]
    assert_same_rows(
        ratings.average_ratings_by_lateness(histories).collect(),
        [("Fibre", *bucket) for bucket in buckets],
    )


def test_customer_without_activity_has_zero_counts_and_null_average(spark, billed):
    histories = billed(
        {"bill_amount": 10},
        ON_TIME_PAYMENT,
        customers=[make_customer(1), make_customer(2, "Bronze"), make_customer(None)],
        answers=({"rating": rating} for rating in (4, 5, None)),
    )
    devices = make_df(
        spark,
        DEVICES.columns,
        *({"device_id": key, "customer_id": 1} for key in (7, 7, None)),
    )
    assert sorted(summarize_customers(histories, devices).collect()) == [
        (1, "Gold", "Fibre", 50, 2, 1, 10, 2, 4.5, 1),
        (2, "Bronze", "Fibre", None, 0, 0, 0, 0, None, 0),
    ]


def test_transitions_distinguish_new_customers_from_null_segments(spark):
    versions = [
        (1, "Gold", MONDAY),
        (1, None, TUESDAY),
        (2, "Gold", MONDAY),
        (3, "Gold", TUESDAY),
        (4, None, MONDAY),
    ]
    history = make_df(
        spark,
        CUSTOMERS.history_columns,
        *(make_customer(key, tier, batch_ts=ts) for key, tier, ts in versions),
    )
    assert_same_rows(
        segments.count_segment_transitions(history, TUESDAY).collect(),
        [
            (False, "Gold", None, 1, 0.5),
            (False, "Gold", "Gold", 1, 0.5),
            (True, None, "Gold", 1, 1.0),
            (False, None, None, 1, 1.0),
        ],
    )


def test_segment_without_outgoing_transitions_retains_customers(spark):
    versions = [
        (1, "Gold", "2024-01-15"),
        (1, None, "2024-02-01"),
        (2, "Gold", "2024-01-15"),
        (3, "Gold", "2024-03-01"),
    ]
    history = make_df(
        spark,
        CUSTOMERS.history_columns,
        *(make_customer(key, tier, batch_ts=ts) for key, tier, ts in versions),
    )
    result = segments.project_segment_mix(
        history, [datetime(2024, 2, 1), datetime(2024, 3, 1)], horizon=2
    )
    expected = {"Gold": [1.0, 0.5, 0.25], "unknown": [1.0, 1.5, 1.75]}
    assert_same_rows(
        result.collect(),
        [
            (month, name, expected[name][month])
            for name in expected
            for month in range(3)
        ],
    )


def test_batch_profile_compares_against_earlier_batches_only(spark):
    batches = {
        MONDAY: [(1, 5, MONDAY), (1, 5, MONDAY), (1, 6, MONDAY - ONE_MICROSECOND)],
        TUESDAY: [
            (1, 5, MONDAY),
            (1, 7, MONDAY - ONE_MICROSECOND),
            (1, 7, MONDAY),
            (1, 7, None),
            (None, 5, MONDAY),
        ],
    }
    rows = (
        {
            "billing_id": key,
            "bill_amount": amount,
            "updated_at": updated_at,
            "batch_ts": batch_ts,
        }
        for batch_ts, versions in batches.items()
        for key, amount, updated_at in versions
    )
    result = backups.profile_batches(
        make_df(spark, BILLING.history_columns, *rows), BILLING
    )
    assert sorted(result.collect()) == [
        (MONDAY, 3, 1, 2, 0, 0, 0),
        (TUESDAY, 5, 0, 1, 1, 1, 2),
    ]


def test_each_bill_has_one_outcome_per_report(billed):
    unpaid_bills = [(9, 1), (1, None), (2, 4), (3, 8)]
    histories = billed(
        {**ON_TIME_PAYMENT, "bill_amount": 2},
        *(
            {"customer_id": customer_id, "bill_amount": amount}
            for customer_id, amount in unpaid_bills
        ),
        customers=[
            make_customer(1),
            make_customer(2, None),
            make_customer(3, "Bronze"),
        ],
    )
    common_outcomes = [("no customer", 1, 1), ("null group key", 1, 4)]
    outcomes = {
        "late_payment_analyses": [
            *common_outcomes,
            ("on time", 1, 2),
            ("counted", 2, 8),
        ],
        "billing_amount_analysis": [
            *common_outcomes,
            ("no plan", 1, 8),
            ("null amount", 1, 0),
            ("counted", 1, 2),
        ],
    }
    expected = [
        (report, *outcome) for report in outcomes for outcome in outcomes[report]
    ]
    assert_same_rows(
        report_gaps.summarize_billing_report_outcomes(histories).collect(), expected
    )


def test_rating_coverage_requires_customer_in_same_batch(billed):
    customer_batches = [
        (1, MONDAY),
        (1, TUESDAY),
        (2, MONDAY),
        (2, WEDNESDAY),
        (None, WEDNESDAY),
    ]
    histories = billed(
        customers=(
            make_customer(customer_id, batch_ts=ts)
            for customer_id, ts in customer_batches
        ),
        answers=(
            {"rating_id": 1, "customer_id": customer_id, "batch_ts": TUESDAY}
            for customer_id in (1, 1, 2, None, 4)
        ),
    )
    assert report_gaps.compute_rating_report_coverage(histories).collect() == [
        (TUESDAY, 4, 1, 1, 1, 1, 0.25)
    ]


def test_column_profile_matches_tokens_exactly_and_measures_length_in_code_points(
    spark,
):
    plans = make_df(
        spark,
        PLANS.columns,
        *({"tier": tier} for tier in ("NA", "NA", "na", "", "é😀x", None)),
    )
    empty_dfs = {
        table.name: make_df(spark, table.columns)
        for table in (BILLING, CUSTOMERS, DEVICES, RATINGS)
    }
    profile = live_tables.profile_columns(
        spark, InMemoryTables(plans=plans, **empty_dfs)
    )
    column_stats = {row[:2]: row[2:] for row in profile.collect()}
    assert column_stats["plans", "tier"] == (6, 1, 4, 3, 3)
    assert column_stats["plans", "monthly_fee"] == (6, 6, 0, None, None)
    assert column_stats["device_information", "brand"] == (0, 0, 0, 0, None)
