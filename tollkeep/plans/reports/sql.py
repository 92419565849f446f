"""Expected results of the report queries, expressed in DuckDB SQL."""

from collections.abc import Callable

from tollkeep.plans.rawfiles.sql import valid_records_sql
from tollkeep.plans.sql import (
    LATEST_BILLS,
    CLOSING_RUN,
    LATEST_CUSTOMERS,
    IS_LATE,
    NEW_YEAR_RUN,
    current,
    delta,
    history_after_backup_sql,
    late_report_sql,
    nullify_missing_tokens_sql,
    ratings_per_run_sql,
    bills_with_tier_sql,
)
from tollkeep.tables import BILLING, CUSTOMERS, PLANS, RATINGS, Table


def _billing_reports_sql(history_sql: Callable[[Table], str]) -> str:
    return f"""
        WITH bills AS {current(BILLING, history_sql(BILLING))},
             customers AS {current(CUSTOMERS, history_sql(CUSTOMERS))}
        SELECT 'late_payment_analyses' AS report, *, NULL::DOUBLE AS average_bill_amount
        FROM {late_report_sql("bills", "customers")}
        UNION ALL
        SELECT 'billing_amount_analysis', NULL, plan_tier, NULL, NULL, avg(bill_amount)
        FROM {bills_with_tier_sql("bills", "customers", current(PLANS, history_sql(PLANS)))} GROUP BY plan_tier"""


def _daily_rating_run_sql(run_time: str, since: str | None = None) -> str:
    ratings, customers = (
        f"(SELECT *, {run_time} AS batch_ts FROM {nullify_missing_tokens_sql(table, delta(table, since))})"
        for table in (RATINGS, CUSTOMERS)
    )
    batch_id = f"strftime({run_time}, '%Y-%m-%d_%H-%M-%S')"
    return f"""
        SELECT {batch_id} AS batch_id, connection_type, 'published' AS status, average_rating
        FROM {ratings_per_run_sql(ratings, customers)}
        UNION ALL
        SELECT {batch_id}, NULL, 'no analysis performed', NULL
        WHERE NOT EXISTS {ratings} OR NOT EXISTS {customers}"""


def _late_report_before_sql(cutoff_date: str) -> str:
    batch_filter = f"batch_ts < TIMESTAMP '{cutoff_date}'"
    return late_report_sql(
        current(BILLING, where=batch_filter), current(CUSTOMERS, where=batch_filter)
    )


def _all_sites_current_rows_sql(table: Table) -> str:
    other_sites = valid_records_sql(table, "batch_ts, root")
    all_sites = f"(SELECT *, 'main' AS site FROM {table.name}_history UNION ALL FROM {other_sites})"
    prefixed_ids = ", ".join(
        f"site || '-' || {name} AS {name}" for name in table.id_columns
    )
    return current(table, f"(SELECT * REPLACE ({prefixed_ids}) FROM {all_sites})")


LATE_PAYMENT_REPORT = f"SELECT * FROM {late_report_sql()}"

AVG_BILL_BY_TIER = f"SELECT plan_tier, avg(bill_amount) AS average_bill_amount FROM {bills_with_tier_sql()} GROUP BY ALL"

AVG_RATING_BY_CONNECTION = f"SELECT * FROM {ratings_per_run_sql()}"

BILLING_DAILY_RUN = _billing_reports_sql(history_after_backup_sql)

BILLING_REPORTS_FROM_CSV = _billing_reports_sql(valid_records_sql)

RATING_DAILY_RUN = f"{_daily_rating_run_sql(CLOSING_RUN)} UNION ALL {_daily_rating_run_sql(NEW_YEAR_RUN, since=CLOSING_RUN)}"

LATE_BILL_DETAILS = f"""
    SELECT billing_id, b.customer_id, bill_amount, due_date, payment_date, value_segment, connection_type,
           b.updated_at AS updated_at_x, c.updated_at AS updated_at_y, (payment_date - due_date)::INT AS days_late
    FROM {LATEST_BILLS} b JOIN {LATEST_CUSTOMERS} c ON b.customer_id IS NOT DISTINCT FROM c.customer_id
    WHERE {IS_LATE}"""

TOP_LATE_PAYERS = f"""
    SELECT row_number() OVER (ORDER BY late_payment_count DESC, customer_id)::INT AS late_rank, *
    FROM {late_report_sql()} QUALIFY late_rank <= 10"""

TOP_LATE_PAYERS_PER_SEGMENT = f"""
    SELECT *, row_number() OVER (peers ORDER BY late_payment_count DESC, customer_id)::INT AS late_rank,
           late_payment_count / sum(late_payment_count) OVER peers AS late_share
    FROM {late_report_sql()}
    WINDOW peers AS (PARTITION BY value_segment, connection_type)
    QUALIFY late_rank <= 10"""

LATE_PAYMENT_REPORT_BACKFILL = " UNION ALL ".join(
    f"SELECT DATE '{day}' AS as_of, * FROM {_late_report_before_sql(day)}"
    for day in [*(f"2024-{month:02d}-01" for month in range(4, 13)), "2025-01-01"]
)

LATE_PAYMENT_REPORT_REFRESH = f"""
    SELECT customer_id,
           CASE WHEN o.customer_id IS NULL THEN 'inserted' WHEN n.customer_id IS NULL THEN 'deleted'
                ELSE 'updated' END AS action,
           coalesce(n.value_segment, o.value_segment) AS value_segment,
           coalesce(n.connection_type, o.connection_type) AS connection_type,
           coalesce(o.late_payment_count, 0) AS old_count, coalesce(n.late_payment_count, 0) AS new_count
    FROM {_late_report_before_sql("2024-12-01")} o FULL JOIN {late_report_sql()} n USING (customer_id)
    WHERE old_count <> new_count OR o.value_segment <> n.value_segment OR o.connection_type <> n.connection_type"""

MULTI_SITE_CONSOLIDATION = f"SELECT * FROM {late_report_sql(_all_sites_current_rows_sql(BILLING), _all_sites_current_rows_sql(CUSTOMERS))}"

# The report path is excluded because the output directory differs on every execution.
RATING_RUN_STATUSES = f"""
    WITH inputs AS (
        SELECT batch_ts, name,
               (SELECT bool_and(data_path = 'no new data') FROM delta_notices n
                WHERE n.batch_ts = runs.batch_ts AND table_name = name) AS is_empty
        FROM (SELECT DISTINCT batch_ts FROM delta_notices) runs,
             unnest(['customer_rating', 'customer_information']) names(name)),
    statuses AS (
        SELECT batch_ts,
               CASE WHEN count(is_empty) < 2 THEN 'failed: no notice'
                    WHEN bool_or(is_empty) THEN 'no analysis performed'
                    WHEN batch_ts NOT IN (SELECT batch_ts FROM customer_rating_history
                                          INTERSECT SELECT batch_ts FROM customer_information_history)
                      THEN 'failed: missing file'
                    ELSE 'published' END AS status
        FROM inputs GROUP BY batch_ts)
    SELECT batch_ts, status, CASE WHEN status = 'published' THEN count(connection_type) END AS report_rows
    FROM statuses LEFT JOIN {ratings_per_run_sql()} USING (batch_ts) GROUP BY batch_ts, status"""
