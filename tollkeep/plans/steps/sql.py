"""DuckDB reference queries for the individual job steps."""

from tollkeep.plans.analytics.sql import AVG_RATING_OVER_HISTORY
from tollkeep.plans.backup.sql import manifest
from tollkeep.plans.rawfiles.sql import DATA_RECORDS, field, malformed, cast_field_sql
from tollkeep.plans.sql import (
    LATEST_BILLS,
    CLOSING_RUN,
    LATEST_CUSTOMERS,
    DISTINCT_RATINGS,
    IS_LATE,
    LATEST_PLANS,
    delta,
    history_after_backup_sql,
    late_report_sql,
    nullify_missing_tokens_sql,
    bills_with_tier_sql,
    watermark_sql,
    join_customers_sql,
)
from tollkeep.tables import BILLING, BUSINESS_TABLES, CUSTOMERS, DEVICES

_BILL_COLUMNS = "billing_id, customer_id, bill_amount, due_date, payment_date"

WATERMARK_LOOKUP = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {watermark_sql(table)} AS last_run_date, count(*) AS pending_rows
        FROM {delta(table)}"""
    for table in BUSINESS_TABLES
)

CHANGED_SINCE = f"SELECT * FROM {delta(BILLING)}"

CSV_DELTA_SINK = f"""
    SELECT *, 'device_information/backup_stamp=20241231_100000' AS data_path
    FROM {nullify_missing_tokens_sql(DEVICES, delta(DEVICES))}"""

DELTA_MANIFEST = manifest(CLOSING_RUN)

UNION_BATCHES = f"SELECT * FROM {history_after_backup_sql(CUSTOMERS)}"

PARSE_UPDATED_AT = f"""
    SELECT object_key, record_no, {field("updated_at")} AS text, NOT right_shape AS bad_shape,
           {cast_field_sql("updated_at", "timestamp_ntz")} AS updated_at,
           {malformed("updated_at", "timestamp_ntz")} AS malformed
    FROM (SELECT * REPLACE (CASE WHEN right_shape THEN fields END AS fields) FROM {DATA_RECORDS})"""

TO_LOCAL_TIME_SQL = """
    SELECT billing_id, created_at, created_at AT TIME ZONE 'Asia/Kolkata' AT TIME ZONE 'UTC' AS created_at_utc,
           created_at AT TIME ZONE 'Asia/Kolkata' AT TIME ZONE 'Europe/London' AS created_at_london
    FROM billing_source"""

BATCH_TIMESTAMP_SQL = """
    SELECT batch_ts, count(*) AS row_count, strftime(batch_ts, '%Y%m%d_%H%M%S') || fraction AS compact_stamp,
           strftime(batch_ts, '%Y-%m-%d_%H-%M-%S') || fraction AS dashed_stamp
    FROM (SELECT batch_ts, rtrim(strftime(batch_ts, '.%f'), '.0') AS fraction FROM billing_history)
    GROUP BY batch_ts, fraction"""

LATEST_PER_KEY_SQL = f"SELECT * FROM {LATEST_CUSTOMERS}"

DISTINCT_ROWS_SQL = f"SELECT * FROM {DISTINCT_RATINGS}"

ON_TIME_FLAG_SQL = (
    f"SELECT {_BILL_COLUMNS}, NOT ({IS_LATE}) AS on_time FROM {LATEST_BILLS}"
)

LATE_BILLS_SQL = f"SELECT {_BILL_COLUMNS} FROM {LATEST_BILLS} WHERE {IS_LATE}"

JOIN_BILLING_CUSTOMER_SQL = f"SELECT {_BILL_COLUMNS}, value_segment, connection_type FROM {join_customers_sql()}"

JOIN_SEGMENT_PLAN_SQL = f"""
    SELECT b.*, tier, monthly_fee
    FROM ({JOIN_BILLING_CUSTOMER_SQL}) b JOIN {LATEST_PLANS} p ON value_segment IS NOT DISTINCT FROM tier"""

JOIN_RATING_CUSTOMER_SQL = (
    f"SELECT * EXCLUDE (has_customer) FROM {join_customers_sql(DISTINCT_RATINGS)}"
)

GROUP_COUNT_SQL = f"""
    SELECT value_segment, connection_type, count(*) AS bill_count FROM {join_customers_sql()}
    WHERE value_segment IS NOT NULL AND connection_type IS NOT NULL GROUP BY ALL"""

GROUP_MEAN_SQL = f"""
    SELECT value_segment, avg(bill_amount) AS average_bill_amount FROM {join_customers_sql()}
    WHERE value_segment IS NOT NULL GROUP BY ALL"""

SORT_BY_LATE_COUNT_SQL = (
    f"SELECT * FROM {late_report_sql()} ORDER BY late_payment_count DESC, customer_id"
)

REPORT_LABELS_SQL = f"""
    SELECT plan_tier AS "Plan Tier", avg(bill_amount) AS "Average Bill Amount" FROM {bills_with_tier_sql()} GROUP BY ALL"""

REPORT_SINK_SQL = (
    f"SELECT connection_type, average_rating FROM ({AVG_RATING_OVER_HISTORY})"
)

RATING_PREVIEW_SQL = f"""
    SELECT connection_type AS "Connection Type", average_rating AS "Average Rating"
    FROM ({AVG_RATING_OVER_HISTORY}) ORDER BY connection_type LIMIT 10"""
