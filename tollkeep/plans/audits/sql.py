"""DuckDB reference queries for the exact (non-approximate) audits."""

from tollkeep.plans.sql import (
    MISSING_TOKENS_SQL,
    TOTAL_BILL_AMOUNT,
    rows_equal_sql,
    watermark_sql,
    join_customers_sql,
)
from tollkeep.tables import BILLING, BUSINESS_TABLES

SOURCE_BACKUP_RECONCILIATION = f"""
    WITH live AS (
        SELECT billing_id, count(*) AS source_rows, count(*) FILTER (uncovered) AS uncovered_rows,
               bool_or(uncovered AND (greatest(created_at, updated_at) > {watermark_sql(BILLING)}) IS NOT TRUE)
                 AS missed
        FROM (SELECT *, NOT EXISTS (FROM billing_history h WHERE {rows_equal_sql(BILLING, "h", "s")}) AS uncovered
              FROM billing_source s)
        GROUP BY billing_id),
    kept AS (SELECT billing_id, count(*) AS history_rows FROM billing_history GROUP BY ALL)
    SELECT coalesce(live.billing_id, kept.billing_id) AS billing_id,
           CASE WHEN source_rows IS NULL THEN 'deleted' WHEN missed THEN 'missed' ELSE 'pending' END AS status,
           coalesce(source_rows, 0) AS source_rows, coalesce(history_rows, 0) AS history_rows,
           coalesce(uncovered_rows, 0) AS uncovered_rows
    FROM live FULL JOIN kept ON live.billing_id IS NOT DISTINCT FROM kept.billing_id
    WHERE live.source_rows IS NULL OR live.uncovered_rows > 0"""

DELTA_NOTICE_AUDIT = """
    WITH batches AS (
        SELECT 'billing' AS table_name, batch_ts, count(*) AS n FROM billing_history GROUP BY batch_ts
        UNION ALL SELECT 'customer_information', batch_ts, count(*) FROM customer_information_history GROUP BY 2
        UNION ALL SELECT 'customer_rating', batch_ts, count(*) FROM customer_rating_history GROUP BY 2
        UNION ALL SELECT 'plans', batch_ts, count(*) FROM plans_history GROUP BY 2),
    notices AS (
        SELECT table_name, batch_ts, count(*) AS posted, bool_or(data_path <> 'no new data') AS announced
        FROM delta_notices WHERE table_name IN ('billing', 'customer_information', 'customer_rating', 'plans')
        GROUP BY ALL)
    SELECT table_name, batch_ts, coalesce(posted, 0) AS notice_count, coalesce(n, 0) AS row_count,
           if(announced, if(n > 0, 'ok', 'missing file'), if(n > 0, 'unannounced', 'no new data')) AS status
    FROM batches FULL JOIN notices USING (table_name, batch_ts)"""

_FROM_EARLIER_BATCHES = "FROM billing_history e WHERE e.batch_ts < d.batch_ts AND e.billing_id IS NOT DISTINCT FROM d.billing_id"

BATCH_CHANGE_PROFILE = f"""
    SELECT batch_ts, sum(copies)::BIGINT AS row_count, (sum(copies) - count(*))::BIGINT AS repeated_rows,
           count(*) FILTER (kind = 'new') AS new_rows, count(*) FILTER (kind = 'resent') AS resent_rows,
           count(*) FILTER (kind = 'stale') AS stale_rows, count(*) FILTER (kind = 'changed') AS changed_rows
    FROM (SELECT *, CASE WHEN NOT EXISTS ({_FROM_EARLIER_BATCHES}) THEN 'new'
                         WHEN EXISTS ({_FROM_EARLIER_BATCHES} AND {rows_equal_sql(BILLING, "e", "d")}) THEN 'resent'
                         WHEN EXISTS ({_FROM_EARLIER_BATCHES} AND e.updated_at > d.updated_at) THEN 'stale'
                         ELSE 'changed' END AS kind
          FROM (SELECT *, count(*) AS copies FROM billing_history GROUP BY ALL) d)
    GROUP BY batch_ts"""

VERSION_CONFLICTS = """
    SELECT billing_id, count(*) AS image_count, count(*) FILTER (place = 1) AS top_images,
           if(bool_or(updated_at IS NULL), count(updated_at), 0) AS hidden_images,
           max(updated_at) AS newest_updated_at
    FROM (SELECT *, rank() OVER (PARTITION BY billing_id ORDER BY updated_at DESC NULLS FIRST) AS place
          FROM (SELECT DISTINCT * EXCLUDE (batch_ts) FROM billing_history))
    GROUP BY billing_id HAVING top_images > 1 OR hidden_images > 0"""

REPORT_EXCLUSIONS = f"""
    WITH bills AS {join_customers_sql(how="LEFT")}
    SELECT report, outcome, count(*) AS bill_count, {TOTAL_BILL_AMOUNT} AS total_amount
    FROM (SELECT 'late_payment_analyses' AS report, bill_amount,
                 CASE WHEN NOT has_customer THEN 'no customer'
                      WHEN payment_date <= due_date THEN 'on time'
                      WHEN customer_id IS NULL OR value_segment IS NULL OR connection_type IS NULL
                        THEN 'null group key'
                      ELSE 'counted' END AS outcome
          FROM bills
          UNION ALL
          SELECT 'billing_amount_analysis', bill_amount,
                 CASE WHEN NOT has_customer THEN 'no customer'
                      WHEN value_segment IS NULL THEN 'null group key'
                      WHEN NOT EXISTS (FROM plans_history WHERE tier = value_segment) THEN 'no plan'
                      WHEN bill_amount IS NULL THEN 'null amount'
                      ELSE 'counted' END
          FROM bills)
    GROUP BY report, outcome"""

_FROM_CUSTOMER_HISTORY = "FROM customer_information_history c WHERE c.customer_id IS NOT DISTINCT FROM r.customer_id"

RATING_DELTA_COVERAGE = f"""
    SELECT batch_ts, count(*) AS rating_count, count(*) FILTER (kind = 'same') AS in_same_run,
           count(*) FILTER (kind = 'earlier') AS known_earlier, count(*) FILTER (kind = 'later') AS known_later,
           count(*) FILTER (kind = 'never') AS never_known, in_same_run / rating_count AS coverage
    FROM (SELECT batch_ts, CASE WHEN EXISTS ({_FROM_CUSTOMER_HISTORY} AND c.batch_ts = r.batch_ts) THEN 'same'
                                WHEN EXISTS ({_FROM_CUSTOMER_HISTORY} AND c.batch_ts < r.batch_ts) THEN 'earlier'
                                WHEN EXISTS ({_FROM_CUSTOMER_HISTORY}) THEN 'later'
                                ELSE 'never' END AS kind
          FROM (SELECT DISTINCT * FROM customer_rating_history) r)
    GROUP BY batch_ts"""

ORPHAN_REFERENCES = f"""
    SELECT *, EXISTS ({_FROM_CUSTOMER_HISTORY}) AS in_backup
    FROM (SELECT table_name, customer_id, count(*) AS row_count, min(created_at) AS first_created_at
          FROM (SELECT 'billing' AS table_name, customer_id, created_at FROM billing_source
                UNION ALL SELECT 'customer_rating', customer_id, created_at FROM customer_rating_source
                UNION ALL SELECT 'device_information', customer_id, created_at FROM device_information_source)
          GROUP BY ALL) r
    WHERE NOT EXISTS (FROM customer_information_source c WHERE c.customer_id IS NOT DISTINCT FROM r.customer_id)"""


def _column_profile_sql(table_name: str, column_name: str, is_text: bool) -> str:
    token_count_sql, max_length_sql = (
        (
            f"count(*) FILTER ({column_name} IN {MISSING_TOKENS_SQL})",
            f"max(length({column_name}))",
        )
        if is_text
        else ["NULL"] * 2
    )
    return f"""
        SELECT '{table_name}' AS table_name, '{column_name}' AS column_name, count(*) AS row_count,
               count(*) - count({column_name}) AS null_count, count(DISTINCT {column_name}) AS distinct_count,
               ({token_count_sql})::BIGINT AS token_count, ({max_length_sql})::INT AS max_length
        FROM {table_name}_source"""


SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table.name, column_name, sql_type == "string")
    for table in BUSINESS_TABLES
    for column_name, sql_type in table.columns.items()
)
