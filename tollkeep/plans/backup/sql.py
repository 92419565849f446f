"""DuckDB reference queries for the backup jobs."""

from tollkeep.plans.sql import (
    CLOSING_RUN,
    NEW_YEAR_RUN,
    TOTAL_BILL_AMOUNT,
    delta,
    nullify_missing_tokens_sql,
    watermark_sql,
)
from tollkeep.tables import BILLING, BUSINESS_TABLES, RATINGS, Table


def manifest(run_time: str, since: str | None = None) -> str:
    """Build the manifest query for a run starting from ``since``, which defaults to the stored watermarks."""

    def build_row_count_sql(table: Table) -> str:
        return f"""SELECT '{table.name}' AS table_name, {since or watermark_sql(table)} AS old_watermark,
                          count(*) AS row_count FROM {delta(table, since)}"""

    return f"""
        SELECT strftime({run_time}, '%Y%m%d_%H%M%S') AS batch_id, table_name, old_watermark,
               {run_time} AS new_watermark, row_count, if(row_count > 0, 'written', 'no new data') AS status,
               if(row_count > 0, table_name || '/backup_stamp=' || batch_id, NULL) AS data_path
        FROM ({" UNION ALL ".join(map(build_row_count_sql, BUSINESS_TABLES))})"""


INCREMENTAL_BACKUP = f"""
    SELECT *, '20241231_100000' AS batch_id, {CLOSING_RUN} AS new_watermark FROM {delta(BILLING)}"""

BACKUP_ALL_TABLES = (
    f"{manifest(CLOSING_RUN)} UNION ALL {manifest(NEW_YEAR_RUN, since=CLOSING_RUN)}"
)

BACKUP_BACKFILL = f"""
    WITH runs AS (
        SELECT lag(run, 1, TIMESTAMP '1970-01-01') OVER (ORDER BY run) AS old_watermark, run AS new_watermark
        FROM generate_series(TIMESTAMP '2024-08-26 10:00:00', {CLOSING_RUN}, INTERVAL 1 DAY) days(run)
        WHERE isodow(run) <= 5)
    SELECT strftime(new_watermark, '%Y%m%d_%H%M%S') AS batch_id, old_watermark, new_watermark,
           count(changed) AS row_count, {TOTAL_BILL_AMOUNT} AS total_amount,
           if(count(changed) > 0, 'written', 'no new data') AS status
    FROM runs LEFT JOIN (SELECT bill_amount, greatest(created_at, updated_at) AS changed FROM billing_source)
      ON changed > old_watermark AND changed <= new_watermark
    GROUP BY old_watermark, new_watermark"""

BACKUP_WITH_LOOKBACK = f"""
    SELECT *, (greatest(created_at, updated_at) > {watermark_sql(BILLING)}) IS NOT TRUE AS recovered
    FROM (FROM {delta(BILLING, f"{watermark_sql(BILLING)} - INTERVAL 7 DAY")}
          EXCEPT SELECT * EXCLUDE (batch_ts) FROM billing_history)"""

CSV_TEXT_ROUND_TRIP = (
    f"SELECT * FROM {nullify_missing_tokens_sql(RATINGS, 'customer_rating_source')}"
)

WATERMARK_REPORT = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, {watermark_sql(table)} AS last_run_date"
    for table in BUSINESS_TABLES
)

WATERMARK_UPSERT = """
    WITH newest(table_name, batch_ts) AS (
        SELECT 'billing', max(batch_ts) FROM billing_history
        UNION ALL SELECT 'customer_information', max(batch_ts) FROM customer_information_history
        UNION ALL SELECT 'customer_rating', max(batch_ts) FROM customer_rating_history
        UNION ALL SELECT 'plans', max(batch_ts) FROM plans_history
        UNION ALL SELECT 'device_information', NULL),
    proposed AS (SELECT table_name, coalesce(batch_ts, TIMESTAMP '1970-01-01') AS proposal FROM newest)
    SELECT table_name, coalesce(proposal, stored.last_run_date) AS last_run_date,
           stored.last_run_date AS previous_run_date,
           CASE WHEN stored.table_name IS NULL THEN 'inserted'
                WHEN proposal IS NULL OR proposal = stored.last_run_date THEN 'kept'
                ELSE 'updated' END AS action
    FROM etl_last_run_metadata stored FULL JOIN proposed USING (table_name)"""
